"""Anomaly detection over ``store_days`` and ``daily_ops``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.plans.anomalies import dashboard, findings, series
from tillbook.plans.anomalies.detectors import (
    Detector,
    IqrFence,
    TrendDeviation,
    WeekOverWeek,
    ZScore,
    apply_detectors,
)
from tillbook.sources.reports import ReportFolder
from tillbook.sources.tables import read_table
from tillbook.sources.workspace import materialize


def _load_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_totals(
        read_table(spark, data_dir, "store_days"), "category", "region"
    )


def _load_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_ops")


def _load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.company_series(
        _load_daily_sales(spark, data_dir), _load_operations(spark, data_dir)
    )


def _load_detector_series(
    detector: Detector, spark: SparkSession, data_dir: str
) -> DataFrame:
    return _load_series(spark, data_dir).filter(
        col("source").isin(*findings.DETECTOR_SOURCES[detector])
    )


def _load_sales_and_findings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sales = materialize(_load_daily_sales(spark, data_dir))
    return sales, materialize(
        findings.detect_anomalies(
            materialize(series.company_series(sales, _load_operations(spark, data_dir)))
        )
    )


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily series of all monitored sales, support and marketing metrics in long format."""
    return _load_series(spark, data_dir).withColumn(
        "value", col("value").cast("double")
    )


def z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with an extreme z-score relative to the previous 30 data points."""
    return ZScore().flag(_load_detector_series(ZScore(), spark, data_dir))


def iqr_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a support metric falls outside the IQR fences of its full series."""
    return IqrFence().flag(
        series.operations_series(_load_operations(spark, data_dir), "support")
    )


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weeks whose category or marketing total changes by 40% or more from the previous week."""
    return WeekOverWeek().flag(_load_detector_series(WeekOverWeek(), spark, data_dir))


def full_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag week-over-week changes, excluding partial first and last weeks to avoid false positives."""
    return WeekOverWeek(drop_partial=True).flag(
        _load_detector_series(WeekOverWeek(), spark, data_dir)
    )


def trend_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a category deviates from its trend by 50% or more."""
    return TrendDeviation().flag(
        _load_detector_series(TrendDeviation(), spark, data_dir)
    )


def store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect store-level anomalies that company-wide totals would hide."""
    store_series = series.store_series(read_table(spark, data_dir, "store_days"))
    return apply_detectors(store_series, series.STORE_KEYS, [ZScore(), IqrFence()])


def narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finding with a description and a recommendation based on its metric, direction and severity."""
    return findings.detect_anomalies(materialize(_load_series(spark, data_dir)))


def search(
    spark: SparkSession,
    data_dir: str,
    severity: str | None = None,
    text: str | None = None,
) -> DataFrame:
    """Return the findings, optionally filtered by severity and search text."""
    return findings.search(narratives(spark, data_dir), severity, text)


def critical_regional_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the critical findings for all regions. This is the saved search for regional managers."""
    return search(spark, data_dir, severity="critical", text="REGION:")


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, support and marketing KPIs for the last seven days."""
    sales = materialize(series.daily_totals(read_table(spark, data_dir, "store_days")))
    return dashboard.cards(sales, _load_operations(spark, data_dir))


def chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's chart data: sales totals, days with critical findings, and counts per severity."""
    return dashboard.chart_data(*_load_sales_and_findings(spark, data_dir))


def report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all detectors and write the report's tables; return the findings. The sales table is scanned once."""
    sales, anomalies = _load_sales_and_findings(spark, data_dir)
    ReportFolder(spark, "anomalies", out_dir).write_tables(
        anomalies=anomalies.orderBy(
            findings.severity_sort_key(), "date", *series.SERIES_KEYS
        ),
        kpi_cards=dashboard.cards(sales, _load_operations(spark, data_dir)),
        sales_totals=dashboard.sales_totals(sales, anomalies).orderBy(
            "dataset", "label"
        ),
        severity_counts=dashboard.severity_counts(anomalies),
    )
    return anomalies
