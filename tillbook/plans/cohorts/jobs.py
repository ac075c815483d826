"""Cohort analysis jobs for ``shop_orders`` and ``subscribers``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.plans.cohorts import analysis
from tillbook.sources.reports import ReportFolder, format_value
from tillbook.sources.tables import read_table
from tillbook.sources.workspace import materialize

REPORTED_MONTHS = (1, 3)


def _load_signup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    subscribers = read_table(spark, data_dir, "subscribers")
    orders = read_table(spark, data_dir, "shop_orders")
    return analysis.signup_retention(subscribers, orders)


def first_order_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for each first-order cohort."""
    return analysis.first_order_retention(read_table(spark, data_dir, "shop_orders"))


def approx_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-order retention using per-customer bitmaps of active months to reduce shuffle size."""
    return analysis.approx_first_order_retention(
        read_table(spark, data_dir, "shop_orders")
    )


def revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and cumulative billed revenue for each first-order cohort."""
    return analysis.first_order_revenue(read_table(spark, data_dir, "shop_orders"))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean retention across signup cohorts by months since signup."""
    return analysis.mean_retention_curve(_load_signup_retention(spark, data_dir))


def retention_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the retention matrix, cohort sizes and mean retention; return retention by signup cohort and month."""
    retention = materialize(_load_signup_retention(spark, data_dir))
    curve = analysis.mean_retention_curve(retention)
    report = ReportFolder(spark, "cohorts", out_dir)
    report.write_tables(
        retention_matrix=analysis.retention_matrix(retention),
        cohort_sizes=analysis.cohort_sizes(retention).orderBy("cohort"),
        mean_retention=curve.orderBy("months_since"),
    )
    reported_rows = curve.filter(col("months_since").isin(*REPORTED_MONTHS)).collect()
    means = {row.months_since: row.avg_retention_pct for row in reported_rows}
    lines = [
        f"Mean month-{month} retention: {format_value(means.get(month), '.1f', '%')}"
        for month in REPORTED_MONTHS
    ]
    report.write_findings("Retention", lines)
    return retention
