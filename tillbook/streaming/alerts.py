"""Sales anomaly alerts, updated from the stream of daily store reports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.anomalies import detectors, findings, series
from tillbook.sources.stored import VersionedTable
from tillbook.streaming.base import StreamingAggregationJob

TOTALS_SCHEMA = (
    "category string, date date, revenue decimal(22,2), orders bigint, returns bigint"
)
ALERTS_SCHEMA = """
    category string, metric string, date date, actual double, expected double, deviation_pct double,
    severity string"""


class SalesAlerts(StreamingAggregationJob):
    """Maintains daily totals per category and the z-score alerts derived from them.

    State is one row per category and day, regardless of the number of stores. Alerts are recomputed from the
    totals after every micro-batch, which retracts any that late-arriving data invalidates.
    """

    input_table = "store_days"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.totals = VersionedTable(spark, f"{root}/daily_totals", TOTALS_SCHEMA)
        self.alerts = VersionedTable(spark, f"{root}/alerts", ALERTS_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return series.daily_totals(stream_df.dropna(subset=["category"]), "category")

    def apply(self, batch_df: DataFrame) -> None:
        self.totals.replace(batch_df)
        metrics_df = self.totals.read().select(
            "category", "date", series.unpivot_metrics(series.SALES_METRICS)
        )
        anomalies_df = detectors.ZScore().flag(metrics_df, ["category", "metric"])
        self.alerts.replace(anomalies_df.withColumn("severity", findings.severity()))

    def result(self) -> DataFrame:
        return self.alerts.read()
