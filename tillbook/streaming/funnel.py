"""Daily funnel counts, aggregated from the visit stream."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.funnel import analysis
from tillbook.sources.stored import VersionedTable
from tillbook.streaming.base import StreamingAggregationJob

COUNTS_SCHEMA = """
    visit_date date, channel string, visits bigint, product_views bigint, cart_adds bigint, checkouts bigint,
    purchases bigint, conv_pct double"""


class DailyFunnel(StreamingAggregationJob):
    """Maintains stage counts and conversion rates. State is one row per day and channel, regardless of visit volume."""

    input_table = "funnel_visits"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.counts = VersionedTable(spark, f"{root}/daily_funnel", COUNTS_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return analysis.daily_by_channel(analysis.normalize_stage_flags(stream_df))

    def apply(self, batch_df: DataFrame) -> None:
        self.counts.replace(batch_df)

    def result(self) -> DataFrame:
        return self.counts.read()
