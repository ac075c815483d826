"""Streaming curation of order events, and the daily category mart derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillbook.operators.merge import merge_earliest, refresh
from tillbook.operators.summaries import roll_up
from tillbook.plans.lake import events, marts
from tillbook.sources.stored import Partitioning, VersionedTable
from tillbook.streaming.base import StreamingJob

# The event date in UTC, regardless of the session time zone.
EVENT_DATE_EXPR = "date_from_unix_date(int(floor(unix_seconds(event_ts) / 86400)))"

MART_KEYS = ("event_date", "category")
MART_MEASURES = ("total_orders", "units", "revenue", "completed", "returned")
MART_SCHEMA = """
    event_date date, category string, total_orders bigint, units bigint, revenue decimal(22,2), completed bigint,
    returned bigint"""


class EventCuration(StreamingJob):
    """Deduplicates events into Parquet by batch date, keeping each event's valid line with the lowest ``line_id``.

    The table itself serves as the deduplication state. A streaming ``dropDuplicates`` would keep every ID in the
    state store indefinitely, and could not retract an event when an earlier line for it arrives late.
    """

    input_table = "order_events"
    partitioning = Partitioning("batch_day", "batch_date")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.events = VersionedTable(
            spark, f"{root}/curated_events", events.CURATED_SCHEMA, self.partitioning
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return events.parse_events(stream_df)

    def apply(self, batch_df: DataFrame) -> None:
        merge_earliest(
            self.events,
            events.curated(batch_df, once_per=["event_id"]),
            "event_id",
            "line_id",
        )

    def result(self) -> DataFrame:
        derived_cols = ["batch_date", "gross_revenue", *events.STATUS_FLAGS]
        return self.events.read().select(
            "event_id", "event_ts", *events.PAYLOAD_TYPES, *derived_cols
        )


class DailyCategoryMart(EventCuration):
    """Incrementally maintains totals per UTC event date and category.

    New events are added to their day's totals. A day is recomputed only if one of its events is superseded.
    """

    partitioning = Partitioning("event_day", EVENT_DATE_EXPR)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.mart = VersionedTable(
            spark,
            f"{root}/daily_category",
            MART_SCHEMA,
            Partitioning("event_day", "event_date"),
        )

    def apply(self, batch_df: DataFrame) -> None:
        super().apply(batch_df)
        refresh(
            self.mart,
            self.events,
            _compute_daily_totals,
            add_up=lambda totals_df: roll_up(totals_df, MART_KEYS, MART_MEASURES),
        )

    def result(self) -> DataFrame:
        return self.mart.read()


def _compute_daily_totals(curated: DataFrame) -> DataFrame:
    events_df = curated.dropna(subset=["category"]).withColumn(
        "event_date", expr(EVENT_DATE_EXPR)
    )
    totals_df = marts.event_totals(events_df, MART_KEYS).withColumnRenamed(
        "orders", "total_orders"
    )
    return totals_df.select(*MART_KEYS, *MART_MEASURES)
