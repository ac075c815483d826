"""Serving marts built from ``event_totals``. Each mart excludes events with a null grouping key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillbook.functions.arithmetic import (
    HALF_EVEN,
    cast_money,
    zero_if_null,
    rounded_percent,
    rounded_ratio,
)
from tillbook.functions.windows import partition_window
from tillbook.operators.summaries import roll_up

GRAIN = ("batch_date", "category", "warehouse", "source")
MEASURES = ("orders", "units", "revenue", "priced", "completed", "returned")
TOTALS_SCHEMA = """
    batch_date date, category string, warehouse string, source string, orders bigint, units bigint,
    revenue decimal(22,2), priced bigint, completed bigint, returned bigint"""


def event_totals(events: DataFrame, keys: Sequence[str] = GRAIN) -> DataFrame:
    """Aggregate curated events into additive measures, by default at the grain that all marts roll up from.

    ``orders`` counts events with a non-null ``order_id``, and ``priced`` counts those with non-null revenue.
    """
    return events.groupBy(*keys).agg(
        count("order_id").alias("orders"),
        zero_if_null(F.sum("quantity")).alias("units"),
        cast_money(zero_if_null(F.sum("gross_revenue"))).alias("revenue"),
        count("gross_revenue").alias("priced"),
        F.sum("is_completed").alias("completed"),
        F.sum("is_returned").alias("returned"),
    )


def _roll_up_by(totals: DataFrame, *keys: str) -> DataFrame:
    return roll_up(totals.dropna(subset=keys), keys, MEASURES).withColumn(
        "revenue", cast_money("revenue")
    )


def _rate(count_column: str) -> Column:
    return rounded_percent(count_column, "orders", HALF_EVEN)


def daily_category(totals: DataFrame) -> DataFrame:
    """Compute volume, revenue, average order value, and completion and return rates per batch date and category."""
    return _roll_up_by(totals, "batch_date", "category").select(
        "batch_date",
        "category",
        col("orders").alias("total_orders"),
        "units",
        "revenue",
        "completed",
        "returned",
        rounded_ratio("revenue", "priced", HALF_EVEN).alias("aov"),
        _rate("completed").alias("completion_rate"),
        _rate("returned").alias("return_rate"),
    )


def warehouse_performance(totals: DataFrame) -> DataFrame:
    """Compute order count, revenue and completion rate per fulfilment warehouse."""
    completion_rate = _rate("completed").alias("completion_rate")
    return _roll_up_by(totals, "warehouse").select(
        "warehouse", "orders", "revenue", "completed", completion_rate
    )


def source_attribution(totals: DataFrame) -> DataFrame:
    """Compute order count, revenue and revenue share per order source."""
    share = rounded_percent(
        "revenue", F.sum("revenue").over(partition_window()), HALF_EVEN
    ).alias("revenue_pct")
    return _roll_up_by(totals, "source").select("source", "orders", "revenue", share)


MARTS = {
    "daily_category": daily_category,
    "warehouse_perf": warehouse_performance,
    "channel_attr": source_attribution,
}
