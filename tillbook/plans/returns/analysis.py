"""Return rate metrics. Each row of the order export counts as one order, and null keys form their own group.

Rates are computed from the additive measures in ``order_facts``, so each function accepts either those facts
or any rollup of them that retains its grouping columns.
"""

from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, struct

from tillbook.functions.arithmetic import (
    HALF_UP,
    cast_money,
    to_exact_decimal,
    flag,
    zero_if_null,
    percent,
    round_denoised,
    rounded_mean,
    rounded_percent,
    rounded_ratio,
)
from tillbook.functions.bands import Bands
from tillbook.functions.dates import month_start
from tillbook.functions.windows import rank_descending, trailing_window
from tillbook.operators.summaries import arg_max, roll_up_by_dimensions, roll_up
from tillbook.sources.workspace import materialize

RETURNED = "Returned"
MEASURES = ("orders", "returns", "valued_orders", "revenue", "lost_revenue")

# Delivery time buckets, in days. Orders with a null delivery time go in the slowest bucket.
DELIVERY_BUCKETS = Bands(
    (-inf, 3, 7, 10, inf),
    ("1-3 days", "4-7 days", "8-10 days", "11+ days"),
    null_label="11+ days",
)

# Red/amber/green thresholds for the return rate, in percent.
RETURN_RATE_BANDS = Bands((-inf, 20, 25, inf), ("green", "amber", "red"))


def order_facts(
    orders: DataFrame, delivery_buckets: Bands = DELIVERY_BUCKETS
) -> DataFrame:
    """Build an order-level fact table with dimensions and additive measures."""
    is_returned = flag(col("status") == RETURNED)
    return orders.select(
        "category",
        "channel",
        "region",
        month_start("order_date").alias("order_month"),
        delivery_buckets.position("delivery_days").alias("bucket_order"),
        lit(1).alias("orders"),
        is_returned.alias("returns"),
        flag(isnotnull("order_value")).alias("valued_orders"),
        col("order_value").alias("revenue"),
        (col("order_value") * is_returned).alias("lost_revenue"),
    ).withColumn("delivery_bucket", delivery_buckets.label_at("bucket_order"))


def _return_rate() -> Column:
    return rounded_percent("returns", "orders", HALF_UP).alias("return_rate_pct")


def _mean_order_value() -> Column:
    return rounded_ratio("revenue", "valued_orders", HALF_UP).alias("avg_order_value")


def by_category(facts: DataFrame) -> DataFrame:
    """Compute return rate, mean order value and lost revenue per category. The band uses the unrounded rate."""
    return roll_up(facts, ["category"], MEASURES).select(
        "category",
        col("orders").alias("total_orders"),
        col("returns").alias("total_returns"),
        _return_rate(),
        _mean_order_value(),
        cast_money("lost_revenue").alias("lost_revenue"),
        RETURN_RATE_BANDS.label(percent("returns", "orders")).alias("band"),
    )


def by_channel(facts: DataFrame) -> DataFrame:
    """Compute return rate and lost revenue per sales channel."""
    return roll_up(facts, ["channel"], MEASURES).select(
        "channel",
        col("orders").alias("total_orders"),
        col("returns").alias("total_returns"),
        _return_rate(),
        cast_money("lost_revenue").alias("revenue_lost"),
    )


def by_delivery_speed(facts: DataFrame) -> DataFrame:
    """Compute return rate and mean order value per delivery bucket."""
    group_cols = ["delivery_bucket", "bucket_order"]
    return roll_up(facts, group_cols, MEASURES).select(
        *group_cols, "orders", _return_rate(), _mean_order_value()
    )


def monthly_trend(facts: DataFrame, window_size: int = 3) -> DataFrame:
    """Compute the monthly return rate and its simple moving average.

    The average uses the unrounded rates of the last ``window_size`` months that have orders.
    """
    moving_avg = avg(percent("returns", "orders")).over(
        trailing_window(window_size, "order_month")
    )
    return roll_up(facts, ["order_month"], MEASURES).select(
        "order_month",
        col("orders").alias("total_orders"),
        "returns",
        _return_rate(),
        round_denoised(moving_avg, HALF_UP)
        .cast("double")
        .alias(f"moving_avg_{window_size}m"),
    )


def high_risk_segments(facts: DataFrame, min_rate: float = 0.30) -> DataFrame:
    """Find the (category, channel, delivery bucket) segments whose return rate exceeds ``min_rate``."""
    segment_cols = ["category", "channel", "delivery_bucket"]
    return (
        roll_up(facts, segment_cols, MEASURES)
        .filter(col("returns") > col("orders") * to_exact_decimal(min_rate))
        .select(
            *segment_cols,
            col("orders").alias("segment_orders"),
            _return_rate().alias("segment_return_rate"),
            cast_money("revenue").alias("segment_revenue"),
        )
    )


def combined_summary(facts: DataFrame) -> DataFrame:
    """Combine category and channel return rates into one table, labelled by ``analysis_type``."""
    count_cols = ["orders", "returns"]
    dimensions = {"Category Return Rates": "category", "Channel Performance": "channel"}
    return roll_up_by_dimensions(
        roll_up(facts, ["category", "channel"], count_cols), dimensions, count_cols
    ).select(
        col("dimension").alias("analysis_type"),
        col("label").alias("dimension"),
        _return_rate().alias("metric"),
        col("orders").alias("volume"),
    )


def rank_in_region(facts: DataFrame) -> DataFrame:
    """Rank categories within each region by unrounded return rate, and include the revenue at risk from returns."""
    return roll_up(facts, ["region", "category"], MEASURES).select(
        "region",
        "category",
        _return_rate(),
        rank_descending(percent("returns", "orders"), by=["region"]).alias(
            "rank_in_region"
        ),
        cast_money("revenue").alias("total_revenue"),
        cast_money("lost_revenue").alias("revenue_at_risk"),
    )


def _returns_with_reason(orders: DataFrame) -> DataFrame:
    return orders.filter((col("status") == RETURNED) & isnotnull("return_reason"))


def reason_counts(orders: DataFrame) -> DataFrame:
    """Count returns per non-null reason. An empty string counts as a reason."""
    return (
        _returns_with_reason(orders)
        .groupBy("return_reason")
        .agg(count("*").alias("return_count"))
    )


def reason_breakdown(orders: DataFrame) -> DataFrame:
    """Count returns by reason and category, with each group's percentage of all returns that have a reason."""
    # Reasons are free text and may be unique per return, so use a scalar subquery for the total
    # instead of an unpartitioned window.
    reason_stats = materialize(
        _returns_with_reason(orders)
        .groupBy("return_reason", "category")
        .agg(
            count("*").alias("return_count"),
            rounded_mean("order_value", HALF_UP).alias("avg_return_value"),
        )
    )
    pct_of_total = rounded_percent(
        "return_count", reason_stats.agg(F.sum("return_count")).scalar(), HALF_UP
    )
    return reason_stats.select(
        "return_reason",
        "category",
        "return_count",
        pct_of_total.alias("pct_of_total_returns"),
        "avg_return_value",
    )


def findings(facts: DataFrame, reasons: DataFrame) -> DataFrame:
    """Build a one-row summary: overall return rate, highest-rate category and channel, and most frequent reason."""

    def get_top_group(df: DataFrame, label_col: str, metric: Column) -> Column:
        entry = struct(col(label_col).alias("label"), metric.alias("figure"))
        return (
            df.dropna(subset=[label_col])
            .agg(arg_max(entry, metric, label_col))
            .scalar()
        )

    rate = percent("returns", "orders")
    summary_df = roll_up(facts, [], MEASURES).select(
        "orders",
        "returns",
        get_top_group(roll_up(facts, ["category"], MEASURES), "category", rate).alias(
            "category"
        ),
        get_top_group(reasons, "return_reason", col("return_count")).alias("reason"),
        get_top_group(roll_up(facts, ["channel"], MEASURES), "channel", rate).alias(
            "channel"
        ),
    )
    return summary_df.select(
        zero_if_null("orders").alias("total_orders"),
        zero_if_null("returns").alias("total_returns"),
        rate.alias("return_rate_pct"),
        col("category.label").alias("top_category"),
        col("category.figure").alias("top_category_rate_pct"),
        col("reason.label").alias("top_reason"),
        col("reason.figure").alias("top_reason_count"),
        col("channel.label").alias("worst_channel"),
        col("channel.figure").alias("worst_channel_rate_pct"),
    )
