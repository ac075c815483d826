"""Funnel counts and conversion rates.

A visit reaches a stage only if that stage and all preceding stages were tracked. The aggregations take the
output of ``normalize_stage_flags`` or a ``stage_counts`` rollup of it, and exclude null dimension values.
"""

from functools import reduce
from math import inf
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, concat, desc, lit, max_by, min_by, when

from tillbook.functions import ColumnOrName
from tillbook.functions.arithmetic import (
    HALF_EVEN,
    flag,
    zero_if_null,
    percent,
    rounded_percent,
)
from tillbook.functions.bands import Bands
from tillbook.functions.dates import month_label, month_start
from tillbook.functions.windows import position, previous, partition_window
from tillbook.operators.summaries import roll_up_by_dimensions, roll_up, stack_variants

# Maps each stage's flag column to its display name, in funnel order.
STAGES = {
    "visit": "Visit",
    "product_view": "Product View",
    "add_to_cart": "Add to Cart",
    "checkout": "Checkout",
    "purchase": "Purchase",
}

# Red/amber/green thresholds for the step conversion rate, in percent.
STEP_BANDS = Bands((-inf, 30, 50, inf), ("red", "amber", "green"), closed="lower")


def normalize_stage_flags(visits: DataFrame) -> DataFrame:
    """Set each stage flag to 1 if it and all preceding flags are 1, otherwise 0, and add ``visit`` (always 1)."""
    first_stage, *tracked_stages = STAGES
    conditions = [col(stage) == 1 for stage in tracked_stages]
    stage_flags = {
        stage: flag(reduce(and_, conditions[:depth]))
        for depth, stage in enumerate(tracked_stages, start=1)
    }
    return visits.withColumns(stage_flags | {first_stage: lit(1)})


def stage_counts(visits: DataFrame, *group_keys: ColumnOrName) -> DataFrame:
    """Count the visits that reach each stage, per group."""
    return roll_up(visits, group_keys, list(STAGES))


def conversion_rate(to_stage: str, from_stage: str = "visit") -> Column:
    """Return the ``to_stage`` count as a percentage of the ``from_stage`` count, rounded to 2 decimal places."""
    return rounded_percent(to_stage, from_stage, HALF_EVEN)


def _unpivot_stages() -> Column:
    stage_rows = {
        name: {"stage_order": lit(order), "users": zero_if_null(column)}
        for order, (column, name) in enumerate(STAGES.items(), start=1)
    }
    return stack_variants("stage", stage_rows)


def summary(visits: DataFrame) -> DataFrame:
    """Compute the visit count, overall conversion and step conversion per stage, and flag the largest drop-off."""
    has_previous_stage = col("stage_order") > 1
    previous_users = previous("users", "stage_order")
    step_conversion = rounded_percent("users", previous_users, HALF_EVEN, places=1)
    drop_off_rank = position(
        desc(has_previous_stage), desc("drop_off_users"), "stage_order"
    )
    return (
        stage_counts(visits)
        .select("visit", _unpivot_stages())
        .select(
            "stage",
            "stage_order",
            "users",
            rounded_percent("users", "visit", HALF_EVEN, places=1).alias(
                "pct_of_visits"
            ),
            when(has_previous_stage, step_conversion)
            .otherwise(100)
            .alias("step_conversion"),
            zero_if_null(previous_users - col("users")).alias("drop_off_users"),
        )
        .withColumn(
            "step_band", when(has_previous_stage, STEP_BANDS.label("step_conversion"))
        )
        .withColumn("is_biggest_loss", drop_off_rank == 1)
    )


def by_channel(visits: DataFrame) -> DataFrame:
    """Compute overall and cart conversion rates per traffic channel, ranked by descending overall conversion."""
    return (
        stage_counts(visits.dropna(subset=["channel"]), "channel")
        .select(
            "channel",
            col("visit").alias("visits"),
            col("purchase").alias("purchases"),
            col("add_to_cart").alias("cart_adds"),
            conversion_rate("purchase").alias("overall_conv_pct"),
            conversion_rate("purchase", "add_to_cart").alias("cart_conv_pct"),
        )
        .withColumn("rank", position(desc("overall_conv_pct"), "channel"))
    )


def by_device(visits: DataFrame) -> DataFrame:
    """Compute overall and checkout conversion rates per device, and flag the highest overall conversion."""
    return (
        stage_counts(visits.dropna(subset=["device"]), "device")
        .select(
            "device",
            col("visit").alias("visits"),
            col("purchase").alias("purchases"),
            col("add_to_cart").alias("cart_adds"),
            col("checkout").alias("checkouts"),
            conversion_rate("purchase").alias("overall_conv_pct"),
            conversion_rate("purchase", "checkout").alias("checkout_to_purchase"),
        )
        .withColumn("is_best", position(desc("overall_conv_pct"), "device") == 1)
    )


def monthly_trend(visits: DataFrame) -> DataFrame:
    """Compute the monthly conversion rate and its unweighted mean across all months."""
    return (
        stage_counts(visits, month_start("visit_date").alias("month"))
        .select(
            month_label("month").alias("month"),
            col("visit").alias("visits"),
            col("purchase").alias("purchases"),
            conversion_rate("purchase").alias("conv_pct"),
        )
        .withColumn("avg_conv_pct", avg("conv_pct").over(partition_window()))
    )


def daily_by_channel(visits: DataFrame) -> DataFrame:
    """Compute stage counts and conversion rate per day and channel.

    Uses a single aggregation, so it also supports streaming DataFrames.
    """
    return stage_counts(
        visits.dropna(subset=["channel"]), "visit_date", "channel"
    ).select(
        "visit_date",
        "channel",
        col("visit").alias("visits"),
        col("product_view").alias("product_views"),
        col("add_to_cart").alias("cart_adds"),
        col("checkout").alias("checkouts"),
        col("purchase").alias("purchases"),
        conversion_rate("purchase").alias("conv_pct"),
    )


def stage_retention(
    visits: DataFrame, dimensions: tuple[str, ...] = ("channel", "device")
) -> DataFrame:
    """Compute the count and percentage of visits that reach each stage, for every value of each dimension."""
    return (
        roll_up_by_dimensions(
            stage_counts(visits, *dimensions),
            {name: name for name in dimensions},
            list(STAGES),
        )
        .dropna(subset=["label"])
        .select("dimension", "label", "visit", _unpivot_stages())
        .withColumn("pct_of_visits", percent("users", "visit"))
        .drop("visit")
    )


def conversion_by_dimensions(
    visits: DataFrame, first_dim: str = "channel", second_dim: str = "device"
) -> DataFrame:
    """Compute the unrounded conversion rate for each observed combination of values of two dimensions."""
    return stage_counts(
        visits.dropna(subset=[first_dim, second_dim]), first_dim, second_dim
    ).select(
        first_dim,
        second_dim,
        col("visit").alias("visits"),
        col("purchase").alias("purchases"),
        percent("purchase", "visit").alias("conv_pct"),
    )


def findings(stages: DataFrame, channels: DataFrame, devices: DataFrame) -> DataFrame:
    """Return one row with the largest drop-off step, the best and worst channels, and the best device.

    Takes the outputs of ``summary``, ``by_channel`` and ``by_device``.
    """
    step_label = concat(previous("stage", "stage_order"), lit(" to "), "stage")
    return (
        stages.withColumn("biggest_loss_step", step_label)
        .filter("is_biggest_loss")
        .select(
            "biggest_loss_step",
            col("drop_off_users").alias("users_lost"),
            channels.agg(min_by("channel", "rank")).scalar().alias("best_channel"),
            channels.agg(max_by("channel", "rank")).scalar().alias("worst_channel"),
            devices.filter("is_best").select("device").scalar().alias("best_device"),
        )
    )
