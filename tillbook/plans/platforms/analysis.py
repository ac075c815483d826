"""Platform metrics, scores and budget allocation. Null values are treated as 0, and rounding is half-even."""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tillbook.functions import ColumnOrName
from tillbook.functions.arithmetic import (
    HALF_EVEN,
    cast_money,
    at_least_one,
    decimal_percent,
    to_exact_decimal,
    zero_if_null,
    round_denoised,
    rounded_mean,
    rounded_ratio,
)
from tillbook.functions.bands import Bands
from tillbook.functions.dates import month_start
from tillbook.functions.windows import min_max_scale, position, partition_window
from tillbook.operators.summaries import roll_up, stack_variants
from tillbook.plans.social.analysis import build_post_facts

# Metric weights for the platform score, and the monthly budget allocated in proportion to that score.
SCORE_WEIGHTS = {
    "avg_eng_rate": 0.25,
    "total_reach": 0.20,
    "avg_roas": 0.20,
    "reach_per_dollar": 0.15,
    "engagement_per_dollar": 0.10,
    "total_followers": 0.10,
}
MONTHLY_BUDGET = 50_000

RADAR_METRICS = (
    "avg_eng_rate",
    "total_reach",
    "avg_roas",
    "reach_per_dollar",
    "follower_per_dollar",
    "platform_score",
)

# Red/amber/green thresholds for CPM (cost per thousand impressions).
CPM_BANDS = Bands((-inf, 8, 12, inf), ("green", "amber", "red"), closed="lower")


def _ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return zero_if_null(rounded_ratio(numerator, denominator, HALF_EVEN)).cast("double")


def monthly_metrics(posts: DataFrame) -> DataFrame:
    """Aggregate totals and ad efficiency metrics by platform and month."""

    def sum_or_zero(column: str) -> Column:
        return zero_if_null(F.sum(column))

    return (
        posts.dropna(subset=["platform"])
        .groupBy("platform", month_start("posted_at").alias("month"))
        .agg(
            count("*").alias("posts"),
            sum_or_zero("reach").alias("reach"),
            sum_or_zero("impressions").alias("impressions"),
            (
                sum_or_zero("likes") + sum_or_zero("comments") + sum_or_zero("shares")
            ).alias("engagements"),
            sum_or_zero("followers_gained").alias("followers_gained"),
            cast_money(sum_or_zero("ad_spend")).alias("ad_spend"),
            sum_or_zero("ad_clicks").alias("ad_clicks"),
            sum_or_zero("conversions").alias("conversions"),
            cast_money(sum_or_zero("revenue")).alias("revenue"),
        )
        .select(
            "*",
            _ratio_or_zero(col("engagements") * 100, "reach").alias("engagement_rate"),
            _ratio_or_zero("revenue", "ad_spend").alias("roas"),
            _ratio_or_zero(col("ad_spend") * 1000, "impressions").alias("cpm"),
            _ratio_or_zero("ad_spend", at_least_one("ad_clicks")).alias("cpc"),
            _ratio_or_zero("ad_spend", at_least_one("conversions")).alias(
                "cost_per_conversion"
            ),
        )
    )


def summary(monthly_df: DataFrame) -> DataFrame:
    """Compute each platform's totals, unweighted means of monthly ratios, per-dollar metrics and CPM band."""

    def rounded_avg(column: str) -> Column:
        return rounded_mean(cast_money(column), HALF_EVEN).cast("double")

    return (
        monthly_df.groupBy("platform")
        .agg(
            F.sum("reach").alias("total_reach"),
            F.sum("engagements").alias("total_engagements"),
            F.sum("followers_gained").alias("total_followers"),
            cast_money(F.sum("ad_spend")).alias("total_spend"),
            cast_money(F.sum("revenue")).alias("total_revenue"),
            F.sum("conversions").alias("total_conversions"),
            rounded_avg("engagement_rate").alias("avg_eng_rate"),
            rounded_avg("roas").alias("avg_roas"),
            rounded_avg("cpm").alias("avg_cpm"),
            rounded_avg("cpc").alias("avg_cpc"),
            rounded_avg("cost_per_conversion").alias("avg_cpc_conv"),
        )
        .select(
            "*",
            _ratio_or_zero("total_reach", "total_spend").alias("reach_per_dollar"),
            _ratio_or_zero("total_engagements", "total_spend").alias(
                "engagement_per_dollar"
            ),
            _ratio_or_zero("total_followers", "total_spend").alias(
                "follower_per_dollar"
            ),
            CPM_BANDS.label("avg_cpm").alias("cpm_band"),
        )
    )


def build_scorecard(
    summary_df: DataFrame, weights: Mapping[str, float] = SCORE_WEIGHTS
) -> DataFrame:
    """Add a 0-10 score and rank to ``summary`` output, using a weighted sum of min-max scaled metrics."""
    weighted_sum = sum(
        min_max_scale(cast_money(metric)) * weight for metric, weight in weights.items()
    )
    scored_df = summary_df.withColumn(
        "platform_score", round_denoised(weighted_sum * 10, HALF_EVEN).cast("double")
    )
    return scored_df.withColumn("rank", position(desc("platform_score"), "platform"))


def with_budget(scores: DataFrame, budget: float = MONTHLY_BUDGET) -> DataFrame:
    """Add each platform's percentage of the total score (1 decimal place) and its budget allocation (whole units)."""
    score = cast_money("platform_score")
    allocation_pct = decimal_percent(
        score, F.sum(score).over(partition_window()), HALF_EVEN, places=1
    )
    return scores.select(
        "*",
        allocation_pct.cast("double").alias("budget_allocation_pct"),
        HALF_EVEN(allocation_pct * to_exact_decimal(budget) / 100, 0)
        .cast("double")
        .alias("recommended_budget"),
    )


def radar_chart_data(
    scores: DataFrame, metrics: Sequence[str] = RADAR_METRICS
) -> DataFrame:
    """Unpivot and min-max scale ``build_scorecard`` metrics; flag the top platform for each, breaking ties by score."""
    metric_rank = position(
        desc("value"), desc("platform_score"), "platform", by=["metric"]
    )
    unpivoted_metrics = stack_variants(
        "metric", {metric: {"value": cast_money(metric)} for metric in metrics}
    )
    return scores.select("platform", "platform_score", unpivoted_metrics).select(
        "platform",
        "metric",
        col("value").cast("double"),
        min_max_scale("value", by=["metric"]).alias("scaled"),
        (metric_rank == 1).alias("is_winner"),
    )


def content_engagement(posts: DataFrame) -> DataFrame:
    """Compute the mean engagement rate by platform and post type."""
    group_cols = ["platform", "post_type"]
    totals = roll_up(
        build_post_facts(posts.dropna(subset=group_cols)),
        group_cols,
        ["rated_posts", "basis_points"],
    )
    mean_rate = _ratio_or_zero("basis_points", col("rated_posts") * 100).alias(
        "avg_engagement_rate"
    )
    return totals.filter("rated_posts > 0").select(
        *group_cols, col("rated_posts").alias("posts"), mean_rate
    )
