"""Post engagement metrics. Engagement rate is the sum of likes, comments and shares as a percentage of reach.

Averages weight all posts equally. They are computed from the output of ``build_post_facts``, or any roll-up of it.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, rint, struct, when

from tillbook.functions.arithmetic import flag, ratio
from tillbook.functions.dates import WEEKDAYS, iso_weekday, weekday_name
from tillbook.operators.distribution import histogram, value_counts
from tillbook.operators.summaries import (
    arg_max,
    roll_up_by_dimensions,
    roll_up,
    stack_variants,
)

GRAIN = ("platform", "post_type", "day_number", "hour")
MEASURES = ("posts", "rated_posts", "basis_points", "reached_posts", "reach")
CORRELATION_COLUMNS = (
    "reach",
    "impressions",
    "likes",
    "comments",
    "shares",
    "engagement_rate",
)


def _engagement_rate_bps() -> Column:
    """Return the engagement rate in basis points, rounded half to even, or null if reach is null or zero.

    Both operands are integers far below 2 ** 52, so floating-point division cannot introduce a false rounding tie.
    """
    interactions = col("likes").cast("bigint") + col("comments") + col("shares")
    return rint(ratio(interactions * 10_000, "reach")).cast("bigint")


def add_engagement_rate(posts: DataFrame) -> DataFrame:
    return posts.withColumn("engagement_rate", _engagement_rate_bps() / 100)


def build_post_facts(posts: DataFrame) -> DataFrame:
    """Return each post's dimensions and additive measures. Posting time is used without time zone conversion."""
    return posts.select(
        "platform",
        "post_type",
        iso_weekday("posted_at").alias("day_number"),
        F.hour("posted_at").alias("hour"),
        lit(1).alias("posts"),
        _engagement_rate_bps().alias("basis_points"),
        "reach",
    ).withColumns(
        {
            "rated_posts": flag(isnotnull("basis_points")),
            "reached_posts": flag(isnotnull("reach")),
        }
    )


def _avg_engagement_rate() -> Column:
    return ratio("basis_points", col("rated_posts") * 100)


def group_engagement(facts: DataFrame) -> DataFrame:
    """Return the post count, average engagement rate and average reach for each platform and each post type."""
    dimensions = {"platform": "platform", "post_type": "post_type"}
    return (
        roll_up_by_dimensions(
            roll_up(facts, list(dimensions), MEASURES), dimensions, MEASURES
        )
        .dropna(subset=["label"])
        .select(
            "dimension",
            "label",
            "posts",
            _avg_engagement_rate().alias("avg_eng"),
            ratio("reach", "reached_posts").alias("avg_reach"),
        )
    )


def build_day_hour_matrix(facts: DataFrame) -> DataFrame:
    """Pivot average engagement rate into one row per weekday and one column per hour. Empty cells are null."""
    rates = roll_up(facts, ["day_number", "hour"], MEASURES).select(
        "day_number", "hour", _avg_engagement_rate().alias("rate")
    )
    weekdays = facts.sparkSession.range(
        1, len(WEEKDAYS) + 1, numPartitions=1
    ).selectExpr("int(id) AS day_number")
    return (
        rates.unionByName(weekdays, allowMissingColumns=True)
        .groupBy(weekday_name("day_number").alias("day_posted"), "day_number")
        .agg(
            *(
                expr(f"max(rate) FILTER (WHERE hour = {hour}) AS h{hour}")
                for hour in range(24)
            )
        )
    )


def find_top_performers(facts: DataFrame) -> DataFrame:
    """Return the platform, post type, weekday and hour with the highest average engagement rate.

    Ties are broken by the earliest hour, or alphabetically for the other dimensions.
    """
    dimensions = {
        "platform": "platform",
        "post_type": "post_type",
        "day": weekday_name("day_number"),
        "hour": col("hour").cast("string"),
    }
    candidate = struct(
        col("label").alias("best_value"),
        _avg_engagement_rate().alias("avg_engagement"),
        col("rated_posts").alias("posts"),
    )
    hour_tiebreaker = when(col("dimension") == "hour", col("label").try_cast("int"))
    return (
        roll_up_by_dimensions(roll_up(facts, GRAIN, MEASURES), dimensions, MEASURES)
        .filter("label IS NOT NULL AND rated_posts > 0")
        .groupBy("dimension")
        .agg(
            arg_max(candidate, _avg_engagement_rate(), hour_tiebreaker, "label").alias(
                "winner"
            )
        )
        .select("dimension", "winner.*")
    )


def correlations(
    posts: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS
) -> DataFrame:
    """Return the Pearson correlation of each column pair, or null if either column is constant.

    Each pair uses only the rows where both columns are non-null.
    """
    column_pairs = {
        index: {
            "col_a": lit(a),
            "col_b": lit(b),
            "a": col(a).cast("double"),
            "b": col(b).cast("double"),
        }
        for index, (b, a) in enumerate(combinations(columns, 2))
    }
    # Add an all-null row so every pair has a group even if the input is empty.
    placeholder_row = posts.sparkSession.range(0, 1, 1, 1).select()
    stacked = posts.unionByName(placeholder_row, allowMissingColumns=True).select(
        stack_variants("pair", column_pairs)
    )
    pairwise_complete = stacked.selectExpr(
        "col_a", "col_b", "if(b IS NULL, NULL, a) AS a", "if(a IS NULL, NULL, b) AS b"
    )
    # Use the explicit formula because corr() raises on a constant column in ANSI mode.
    pearson_sql = "if(min(a) < max(a) AND min(b) < max(b), covar_pop(a, b) / sqrt(var_pop(a) * var_pop(b)), NULL)"
    return pairwise_complete.groupBy("col_a", "col_b").agg(
        count("a").alias("pairs"), expr(pearson_sql).alias("corr")
    )


def compute_histograms(
    posts: DataFrame,
    metrics: Sequence[str] = ("likes", "shares", "comments"),
    bins: int = 40,
) -> DataFrame:
    """Count posts per equal-width bin for each metric."""
    metric_values = posts.unpivot([], list(metrics), "metric", "value")
    return histogram(
        value_counts(metric_values, "value", ["metric"]), "metric", bins
    ).withColumnRenamed("n", "posts")
