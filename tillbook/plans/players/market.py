"""Market value statistics by league, by age and overall. Players with a null market value are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from tillbook.functions.arithmetic import HALF_EVEN, cast_money, ratio, rounded_ratio
from tillbook.operators.distribution import (
    QUARTILES,
    histogram,
    compute_quantiles,
    value_counts,
)
from tillbook.sources.workspace import materialize


def league_summary(players: DataFrame) -> DataFrame:
    """Compute the total, mean and five-number summary of market value per league."""
    counts = value_counts(
        players.dropna(subset=["league"]), "market_value_m", ["league"]
    )
    return compute_quantiles(counts, QUARTILES, ["league"]).select(
        "league",
        col("n").alias("players"),
        cast_money("total").alias("total_value"),
        rounded_ratio("total", "n", HALF_EVEN).alias("avg_value"),
        col("lowest").cast("double").alias("min_value"),
        *(col(name).cast("double") for name in QUARTILES),
        col("highest").cast("double").alias("max_value"),
    )


def value_histogram(players: DataFrame, bins: int = 40) -> DataFrame:
    """Count players per equal-width market value bin, adding the overall mean and median to every row."""
    counts = materialize(
        value_counts(players, "market_value_m").withColumn("market", lit("all"))
    )
    summary_stats = compute_quantiles(counts, {"median": 0.5}).select(
        struct(
            ratio("total", "n").alias("mean_value"),
            col("median").cast("double").alias("median_value"),
        )
    )
    return (
        histogram(counts, "market", bins)
        .withColumn("centre", summary_stats.scalar())
        .select(
            "bin", "lower_edge", "upper_edge", col("n").alias("players"), "centre.*"
        )
    )


def age_trend(players: DataFrame) -> DataFrame:
    """Fit value = c0 + c1 * age + c2 * age ** 2 by least squares; coefficients are null if under three distinct ages.

    Age is mean-centred to keep the fit well conditioned, and the coefficients are then converted back to raw age.
    """
    totals_by_age = materialize(
        players.dropna(subset=["age", "market_value_m"])
        .groupBy(col("age").cast("double").alias("age"))
        .agg(
            count("*").alias("n"), F.sum("market_value_m").cast("double").alias("value")
        )
    )
    mean_age = totals_by_age.selectExpr("sum(age * n) / sum(n)").scalar()
    centred_df = totals_by_age.withColumn("mid", mean_age).withColumn(
        "u", expr("age - mid")
    )
    # u is the mean-centred age, uk is the mean of u ** k, and yk is the mean of value * u ** k.
    moments = centred_df.selectExpr(
        "coalesce(sum(n), 0) AS players",
        "count(*) AS ages",
        "max(mid) AS mid",
        *(f"sum(n * pow(u, {power})) / sum(n) AS u{power}" for power in (2, 3, 4)),
        *(f"sum(value * pow(u, {power})) / sum(n) AS y{power}" for power in (0, 1, 2)),
    )
    quadratic_coef_sql = (
        "(u2 * (y2 - u2 * y0) - u3 * y1) / (u2 * (u4 - u2 * u2) - u3 * u3)"
    )
    centred_coefs = moments.withColumn(
        "bend", when(col("ages") >= 3, expr(quadratic_coef_sql))
    ).withColumns(
        {
            "slope": expr("try_divide(y1 - bend * u3, u2)"),
            "level": expr("y0 - bend * u2"),
        }
    )
    return centred_coefs.selectExpr(
        "players",
        "level - slope * mid + bend * mid * mid AS c0",
        "slope - 2 * bend * mid AS c1",
        "bend AS c2",
    )
