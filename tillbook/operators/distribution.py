"""Exact quantiles, box plot statistics and histograms.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. These functions use a
distributed table of value counts instead, built with one scan of the input.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, when

from tillbook.functions import ColumnOrName, as_column
from tillbook.functions.arithmetic import to_exact_decimal, zero_if_null
from tillbook.operators.joins import lookup
from tillbook.operators.ordering import running_totals
from tillbook.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(
    df: DataFrame, value: ColumnOrName, by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Count each non-null ``value`` per group as ``n``. The other functions here take this result as input."""
    value = as_column(value)
    return (
        df.filter(value.isNotNull())
        .groupBy(*by, value.alias("value"))
        .agg(count("*").alias("n"))
    )


def compute_quantiles(
    counts_df: DataFrame, probabilities: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with ``n``, ``total``, ``lowest``, ``highest`` and the named quantiles.

    Quantile p is linearly interpolated at zero-based position p * (n - 1) of the sorted values.
    """
    cumulative_df = running_totals(counts_df, ["value"], {"through": col("n")}, by)
    return cumulative_df.groupBy(*by).agg(
        F.sum("n").alias("n"),
        F.sum(col("value") * col("n")).alias("total"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        *(
            _interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )


def _interpolate_quantile(probability: float) -> Column:
    position = (col("through_total") - 1) * to_exact_decimal(probability)
    lower = F.min(when(col("through") > floor(position), col("value")))
    upper = F.min(when(col("through") > ceil(position), col("value")))
    fraction = F.max(position % 1)
    return lower + (upper * fraction - lower * fraction)


def exact_quantile(
    df: DataFrame, value: ColumnOrName, probability: float
) -> Decimal | float | None:
    """Return an exact quantile of a column, or None if it has no non-null values."""
    return compute_quantiles(
        value_counts(df, value), {"quantile": probability}
    ).first()["quantile"]


def box_plot_statistics(
    counts_df: DataFrame, by: str, whisker: float = 1.5
) -> DataFrame:
    """Return each non-null group's quartiles and count of ``outliers`` more than ``whisker`` IQRs beyond Q1 or Q3."""
    counts_df = materialize(counts_df)
    quartiles_df = materialize(
        compute_quantiles(counts_df, QUARTILES, [by]).withColumnRenamed("n", "size")
    )
    value = col("value")
    whisker_length = (col("q3") - col("q1")) * to_exact_decimal(whisker)
    is_outlier = (value < col("q1") - whisker_length) | (
        value > col("q3") + whisker_length
    )
    return (
        lookup(counts_df, quartiles_df, [by])
        .groupBy(*quartiles_df.columns)
        .agg(zero_if_null(F.sum(when(is_outlier, col("n")))).alias("outliers"))
        .withColumnRenamed("size", "n")
    )


def histogram(counts_df: DataFrame, by: str, bins: int) -> DataFrame:
    """Count values in equal-width bins from each non-null group's minimum to its maximum, including empty bins.

    Returns ``by``, ``bin`` (one-based), ``lower_edge``, ``upper_edge`` and ``n``. Each bin includes its lower edge,
    and the last also includes its upper edge. If all values are equal, the range is padded by 0.5 on each side.
    Values are binned as decimals with scale 4, because ``width_bucket`` uses doubles and can assign a value on an
    edge to the previous bin.
    """
    counts_df = materialize(
        counts_df.withColumn("value", col("value").cast("decimal(24,4)"))
    )
    padding = when(F.min("value") == F.max("value"), Decimal("0.5")).otherwise(0)
    ranges_df = counts_df.groupBy(by).agg(
        (F.min("value") - padding).alias("start"),
        (F.max("value") - F.min("value") + padding * 2).alias("span"),
    )
    bin_index = expr(f"int(least(((value - start) * {bins}) div span + 1, {bins}))")
    binned_df = lookup(counts_df, ranges_df, [by]).select(
        by, "start", "span", bin_index.alias("bin"), "n"
    )
    empty_bins_df = ranges_df.dropna(subset=[by]).selectExpr(
        "*", f"explode(sequence(1, {bins})) AS bin", "0L AS n"
    )

    def bin_edge(index_expr: str) -> Column:
        return expr(
            f"double((start * {bins} + span * decimal({index_expr})) * 10000) / {bins * 10_000}"
        )

    return (
        binned_df.unionByName(empty_bins_df)
        .groupBy(by, "bin", "start", "span")
        .agg(F.sum("n").alias("n"))
        .select(
            by,
            "bin",
            bin_edge("bin - 1").alias("lower_edge"),
            bin_edge("bin").alias("upper_edge"),
            "n",
        )
    )
