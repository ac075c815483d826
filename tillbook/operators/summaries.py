"""Aggregation and reshaping helpers: roll-ups, breakdowns by dimension, argmax and pivots."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, first, inline, lit, min_by, struct, when

from tillbook.functions import ColumnOrName, as_column


def roll_up(
    df: DataFrame, keys: Sequence[ColumnOrName], measures: Sequence[str]
) -> DataFrame:
    """Sum additive measures by ``keys``, preserving column names so that the result can be re-aggregated.

    Reports use this to scan a large table once, at the finest grain they need.
    """
    return df.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )


def stack_variants(
    key_column: str, variants: Mapping[str | int, Mapping[str, ColumnOrName]]
) -> Column:
    """Return a generator column that emits one row per variant: its key in ``key_column``, then its columns.

    Unlike ``unpivot``, it can stack several columns at once and preserves the input's partitioning.
    """
    structs = [
        struct(
            lit(key).alias(key_column),
            *(as_column(value).alias(column) for column, value in columns.items()),
        )
        for key, columns in variants.items()
    ]
    return inline(array(*structs))


def roll_up_by_dimensions(
    df: DataFrame, dimensions: Mapping[str, ColumnOrName], measures: Sequence[str]
) -> DataFrame:
    """Roll up by each of several string dimensions in one pass, into ``dimension``, ``label`` and the measures."""
    stacked = df.select(
        stack_variants(
            "dimension", {name: {"label": key} for name, key in dimensions.items()}
        ),
        *measures,
    )
    return roll_up(stacked, ["dimension", "label"], measures)


def arg_max(
    value: ColumnOrName, score: ColumnOrName, *tie_breakers: ColumnOrName
) -> Column:
    """Aggregate to the ``value`` of the row with the highest score, ignoring rows where either is null.

    Ties go to the smallest ``tie_breakers``, or to the smallest value if none are given.
    """
    value, score = as_column(value), as_column(score)
    return min_by(
        value,
        when(
            value.isNotNull() & score.isNotNull(),
            struct(-score, *(tie_breakers or [value])),
        ),
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_counts(dfs: Mapping[str, DataFrame], key_column: str) -> DataFrame:
    """Return the ``row_count`` of each DataFrame, with its key in ``key_column``."""
    count = F.count("*").alias("row_count")
    return union_all(
        [df.agg(lit(key).alias(key_column), count) for key, df in dfs.items()]
    )


def pivot_summary(
    df: DataFrame, row_key: str, pivot_column: str, value_column: str
) -> DataFrame:
    """Pivot a summary with one row per cell into one column per distinct label, sorted; missing cells are null.

    Raises ``ValueError`` for more than ``spark.sql.pivotMaxValues`` labels. Spark column names are
    case-insensitive, so colliding or empty labels get underscores appended.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    labels = sorted(
        row[0] for row in df.select(pivot_column).dropna().distinct().take(limit + 1)
    )
    if len(labels) > limit:
        raise ValueError(
            f"{pivot_column} has more than {limit} values, too many for the columns of a matrix"
        )
    column_names = [row_key]
    for label in labels:
        name = str(label)
        while not name or name.lower() in map(str.lower, column_names):
            name += "_"
        column_names.append(name)
    return (
        df.groupBy(row_key)
        .pivot(pivot_column, labels)
        .agg(first(value_column))
        .toDF(*column_names)
        .orderBy(row_key)
    )
