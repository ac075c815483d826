"""Scalable running totals, row numbers, ntiles and ranks.

A window with no partitioning, or with a few large partitions, sorts each in a single task. These operators
range-partition the rows into consecutive slices instead. Each slice is processed by one task and offset by the
totals of the preceding slices.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    expr,
    first,
    isnull,
    lit,
    spark_partition_id,
    struct,
)

from tillbook.functions import ColumnOrName
from tillbook.functions.windows import cumulative_window
from tillbook.operators.joins import sample_join_keys, lookup
from tillbook.operators.summaries import roll_up
from tillbook.session import run_concurrently
from tillbook.sources.workspace import materialize


def running_totals(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's inclusive running total as ``<name>`` and its group total as ``<name>_total``.

    ``order`` must be unique within each ``by`` group, which also lets a skewed value span multiple slices.
    """
    range_partitioned = rows.withColumns(dict(measures)).repartitionByRange(*by, *order)
    # Range boundaries come from a sample, so materialize to keep them stable when the result is read twice.
    sliced = materialize(range_partitioned.withColumn("_slice", spark_partition_id()))
    if len(sliced.inputFiles()) > 1:
        return _accumulate_across_slices(sliced, order, list(measures), by).drop(
            "_slice"
        )

    # Adaptive query execution coalesced the rows into one slice, so no offsets are needed.
    running_window = cumulative_window(*order, by=["_slice", *by])
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_sums = {name: F.sum(name).over(running_window) for name in measures}
    return sliced.withColumns(
        running_sums
        | {f"{name}_total": F.sum(name).over(group_window) for name in measures}
    ).drop("_slice")


def _accumulate_across_slices(
    sliced: DataFrame,
    order: Sequence[ColumnOrName],
    measures: list[str],
    by: Sequence[str],
) -> DataFrame:
    """Compute running totals by prepending to each slice an offset row with the sums of the preceding slices."""
    slice_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = roll_up(sliced, ["_slice", *by], measures).select(
        "_slice",
        *by,
        lit(True).alias("_opens"),
        *(F.sum(name).over(preceding_slices).alias(name) for name in measures),
        *(F.sum(name).over(all_slices).alias(f"{name}_total") for name in measures),
    )

    running_window = cumulative_window(
        desc_nulls_last("_opens"), *order, by=["_slice", *by]
    )
    running_sums = {name: F.sum(name).over(running_window) for name in measures}
    totals = {
        f"{name}_total": first(f"{name}_total").over(running_window)
        for name in measures
    }
    # Each slice is one file and gets its own task; hash partitioning would give some tasks several and others none.
    with_offsets = sliced.unionByName(offsets, allowMissingColumns=True)
    repartitioned = with_offsets.repartitionById(len(sliced.inputFiles()), "_slice")
    return (
        repartitioned.withColumns(running_sums | totals)
        .filter(isnull("_opens"))
        .drop("_opens")
    )


def with_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based row number within each group as ``<name>`` and the group's size as ``<name>_total``."""
    return running_totals(rows, order, {name: lit(1)}, by)


def with_ntile(
    rows: DataFrame, order: Sequence[ColumnOrName], num_tiles: int, name: str
) -> DataFrame:
    """Add SQL's NTILE: split the ordered rows into ``num_tiles`` tiles, giving any remainder to the first, one each."""
    tile_size = f"(_place_total div {num_tiles})"
    remainder = f"(_place_total % {num_tiles})"
    tile = expr(
        f"""CASE WHEN _place <= {remainder} * ({tile_size} + 1) THEN (_place - 1) div ({tile_size} + 1)
                 ELSE (_place - 1 - {remainder}) div {tile_size} END + 1"""
    )
    return (
        with_row_number(rows, order, "_place")
        .withColumn(name, tile.cast("int"))
        .drop("_place", "_place_total")
    )


def with_ranks(
    rows: DataFrame,
    value: str,
    groupings: Mapping[str, Sequence[str]],
    among: DataFrame | None = None,
) -> DataFrame:
    """Add SQL's RANK by ``value``, descending with nulls last; ``groupings`` maps each rank column to its group keys.

    Ranks are computed on distinct values and joined back, so a value shared by many rows costs no more than
    any other. To rank a few rows within a larger population that includes them, pass that as ``among``.
    """
    if among is None:
        rows = among = materialize(rows)
    rank_tables = run_concurrently(
        rows.sparkSession,
        [
            partial(_rank_distinct_values, among, value, by, name)
            for name, by in groupings.items()
        ],
    )
    ranked = rows
    for by, rank_table in zip(groupings.values(), rank_tables):
        join_key = {"_level": struct(*by, value)}
        ranked = lookup(
            ranked.withColumns(join_key),
            rank_table,
            ["_level"],
            sample=sample_join_keys(rows.withColumns(join_key)),
        )
    return ranked.drop("_level")


def _rank_distinct_values(
    rows: DataFrame, value: str, by: Sequence[str], name: str
) -> DataFrame:
    value_counts = rows.groupBy(*by, value).agg(count("*").alias("_ties"))
    cumulative_counts = running_totals(
        value_counts, [desc_nulls_last(value)], {"_through": col("_ties")}, by
    )
    # Struct equality is null-safe, so null groups and values also match in the join.
    return cumulative_counts.select(
        struct(*by, value).alias("_level"), expr("_through - _ties + 1").alias(name)
    )
