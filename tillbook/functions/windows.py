"""Window expressions for aggregated DataFrames with one row per period or label.

Each window partition is processed by a single task. For rankings and running totals over high-cardinality
data, such as customers or products, use ``tillbook.operators.ordering``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, lag, rank, row_number

from tillbook.functions import ColumnOrName, as_column
from tillbook.functions.arithmetic import zero_if_null, ratio


def partition_window(*by: str) -> WindowSpec:
    """Return an unbounded window partitioned by the given columns, or over all rows if none are given."""
    return Window.partitionBy(*by)


def trailing_window(num_rows: int, order: ColumnOrName) -> WindowSpec:
    """Return a window of ``num_rows`` rows ending at the current row. Missing periods are not filled."""
    return Window.orderBy(order).rowsBetween(1 - num_rows, Window.currentRow)


def cumulative_window(
    *order: ColumnOrName, by: Sequence[ColumnOrName] = ()
) -> WindowSpec:
    """Return a window from the start of the partition through the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def previous(value: ColumnOrName, order: ColumnOrName, offset: int = 1) -> Column:
    """Return the value lagged by ``offset`` rows. Missing periods are not filled."""
    return lag(value, offset).over(Window.orderBy(order))


def rank_descending(value: ColumnOrName, by: Sequence[str] = ()) -> Column:
    """Rank values in descending order with nulls last. Ties share a rank and leave a gap."""
    return (
        rank()
        .over(Window.partitionBy(*by).orderBy(desc_nulls_last(value)))
        .cast("bigint")
    )


def position(*order: ColumnOrName, by: Sequence[str] = ()) -> Column:
    """Return the 1-based row number. End ``order`` with a unique key to break ties deterministically."""
    return row_number().over(Window.partitionBy(*by).orderBy(*order))


def min_max_scale(value: ColumnOrName, by: Sequence[str] = ()) -> Column:
    """Scale values to [0, 1] within each partition, returning 0 if all values are equal."""
    min_value = F.min(value).over(partition_window(*by))
    max_value = F.max(value).over(partition_window(*by))
    return zero_if_null(ratio(as_column(value) - min_value, max_value - min_value))
