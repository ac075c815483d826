"""Deduplicate to one row per key.

These use aggregations rather than window functions: partial aggregation runs before the shuffle, so even a key
with a billion duplicates shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def first_per_key(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the first row per key, sorted by ``order``, which must be non-null and unique within each key."""
    return _deduplicate_by_key(df, keys, order, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the last row per key, sorted by ``order``, which must be non-null and unique within each key."""
    return _deduplicate_by_key(df, keys, order, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    sort_key = struct(*order) if len(order) > 1 else order[0]
    payload = struct(*(column for column in df.columns if column not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(payload, sort_key).alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )
