"""Surrogate key generation, and uniqueness and foreign key checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillbook.functions.arithmetic import zero_if_null
from tillbook.operators.summaries import stack_variants, union_all

# New keys are assigned in this many independent hash buckets, so no single task numbers all members.
KEY_BUCKETS = 16_384


def with_surrogate_keys(
    members: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
    existing: DataFrame | None,
) -> DataFrame:
    """Assign each dimension member its surrogate key from ``existing``, or a new one above all existing keys.

    ``natural_key`` must be unique and non-null. New keys are deterministic across retries and unique by
    construction, whereas hashes would collide among billions of members. They are not consecutive.
    """
    if existing is None:
        keyed = members.withColumn(surrogate_key, lit(None).cast("bigint"))
        max_key = lit(0)
    else:
        keyed = members.join(
            existing.select(*natural_key, surrogate_key), list(natural_key), "left"
        )
        max_key = existing.agg(zero_if_null(F.max(surrogate_key))).scalar()
    row_number = F.row_number().over(
        Window.partitionBy("_lane").orderBy(
            asc_nulls_first(surrogate_key), *natural_key
        )
    )
    new_key = max_key + (row_number.cast("bigint") - 1) * KEY_BUCKETS + col("_lane") + 1
    bucketed = keyed.withColumn("_lane", pmod(xxhash64(*natural_key), KEY_BUCKETS))
    return bucketed.select(
        coalesce(surrogate_key, new_key).alias(surrogate_key), *members.columns
    )


def check_unique_key(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """Check that ``key`` is unique and return a one-row summary of duplicates."""
    rows_per_key = col("count")
    return (
        df.groupBy(*key)
        .count()
        .agg(
            lit(table_name).alias("table_name"),
            lit(", ".join(key)).alias("key_column"),
            zero_if_null(F.sum(rows_per_key)).alias("total_rows"),
            count("*").alias("distinct_keys"),
            count_if(rows_per_key > 1).alias("repeated_keys"),
            zero_if_null(F.sum(rows_per_key - 1)).alias("surplus_rows"),
            zero_if_null(F.max(rows_per_key)).alias("max_rows_per_key"),
        )
        .withColumn("passed", col("repeated_keys") == 0)
    )


def check_foreign_key(
    child: DataFrame,
    child_table: str,
    column: str,
    parent: DataFrame,
    parent_table: str,
) -> DataFrame:
    """Return a one-row summary of child rows whose key is missing from the parent. Null keys are not violations.

    Aggregates the union of both sides instead of joining, so hot keys are partially aggregated before the shuffle.
    """
    key, ref_count = col(column), col("uses")
    all_keys = child.select(key, lit(1).alias("uses")).unionByName(
        parent.select(key, lit(0).alias("uses"))
    )
    is_orphan = key.isNotNull() & ~col("in_parent")
    return (
        all_keys.groupBy(column)
        .agg(F.sum(ref_count).alias("uses"), (F.min(ref_count) == 0).alias("in_parent"))
        .agg(
            lit(child_table).alias("child_table"),
            lit(column).alias("child_column"),
            lit(parent_table).alias("parent_table"),
            zero_if_null(F.sum(ref_count)).alias("total_rows"),
            zero_if_null(F.sum(when(key.isNull(), ref_count))).alias("null_rows"),
            zero_if_null(F.sum(when(is_orphan, ref_count))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
        .withColumn("passed", col("orphan_rows") == 0)
    )


def check_fact_keys(
    facts: DataFrame,
    table_name: str,
    primary_key: str,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Check a fact table's integer primary and foreign keys in one pass, returning one row per key column.

    ``parents`` maps each foreign key column to the table it references. Null foreign keys are not violations.
    """
    keys = {
        column: {"key": col(column).cast("bigint"), "uses": lit(1)}
        for column in (primary_key, *parents)
    }
    parent_keys = [
        parent.select(
            stack_variants("key_column", {column: keys[column] | {"uses": lit(0)}})
        )
        for column, parent in parents.items()
    ]
    ref_count = col("uses")
    is_primary = col("key_column") == primary_key
    is_orphan = ~is_primary & isnotnull("key") & ~col("in_parent")
    return (
        union_all([facts.select(stack_variants("key_column", keys)), *parent_keys])
        .groupBy("key_column", "key")
        .agg(F.sum(ref_count).alias("uses"), (F.min(ref_count) == 0).alias("in_parent"))
        .groupBy(lit(table_name).alias("table_name"), "key_column")
        .agg(
            F.sum(ref_count).alias("total_rows"),
            zero_if_null(F.sum(when(is_primary, ref_count - 1))).alias("surplus_rows"),
            zero_if_null(F.sum(when(is_orphan, ref_count))).alias("orphan_rows"),
        )
        .withColumn("passed", expr("surplus_rows + orphan_rows = 0"))
    )


class KeyViolationError(Exception):
    """Raised when a load produces duplicate keys or orphaned foreign keys."""


def require_checks_passed(checks: DataFrame) -> None:
    """Raise ``KeyViolationError`` if any check failed."""
    if failed := checks.filter("NOT passed").collect():
        raise KeyViolationError("; ".join(str(check.asDict()) for check in failed))
