"""Skew-aware lookup joins against tables of any size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    getbit,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tillbook.sources.workspace import materialize

# A hot key is salted so that each bucket holds at most this fraction of an average task's rows.
SALT_BUCKET_TASK_FRACTION = 1 / 16
HOT_KEY_SAMPLE_FRACTION = 0.01

# A key left unsalted by this limit has under 0.1% of the rows, and adaptive query execution can split it.
MAX_HOT_KEYS = 1000

# Maximum number of 64-bit words (one per row) in the bitmap that ``prefilter_by_keys`` broadcasts.
BITMAP_WORDS = 1 << 18

# The size Spark reports for a source without statistics.
UNKNOWN_SIZE = (1 << 63) - 1


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``table`` that has one row per key; ``how`` is inner, left, left_semi or left_anti.

    The table is broadcast only if it is within the session's broadcast threshold. Otherwise both sides are
    shuffled and the hot keys of ``rows`` are salted. Hot keys are detected from a sample, which affects
    partitioning but not the result. If ``rows`` is expensive to compute, pass as ``sample`` the
    ``sample_join_keys`` of a cheaper DataFrame with the same keys.

    A join key may have different numeric types on the two sides. Any other type mismatch raises ``TypeError``,
    regardless of table size.
    """
    key_hash = _key_hash(rows, table, keys)
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)

    hot_keys = _find_hot_keys(
        (sample_join_keys(rows) if sample is None else sample).select(
            key_hash.alias("key_hash")
        )
    )
    if not hot_keys:
        return rows.join(table, list(keys), how)

    bucket_counts = expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in hot_keys.items())})"
    )
    num_buckets = when(
        key_hash.isin(list(hot_keys)), bucket_counts[key_hash]
    ).otherwise(1)
    # Salting by input partition ID distributes even identical rows and is deterministic across task retries.
    salted_rows = rows.withColumn("_salt", spark_partition_id() % num_buckets)
    salted_table = table.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
    return salted_rows.join(salted_table, [*keys, "_salt"], how).drop("_salt")


def sample_join_keys(rows: DataFrame) -> DataFrame:
    """Sample rows for hot key detection in ``lookup``. A materialized sample can be reused across lookups."""
    return rows.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose key is not in ``wanted``, without shuffling them, ahead of an exact join.

    Uses a fixed-size bitmap, like a Bloom filter. False positives increase with the number of keys in ``wanted``,
    but there are no false negatives.
    """
    key_hash = _key_hash(rows, wanted, keys)
    word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
    bit_index = pmod(key_hash, lit(64)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = wanted.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (getbit("_bits", bit_index) == 1),
        "left_semi",
    )


def with_unknown_key(
    rows: DataFrame, reference_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``unknown_key``: the name of the first key column that is null or not in its reference table, else null.

    If the known keys are too large to broadcast, join against the unknown keys instead. Those are usually small
    enough to broadcast, which avoids shuffling ``rows``.
    """
    flagged, key_checks = rows, []
    for key, reference_table in reference_tables.items():
        lookup_keys = reference_table.select(key).distinct()
        _require_compatible_key_types(rows, lookup_keys, key)
        use_known_keys = fits_broadcast(lookup_keys)
        if not use_known_keys:
            lookup_keys = materialize(
                rows.select(key).distinct().join(lookup_keys, key, "left_anti")
            )
        flagged = lookup(
            flagged,
            lookup_keys.withColumn(f"_{key}_listed", lit(True)),
            [key],
            "left",
            sample_join_keys(rows),
        )
        key_checks.append(
            when(isnull(key) | (isnull(f"_{key}_listed") == use_known_keys), key)
        )
    return flagged.select(*rows.columns, coalesce(*key_checks).alias("unknown_key"))


def estimated_bytes(table: DataFrame) -> int:
    """Return the DataFrame's size from Spark's plan statistics, which are reliable for stored tables."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def source_bytes(rows: DataFrame) -> int | None:
    """Return the total size of the DataFrame's source tables, or None if any size is unknown."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [sources.apply(i).stats().sizeInBytes() for i in range(sources.size())]
    return None if UNKNOWN_SIZE in sizes else sum(sizes)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's size statistics put the frame within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(table) <= threshold


def _require_compatible_key_types(rows: DataFrame, table: DataFrame, key: str) -> None:
    left_type = rows.schema[key].dataType
    right_type = table.schema[key].dataType
    both_numeric = isinstance(left_type, NumericType) and isinstance(
        right_type, NumericType
    )
    if not both_numeric and left_type.simpleString() != right_type.simpleString():
        raise TypeError(
            f"key {key} is {left_type.simpleString()} on one side and {right_type.simpleString()} on the other"
        )


def _key_hash(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, widening numeric types as a join would so that equal keys hash the same on both sides."""

    def cast_to_common_type(key: str) -> Column:
        _require_compatible_key_types(rows, table, key)
        if rows.schema[key].simpleString() == table.schema[key].simpleString():
            return col(key)
        return col(key).try_cast(
            rows.select(key).union(table.select(key)).schema[0].dataType
        )

    return xxhash64(*map(cast_to_common_type, keys))


def _find_hot_keys(hashes: DataFrame) -> dict[int, int]:
    """Return the number of salt buckets for each hot key hash in a sample."""
    num_partitions = int(hashes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = hashes.rollup("key_hash").agg(F.count("*").alias("n"))
    # The rollup's grand total, which has a null key, sorts first.
    top_keys = (
        key_counts.filter("n > 1").orderBy(desc("n"), "key_hash").take(MAX_HOT_KEYS + 1)
    )
    bucket_counts = {
        row.key_hash: math.ceil(
            row.n / top_keys[0].n * num_partitions / SALT_BUCKET_TASK_FRACTION
        )
        for row in top_keys[1:]
    }
    return {key_hash: count for key_hash, count in bucket_counts.items() if count > 1}
