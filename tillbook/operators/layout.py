"""Repartitioning into tasks of bounded size, so that downstream steps can reuse a single shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from tillbook.operators.joins import source_bytes

# Compressed data expands 10x or more in a task's hash tables and sort buffers.
FILE_BYTES_PER_TASK = 8 << 20
TASK_COLUMN = "_task"


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count from the source tables' size, or use the session's shuffle partitions if unknown."""
    size_bytes = source_bytes(rows)
    if size_bytes is None:
        return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return size_bytes // FILE_BYTES_PER_TASK + 1


def repartition_by_keys(
    rows: DataFrame,
    keys: Sequence[str],
    num_tasks: int,
    period: Column | int = 0,
    num_periods: int = 1,
) -> DataFrame:
    """Repartition by ``keys`` and ``period``, adding the partition ID as ``TASK_COLUMN``.

    Aggregations and windows that include that column need no further shuffle. ``period`` is a consecutive index
    over roughly ``num_periods`` periods. Each period uses as few tasks as it needs, which keeps the file count low
    in a table partitioned by period.
    """
    buckets_per_period = -(-num_tasks // max(num_periods, 1))
    num_tasks = max(
        num_tasks, min(num_periods, rows.sparkSession.sparkContext.defaultParallelism)
    )
    bucket = coalesce(lit(period), lit(0)).cast("long") * buckets_per_period + pmod(
        xxhash64(*keys), buckets_per_period
    )
    return rows.withColumn(
        TASK_COLUMN, pmod(bucket, num_tasks).cast("int")
    ).repartitionById(num_tasks, TASK_COLUMN)
