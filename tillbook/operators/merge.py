"""Upserts and incremental refreshes of partitioned tables, at a cost that scales with the change, not the table."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import StructType

from tillbook.operators.dedup import first_per_key
from tillbook.operators.joins import estimated_bytes, prefilter_by_keys, source_bytes
from tillbook.sources.stored import VersionedTable
from tillbook.sources.workspace import cached, materialize

Transform = Callable[[DataFrame], DataFrame]

MAX_LISTED_KEYS = 64

# At this many bytes per rewritten partition, a job per partition is worthwhile to avoid shuffling full rows.
COPIED_PARTITION_BYTES = 1 << 20
# Maximum number of deleted keys to broadcast for one partition.
MAX_BROADCAST_KEYS = 1 << 18


def find_candidate_matches(existing: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Return the existing rows that may share a key with ``rows``, without shuffling the others.

    If keys increase over time, or a few are looked up in sorted files, Parquet predicate pushdown skips the rest.
    """
    min_key, max_key, key_count = rows.agg(F.min(key), F.max(key), F.count(key)).first()
    if key_count <= MAX_LISTED_KEYS:
        # Parquet skips pages per equality predicate, but for a long IN list it only uses the min/max range.
        predicates = [
            col(key) == value for (value,) in rows.select(key).dropna().collect()
        ]
        return existing.filter(reduce(or_, predicates, lit(False)))
    return prefilter_by_keys(
        existing.filter(col(key).between(min_key, max_key)), rows, [key]
    )


def merge(
    table: VersionedTable,
    increment: DataFrame,
    key: str,
    covering: DataFrame | None = None,
    complete: Transform = lambda rows: rows,
) -> None:
    """Upsert ``increment`` into ``table``, replacing all existing rows for each key. Idempotent.

    New keys are appended; a partition is rewritten only if one of its rows is replaced or deleted. If given,
    ``covering`` supplies the keys to replace: it must include all of the increment's keys, and its other keys are
    deleted from the table. ``complete`` is a row-wise transform that adds the columns missing from the increment.
    It runs after the shuffle, so those columns need not be shuffled.
    """
    partitioned = complete(table.gather(increment))
    if not table.exists():
        table.replace(partitioned, gathered=True)
        return
    keys = (increment if covering is None else covering).select(key)
    matches = find_candidate_matches(table.read(), keys, key).join(
        keys, key, "left_semi"
    )
    affected_partitions = table.partitions_of(matches)
    if not affected_partitions:
        table.append(partitioned, gathered=True)
    elif estimated_bytes(table.read(affected_partitions)) + (
        source_bytes(increment) or 0
    ) >= COPIED_PARTITION_BYTES * len(affected_partitions):
        table.append(
            partitioned,
            replacing=affected_partitions,
            gathered=True,
            keeping=_remaining_rows_by_partition(table, matches, key),
        )
    else:
        remaining = table.read(affected_partitions).join(keys, key, "left_anti")
        table.append(
            remaining.unionByName(complete(increment).select(*table.schema.names)),
            replacing=affected_partitions,
        )


def _remaining_rows_by_partition(
    table: VersionedTable, deleted: DataFrame, key: str
) -> dict[str, DataFrame]:
    """Return the rows to retain in each partition that contains any of the ``deleted`` rows."""
    partition_column = table.partitioning.name
    remaining = {}
    deleted = materialize(deleted.select(key, table.partitioning.column()).dropna())
    for partition, count in deleted.groupBy(partition_column).count().collect():
        keys = deleted.filter(col(partition_column) == partition).select(key)
        keys = broadcast(keys) if count <= MAX_BROADCAST_KEYS else keys
        remaining[partition] = table.read([partition]).join(keys, key, "left_anti")
    return remaining


def merge_earliest(
    table: VersionedTable, increment: DataFrame, key: str, order: str
) -> None:
    """Upsert ``increment`` into ``table``, keeping the row with the lower ``order`` when a key is in both.

    Existing keys are looked up in a narrow index stored under the table's path. Only table partitions with a
    replaced row are listed or read, regardless of the order in which keys arrive.
    """
    index = _key_index(table, key, order)
    if not table.exists():
        table.replace(increment)
    else:
        # The index is stale if a previous merge was interrupted between its two writes.
        _refresh_index(index, table)
        with cached(increment):
            entries = find_candidate_matches(index.read(), increment, key)
            existing = first_per_key(entries, [key], order).withColumnRenamed(
                order, "held"
            )
            conflicts = increment.join(existing, key).select(
                key, "held_in", expr(f"`{order}` < held AS displaced")
            )
            with cached(conflicts):
                _resolve_conflicts(table, increment, conflicts, key)
    _refresh_index(index, table)


def _resolve_conflicts(
    table: VersionedTable, increment: DataFrame, conflicts: DataFrame, key: str
) -> None:
    superseded = conflicts.filter("displaced")
    affected_partitions = {
        row.held_in for row in superseded.select("held_in").distinct().collect()
    }
    upserts = increment.join(
        conflicts.filter("NOT displaced"), key, "left_anti"
    ).select(*table.schema.names)
    table.append(
        table.read(affected_partitions)
        .join(superseded, key, "left_anti")
        .unionByName(upserts),
        replacing=affected_partitions,
    )


def _key_index(table: VersionedTable, key: str, order: str) -> VersionedTable:
    """Return the append-only index of each key's ``order`` and partition. The lowest ``order`` takes precedence."""
    schema = f"{StructType([table.schema[key], table.schema[order]]).toDDL()}, held_in string"

    def deduplicate_entries(entries: DataFrame) -> DataFrame:
        return first_per_key(entries, [key], order).repartitionByRange(key)

    return VersionedTable(
        table.spark,
        f"{table.path}/index",
        schema,
        sorted_by=key,
        compact=deduplicate_entries,
    )


def _refresh_index(index: VersionedTable, table: VersionedTable) -> None:
    changes = table.changes_since(index.latest().source_version)
    if changes.touched:
        entries = changes.written.withColumn("held_in", table.partitioning.column())
        index.append(entries, source_version=changes.version)


def refresh(
    target: VersionedTable,
    source: VersionedTable,
    transform: Transform,
    add_up: Transform | None = None,
    gathered: bool = False,
) -> None:
    """Refresh ``target`` from the identically partitioned ``source``, recomputing only changed partitions.

    If target rows can be re-aggregated with ``add_up``, a partition with only appends is updated from the new rows
    alone. Staleness is determined from the two tables' versions, so the next refresh catches up after an interrupted
    or skipped one. ``gathered`` means the output is already clustered by partition, as in ``VersionedTable.replace``.
    """
    changes = source.changes_since(target.latest().source_version)
    if not changes.touched:
        return
    if add_up is None:
        rows = transform(source.read(changes.touched))
    else:
        rows = add_up(
            target.read(changes.touched - changes.rewritten).unionByName(
                transform(changes.written)
            )
        )
    target.append(
        rows,
        replacing=changes.touched,
        source_version=changes.version,
        gathered=gathered,
    )
