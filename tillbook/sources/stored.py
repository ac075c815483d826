"""Versioned Parquet tables with atomic commits and snapshot reads.

Spark's overwrite mode clears a directory before writing, so an interrupted job loses the table, and a job cannot
read the table it overwrites. A ``VersionedTable`` writes each change to a new directory, then publishes a
small commit file that lists the active directories::

    <path>/data/<id>/[<partition>=<value>/]part-*.parquet
    <path>/commits/00000007.json

Concurrent writers are not supported. Nothing is ever deleted; ``unused_folders`` lists what can be cleaned up.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillbook.session import run_concurrently
from tillbook.sources.filesystem import FileSystem

# Once appends spread a partition over this many directories, it is compacted into one.
MAX_FOLDERS_PER_PARTITION = 64

# Old versions stay on disk, so compression ratio matters more than write speed.
COMPRESSION_CODEC = "zstd"


@dataclass(frozen=True)
class Partitioning:
    """A partition column's name and its numeric or date SQL expression. Partitions are the unit of overwrite."""

    name: str
    expression: str

    def column(self) -> Column:
        return expr(self.expression).cast("string").alias(self.name)


@dataclass(frozen=True)
class Commit:
    """A table snapshot that maps each data directory, relative to the table path, to its partition value.

    For a derived table, ``source_version`` records the version of the source table it reflects.
    """

    version: int = 0
    folders: Mapping[str, str] = field(default_factory=dict)
    partitioned_by: str | None = None
    source_version: int = 0


@dataclass(frozen=True)
class ChangeSet:
    """Changes up to ``version``: the partitions ``touched``, the subset that had rows removed, and the new rows."""

    version: int
    touched: set[str]
    rewritten: set[str]
    written: DataFrame


class VersionedTable:
    """A Parquet table with an explicit schema and atomic commits.

    Files are sorted by ``sorted_by``, which enables Parquet data skipping for filters on that column. When a
    partition is compacted, ``compact`` is applied to its rows and may drop superseded ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning | None = None,
        sorted_by: str | None = None,
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partitioning = partitioning
        self._sorted_by = sorted_by
        self._compact = compact
        self._partitioned_by = partitioning.expression if partitioning else None
        self._files = FileSystem(spark, path)
        self._listed: tuple[list[str], DataFrame] | None = None

    def latest(self) -> Commit:
        """Return the latest commit, or an empty version 0 commit if the table has never been written."""
        return self._commit(self._latest_version())

    def exists(self) -> bool:
        return self._files.exists(self._commit_path(1))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions``. Later commits do not affect the result."""
        partition_by_dir = self.latest().folders
        return self._read(
            directory
            for directory in partition_by_dir
            if partitions is None or partition_by_dir[directory] in partitions
        )

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot."""
        return sorted(f"{self.path}/{directory}" for directory in self.latest().folders)

    def partitions(self) -> set[str]:
        return set(self.latest().folders.values())

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {
            row[0]
            for row in rows.select(self.partitioning.column()).distinct().collect()
        }

    def changes_since(self, version: int) -> ChangeSet:
        base = self._commit(version)
        current = self.latest()
        added_dirs = current.folders.keys() - base.folders.keys()
        rewritten = {
            base.folders[directory]
            for directory in base.folders.keys() - current.folders.keys()
        }
        return ChangeSet(
            current.version,
            rewritten | {current.folders[directory] for directory in added_dirs},
            rewritten,
            self._read(added_dirs),
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Cluster rows by partition value before a write. Columns derived afterwards avoid the shuffle."""
        if self.partitioning is None:
            return rows
        # The rebalance hint coalesces a small partition into one file and splits a large one across tasks.
        partition_col = self.partitioning.name
        return (
            rows.withColumn(partition_col, self.partitioning.column())
            .hint("rebalance", partition_col)
            .sortWithinPartitions(partition_col)
        )

    def replace(self, rows: DataFrame, gathered: bool = False) -> None:
        """Overwrite the whole table with ``rows``, which may be derived from the table itself.

        Set ``gathered`` to skip the shuffle when rows are already clustered so that each task writes few partitions.
        """
        version = self._latest_version() + 1
        self._publish(
            Commit(
                version,
                self._write(self._laid_out(rows, gathered)),
                self._partitioned_by,
            )
        )

    def append(
        self,
        rows: DataFrame,
        replacing: Collection[str] = (),
        source_version: int = 0,
        gathered: bool = False,
        keeping: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Append ``rows`` and drop the existing data of the ``replacing`` partitions in a single commit.

        ``keeping`` maps any of those partitions to the rows to retain, which are copied without a shuffle.
        """
        current = self.latest()
        if current.version and current.partitioned_by != self._partitioned_by:
            raise ValueError(
                f"{self.path} is partitioned by {current.partitioned_by}, not by {self._partitioned_by}"
            )
        dir_counts = Counter(
            partition
            for partition in current.folders.values()
            if partition not in replacing
        )
        if partitions_to_compact := {
            partition
            for partition, count in dir_counts.items()
            if count >= MAX_FOLDERS_PER_PARTITION
        }:
            rows = rows.select(*self.schema.names).unionByName(
                self._compact(self.read(partitions_to_compact))
            )
            gathered = False
        replaced_partitions = partitions_to_compact.union(replacing)
        retained_dirs = {
            directory: partition
            for directory, partition in current.folders.items()
            if partition not in replaced_partitions
        }
        source_version = max(source_version, current.source_version)
        for copied_dirs in run_concurrently(
            self.spark,
            [partial(self._copy, *entry) for entry in (keeping or {}).items()],
        ):
            retained_dirs |= copied_dirs
        active_dirs = retained_dirs | self._write(self._laid_out(rows, gathered))
        self._publish(
            Commit(
                current.version + 1, active_dirs, self._partitioned_by, source_version
            )
        )

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and aborted writes, safe to delete while no job uses the table."""
        active_dirs = self.latest().folders.keys()
        unused_dirs = []
        for write_id in self._files.names_in(f"{self.path}/data"):
            data_dirs = self._folders_of(f"data/{write_id}").keys()
            unused_dirs += (
                data_dirs - active_dirs
                if data_dirs & active_dirs
                else [f"data/{write_id}"]
            )
        return sorted(f"{self.path}/{directory}" for directory in unused_dirs)

    def _read(self, data_dirs: Iterable[str]) -> DataFrame:
        # Committed directories are immutable, so the file listing can be reused for the same paths.
        paths = sorted(f"{self.path}/{directory}" for directory in data_dirs)
        cached_listing = self._listed
        if cached_listing is None or cached_listing[0] != paths:
            cached_listing = self._listed = paths, self.spark.read.schema(
                self.schema
            ).parquet(*paths)
        return cached_listing[1]

    def _laid_out(self, rows: DataFrame, gathered: bool) -> DataFrame:
        """Conform rows to the table schema plus the partition column, clustering them unless already ``gathered``."""
        partition_cols = [self.partitioning.name] if self.partitioning else []
        if not gathered:
            rows = self.gather(rows.select(*self.schema.names).to(self.schema))
        elif partition_cols and self.partitioning.name not in rows.columns:
            rows = rows.select("*", self.partitioning.column())
        write_schema = StructType(
            [*self.schema, *(rows.schema[name] for name in partition_cols)]
        )
        return rows.select(*write_schema.names).to(write_schema)

    def _write(self, rows: DataFrame) -> dict[str, str]:
        write_dir = f"data/{uuid.uuid4().hex}"
        partition_cols = [self.partitioning.name] if self.partitioning else []
        if self._sorted_by:
            rows = rows.sortWithinPartitions(*partition_cols, self._sorted_by)
        rows.write.parquet(
            f"{self.path}/{write_dir}",
            partitionBy=partition_cols or None,
            compression=COMPRESSION_CODEC,
        )
        return self._folders_of(write_dir)

    def _copy(self, partition: str, rows: DataFrame) -> dict[str, str]:
        partition_dir = f"data/{uuid.uuid4().hex}/{self.partitioning.name}={partition}"
        rows = rows.select(*self.schema.names)
        path = f"{self.path}/{partition_dir}"
        (
            rows.sortWithinPartitions(self._sorted_by) if self._sorted_by else rows
        ).write.parquet(path, compression=COMPRESSION_CODEC)
        return (
            {}
            if self.spark.read.schema(self.schema).parquet(path).isEmpty()
            else {partition_dir: partition}
        )

    def _folders_of(self, write_dir: str) -> dict[str, str]:
        if self.partitioning is None:
            return {write_dir: ""}
        prefix = f"{self.partitioning.name}="
        names = self._files.names_in(f"{self.path}/{write_dir}")
        return {
            f"{write_dir}/{name}": name.removeprefix(prefix)
            for name in names
            if name.startswith(prefix)
        }

    def _latest_version(self) -> int:
        """Find the latest version by exponential search to avoid listing all commits. Versions are consecutive."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:08d}.json"

    def _commit(self, version: int) -> Commit:
        return (
            Commit(**json.loads(self._files.read_text(self._commit_path(version))))
            if version
            else Commit()
        )

    def _publish(self, commit: Commit) -> None:
        self._files.publish_text(
            self._commit_path(commit.version), json.dumps(asdict(commit), indent=1)
        )
