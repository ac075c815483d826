"""Utilities for applying NumPy functions to a DataFrame's Arrow batches in bounded-size slices."""

import gc
import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.arrays import run_offsets
from tillbook.sources.filesystem import FileSystem
from tillbook.sources.workspace import generate_temp_path

Columns = Mapping[str, np.ndarray | pa.Array | list]
Batches = Iterator[pa.RecordBatch]

# Approximate bytes of text per slice, sized to keep the working arrays in the CPU cache.
SLICE_BYTES = 1 << 18
# Spark's default Arrow batch limit suits narrow rows. With long texts it uses hundreds of megabytes per task.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship this package so executors need not install it."""
    spark.conf.set(
        BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, BATCH_BYTES)
    )
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = f"{generate_temp_path(spark, 'library')}.zip"
    FileSystem(spark, path).write_bytes(path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_library.add(sc)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        _gc_freeze_imports()
        _enable_memory_reuse()
        for columns in function(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(dict(columns), schema=arrow_schema)
        _release_freed_memory()

    return rows.mapInArrow(process_partition, schema)


def map_slices(
    rows: DataFrame,
    column: str,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function to slices of whole rows, each with about ``size`` bytes in ``column``."""
    return map_batches(
        rows,
        lambda batches: map(function, slice_batches(batches, column, size)),
        schema,
    )


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply a function to batches of complete groups, sorted by an integer key. The caller must limit group size.

    Unlike a grouped map, this avoids a Python call per group, which matters when most groups are tiny.
    """
    grouped_df = rows.repartition(key).sortWithinPartitions(key)
    return map_batches(
        grouped_df,
        lambda batches: map(function, _rebatch_by_group(batches, key)),
        schema,
    )


def map_each_group(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but call the function once per group. It must return NumPy columns."""

    def apply_per_group(batch: pa.RecordBatch) -> Columns:
        group_offsets = run_offsets(batch[key].to_numpy())
        results = [
            function(batch.slice(start, end - start))
            for start, end in pairwise(group_offsets)
        ]
        return {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }

    return map_groups(rows, key, apply_per_group, schema)


@cache
def _gc_freeze_imports() -> None:
    """Exclude imported modules from the worker's post-task GC, since scanning them often takes longer than the task."""
    gc.freeze()


def _enable_memory_reuse() -> None:
    """Allocate and free a large block so glibc reuses smaller ones instead of paging in new memory for every slice."""
    np.empty(16 << 20, np.uint8)


def _release_freed_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _rebatch_by_group(batches: Batches, key: str) -> Batches:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries, roughly every ``size`` bytes of a string or binary column."""
    for batch in batches:
        # Count one extra byte per row so that the row count of a slice is bounded even when rows are empty.
        cumulative_bytes = flatten_bytes(batch[column])[1][:-1] + np.arange(
            batch.num_rows
        )
        for start, end in pairwise(run_offsets(cumulative_bytes // size)):
            yield batch.slice(start, end - start)


def rebatch(batches: Batches, rows: int) -> Batches:
    """Regroup the input into batches of ``rows`` rows. The last batch may be smaller."""
    buffered, num_buffered_rows = [], 0
    for batch in batches:
        while num_buffered_rows + batch.num_rows >= rows:
            yield pa.concat_batches(
                [*buffered, batch.slice(0, rows - num_buffered_rows)]
            )
            batch = batch.slice(rows - num_buffered_rows)
            buffered = []
            num_buffered_rows = 0
        buffered.append(batch)
        num_buffered_rows += batch.num_rows
    if num_buffered_rows:
        yield pa.concat_batches(buffered)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    data = np.ascontiguousarray(values).view(np.uint8)
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
