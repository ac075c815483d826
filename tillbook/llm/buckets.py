"""Pairwise comparison within buckets of any size, without materializing all candidate pairs."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillbook.llm.arrays import GOLDEN_GAMMA, LOW_BYTE_MASKS, run_offsets

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]
SimilarityPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Buckets up to this size are processed together in a vectorized scan; larger ones are processed individually.
SMALL_BUCKET = 512
# Target number of pairs per step. When few rows remain, a step covers several row offsets.
PAIRS_PER_STEP = 1 << 15


def assign_tiles(
    members: DataFrame, bucket: str, member_cols: Sequence[str], num_slices: Column
) -> DataFrame:
    """Split each bucket into ``num_slices`` slices (1 if null), and assign a ``tile`` to every pair of slices.

    A tile holds at most two slices, so a skewed bucket is spread over many bounded tasks without losing any pair.
    Any two members of a bucket share exactly one tile in which their ``side`` values sum to zero.
    """
    slice_count = coalesce(num_slices, lit(1)).cast("long")
    sliced_df = members.withColumn("_own", pmod(xxhash64(*member_cols), slice_count))
    replicated_df = sliced_df.withColumn(
        "_other", explode(sequence(lit(0), slice_count - 1))
    )
    tile = xxhash64(bucket, least("_own", "_other"), greatest("_own", "_other"))
    return replicated_df.withColumns(
        {"tile": tile, "side": expr("int(sign(_own - _other))")}
    ).drop("_own", "_other")


def sort_by_key_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted 32-bit key hashes and their row indices. Faster than argsort; collisions only add extra pairs."""
    packed = np.sort(
        keys * GOLDEN_GAMMA & ~LOW_BYTE_MASKS[4] | np.arange(len(keys), dtype=np.uint64)
    )
    return packed >> np.uint64(32), (packed & LOW_BYTE_MASKS[4]).view(np.int64)


def find_spanning_pairs(
    keys: np.ndarray, values: np.ndarray, is_similar: SimilarityPredicate
) -> Pairs:
    """Yield enough pairs of rows with equal keys and similar values to preserve the connected components.

    ``keys`` must be sorted, and the last axis of ``values`` must index the rows.
    """
    offsets = run_offsets(keys)
    sizes = np.diff(offsets)
    small_sizes = np.where(sizes <= SMALL_BUCKET, sizes, 0).astype(np.int16)
    yield from _link_by_offset_scan(
        keys, values, np.repeat(small_sizes, sizes), is_similar
    )
    for start, size in zip(
        offsets[:-1][sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]
    ):
        yield from _link_by_group_expansion(
            np.arange(start, start + size), values, is_similar
        )


def _link_by_offset_scan(
    keys: np.ndarray,
    values: np.ndarray,
    bucket_size: np.ndarray,
    is_similar: SimilarityPredicate,
) -> Pairs:
    """Compare each row with later rows at increasing offsets, in all buckets at once."""
    rows, offset, max_bucket_size = (
        np.arange(len(keys)),
        1,
        int(bucket_size.max(initial=0)),
    )
    while offset < max_bucket_size:
        if 4 * np.count_nonzero(is_active := bucket_size > offset) < 3 * len(rows):
            left = np.flatnonzero(is_active)
            keys, values, rows, bucket_size = (
                column.take(left, -1) for column in (keys, values, rows, bucket_size)
            )
        end = min(offset + offset // 2 + 1, max_bucket_size)
        offsets_per_step = max(PAIRS_PER_STEP // len(rows), 1)
        # Pad the end with the first rows. Matches against the padding are filtered out along with cross-bucket pairs.
        shifted = sliding_window_view(
            np.concatenate([values, values[..., :end]], -1), len(rows), -1
        )
        for start in range(offset, end, offsets_per_step):
            is_match = is_similar(
                values[..., None, :],
                shifted[..., start : min(start + offsets_per_step, end), :],
            )
            relative_offset, left = np.divmod(np.flatnonzero(is_match), len(rows))
            right = left + start + relative_offset
            is_valid = (right < len(rows)) & (
                keys[left] == keys.take(right, mode="clip")
            )
            if is_valid.any():
                yield rows[left[is_valid]], rows[right[is_valid]]
        offset = end


def _link_by_group_expansion(
    unvisited: np.ndarray, values: np.ndarray, is_similar: SimilarityPredicate
) -> Pairs:
    """Expand one component at a time, comparing only with unvisited rows. Fast for large near-duplicate clusters."""
    frontier = []
    unvisited_values = values.take(unvisited, -1)
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
            unvisited_values = unvisited_values[..., 1:]
        row = frontier.pop()
        is_match = is_similar(values[..., row, None], unvisited_values)
        if is_match.any():
            yield np.full(is_match.sum(), row), unvisited[is_match]
            frontier += unvisited[is_match].tolist()
            unvisited = unvisited[~is_match]
            unvisited_values = unvisited_values.compress(~is_match, -1)
