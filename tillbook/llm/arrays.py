"""Vectorized NumPy utilities for ragged arrays, stored as flat values and row offsets."""

from collections.abc import Callable

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function for 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of consecutive equal keys, followed by the total length."""
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is many times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def deduplicate_keys(keys: np.ndarray) -> np.ndarray:
    """Keep one occurrence of each key, in input order. Uses a hash table and sorts only the colliding keys."""
    rows, slot_owners = _find_slot_collisions(keys)
    unresolved_rows = rows[keys.take(rows) != keys.take(slot_owners)]
    keep_mask = np.ones(len(keys), bool)
    keep_mask[rows] = False
    sorted_rows = unresolved_rows.take(np.argsort(keys.take(unresolved_rows)))
    keep_mask[sorted_rows.take(run_offsets(keys.take(sorted_rows))[:-1])] = True
    return keys.compress(keep_mask)


def find_duplicate_key_rows(keys: np.ndarray) -> np.ndarray:
    """Return the indices of rows with duplicate keys, sorted by key. Most unique keys are dropped before sorting."""
    has_collision = np.zeros(len(keys), bool)
    for rows in _find_slot_collisions(keys):
        has_collision[rows] = True
    rows = np.flatnonzero(has_collision)
    rows = rows.take(np.argsort(keys.take(rows)))
    run_lengths = np.diff(run_offsets(keys.take(rows)))
    return rows[np.repeat(run_lengths > 1, run_lengths)]


def _find_slot_collisions(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows whose hash slot is owned by another row, and those owners. Equal keys always collide."""
    bits = len(keys).bit_length() + 3
    slots = keys * GOLDEN_GAMMA
    slots >>= np.uint64(64 - bits)
    slots = slots.view(np.int64)
    rows = np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))
    table = np.empty(1 << bits, rows.dtype)
    table[slots] = rows
    slot_owners = table.take(slots)
    colliding_rows = np.flatnonzero(slot_owners != rows)
    return colliding_rows, slot_owners.take(colliding_rows)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read a uint64 at every byte offset in ``data``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    windows = sliding_uint64(data)
    hashes = (
        mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, num_extra_chunks)
    offsets = ranges(1, num_extra_chunks) << 3
    chunks = (
        windows[starts[span_ids] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += row_sums(
        mix64(mix64(chunks) + offsets.astype(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(num_extra_chunks),
    )
    return mix64(hashes)


class DirectMappedCache:
    """Fixed-size cache mapping well-mixed 64-bit keys to numbers. A new key evicts the entry in its slot."""

    def __init__(self, bits: int, dtype: type) -> None:
        self._shift = np.uint64(64 - bits)
        self._slots = np.zeros(1 << bits, [("key", np.uint64), ("value", dtype)])
        # An empty slot holds a sentinel key that maps to a different slot, so it never produces a hit.
        self._slots["key"][0] = LOW_BYTE_MASKS[8]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys, returning their values and a mask of cache hits."""
        slots = self._slots.take((keys >> self._shift).view(np.int64))
        return slots["value"], slots["key"] == keys

    def store(self, keys: np.ndarray, values: np.ndarray) -> None:
        entries = np.empty(len(keys), self._slots.dtype)
        entries["key"], entries["value"] = keys, values
        self._slots.put((keys >> self._shift).view(np.int64), entries)

    def find_or_compute(
        self, keys: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Look up keys, computing and caching misses. ``compute`` gets one ``keys`` index per distinct missing key."""
        values, is_hit = self.find(keys)
        miss_indices = np.flatnonzero(~is_hit)
        if len(miss_indices):
            missing_keys, inverse = np.unique(keys[miss_indices], return_inverse=True)
            representative_indices = np.empty(len(missing_keys), np.int64)
            representative_indices[inverse] = miss_indices
            computed = compute(representative_indices)
            self.store(missing_keys, computed)
            values[miss_indices] = computed[inverse]
        return values
