"""Blocking keys for near-duplicate lines, and a sketch that filters out chance key collisions.

A sample is the byte shingle with the lowest hash in the first, middle or last segment of a line. One sample from each
segment forms a MinHash fingerprint, which is stable under edits around those three shingles. A single edit can change
every shingle of a very short line, so short lines are also keyed by their deletion neighbourhood.
"""

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    distinct,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
)

# Lines with half of their shingles in common share at least one of the MINHASHES fingerprints with 99% probability.
MINHASHES, PARTS, RUN_BYTES = 32, 3, 5
# Minimum segment length. Segments of a short line overlap so that one changed word cannot replace a whole segment.
PART_BYTES = 48
# A sketch stores four bits of each of 64 samples, one bit per word. Unrelated lines differ in about 58 samples.
SKETCH_WORDS, SKETCH_RADIUS = 4, 45
# DELETIONS deletions are enough to match all lines of up to DELETION_CHARACTERS with a similarity of at least 0.8.
DELETIONS, DELETION_CHARACTERS = 3, 19
KEYS_PER_BATCH = 1 << 18

SIGNATURE_DTYPE = np.dtype(
    [("minhashes", "<u4", MINHASHES), ("sketch", "<u8", SKETCH_WORDS)]
)

_HASH_MULTIPLIERS = mix64(
    np.arange(1, max(MINHASHES, DELETION_CHARACTERS) + 1, dtype=np.uint64)
    * GOLDEN_GAMMA
) | np.uint64(1)


def compute_signatures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the MinHash fingerprints and sketch of each line. Lines must be non-empty."""
    lengths = np.diff(offsets)
    shingles = sliding_uint64(data)[:-1] & LOW_BYTE_MASKS[RUN_BYTES]
    for remaining in range(1, RUN_BYTES):
        shingles[offsets[1:][lengths >= remaining] - remaining] &= LOW_BYTE_MASKS[
            remaining
        ]
    widths = np.maximum(-(-lengths // PARTS), np.minimum(lengths, PART_BYTES))
    bounds = lengths_to_offsets(widths)[:-1]
    samples = np.empty((MINHASHES, PARTS, len(lengths)), np.uint32)
    in_segment = np.tile([False, True, False], len(lengths))
    for segment in range(PARTS):
        starts = (lengths - widths) * segment // (PARTS - 1)
        salted = shingles[
            np.repeat(
                in_segment,
                np.column_stack([starts, widths, lengths - widths - starts]).ravel(),
            )
        ]
        salted |= np.uint64(segment << 8 * RUN_BYTES)
        hashes = mix64(salted).astype(np.uint32)
        permuted = np.empty_like(hashes)
        for i, multiplier in enumerate(_HASH_MULTIPLIERS[:MINHASHES].astype(np.uint32)):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted),
                bounds,
                out=samples[i, segment],
            )

    samples = mix64(samples.astype(np.uint64))
    signatures = np.empty(len(lengths), SIGNATURE_DTYPE)
    signatures["minhashes"] = samples.sum(axis=1).T >> np.uint64(32)
    sketch_samples = np.ascontiguousarray(
        samples.reshape(MINHASHES * PARTS, len(lengths))[:64].T, np.uint8
    )
    for bit in range(SKETCH_WORDS):
        signatures["sketch"][:, bit] = np.packbits(sketch_samples >> bit & 1).view(
            "<u8"
        )
    return signatures


def sketch_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count how many of the 64 bit positions differ in any sketch word. Words are on the first axis."""
    return np.bitwise_count(np.bitwise_or.reduce(left ^ right))


def allowed_edits(length: np.ndarray | int, similarity: float) -> np.ndarray:
    """Return the maximum edit distance at which two lines are similar, given the length of the longer one."""
    return np.floor((1 - similarity) * length + 1e-9)


def generate_deletion_keys(
    lines: pa.Array, similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and row indices for all allowed deletion variants of lines of up to ``DELETION_CHARACTERS``."""
    lengths = pc.utf8_length(lines).to_numpy()
    for length in distinct(lengths).tolist():
        weights = _build_deletion_weights(
            length, min(int(allowed_edits(length, similarity)), DELETIONS, length)
        )
        same_length_rows = np.flatnonzero(lengths == length)
        for rows in np.array_split(
            same_length_rows, -(-len(same_length_rows) * len(weights) // KEYS_PER_BATCH)
        ):
            code_points = np.frombuffer(
                "".join(lines.take(rows).to_pylist()).encode("utf-32-le"), "<u4"
            )
            keys = mix64(code_points.astype(np.uint64)).reshape(-1, length) @ weights.T
            yield mix64(keys.ravel()), np.repeat(rows, len(weights))


@cache
def _build_deletion_weights(length: int, deletions: int) -> np.ndarray:
    """Build hash weights per deletion variant: 0 for a deleted character, else the multiplier of its new position."""
    variants = [
        indices
        for n in range(max(deletions, 0) + 1)
        for indices in combinations(range(length), length - n)
    ]
    weights = np.zeros((len(variants), length), np.uint64)
    for row, indices in zip(weights, variants):
        row[list(indices)] = _HASH_MULTIPLIERS[: len(indices)]
    return weights
