"""Levenshtein distance between two lines, and vectorized lower bounds for batches of pairs."""

from collections.abc import Callable, Iterator
from itertools import pairwise, repeat

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm.arrays import (
    distinct,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    row_sums,
    run_offsets,
)

# Long lines are first aligned on short, evenly spaced anchors, each searched for near its expected position.
ANCHOR_STEP = 48
ANCHOR_LENGTH = 12
ANCHOR_DRIFT = 256
# Lower-bound settings: number of character classes, characters per block, and blocks searched per batch.
CLASSES = 32
BLOCK_LENGTH = 64
BLOCKS_AT_ONCE = 1 << 12
# Up to this many blocks are searched in a single batch, regardless of their window widths.
SMALL_BLOCK_COUNT = 1 << 9
# Block search takes quadratic time, so longer lines skip it and rely on the upper bounds in ``are_similar``.
SEARCH_LENGTH_THRESHOLD = 1 << 14


def are_similar(first: str, second: str, threshold: float) -> bool:
    """Return whether the normalized similarity, ``1 - distance / longer length``, is at least ``threshold``.

    Upper bounds take roughly linear time on similar lines and resolve most cases without the exact distance.
    """
    max_edits = _max_allowed_edits(first, second, threshold)
    return abs(len(first) - len(second)) <= max_edits and (
        _segments_within_budget(first, second, max_edits, edit_distance)
        or edit_distance(first, second) <= max_edits
    )


def are_plainly_similar(first: str, second: str, threshold: float) -> bool:
    """Check similarity using an upper bound that replaces each differing span in full. False is inconclusive."""
    max_edits = _max_allowed_edits(first, second, threshold)
    first, second = _strip_common_affixes(first, second)
    return max(len(first), len(second)) <= max_edits or _segments_within_budget(
        first, second, max_edits, _diff_span_length
    )


def _max_allowed_edits(first: str, second: str, threshold: float) -> int:
    return int((1 - threshold) * max(len(first), len(second)) + 1e-9)


def _segments_within_budget(
    first: str, second: str, budget: int, cost_fn: Callable[[str, str], int]
) -> bool:
    """Return whether the aligned segments cost at most ``budget``. Unevaluated segments count at full length."""
    differences = [
        (left, right)
        for left, right in _split_at_anchors(first, second)
        if left != right
    ]
    excess = sum(max(len(left), len(right)) for left, right in differences) - budget
    for left, right in differences:
        if excess <= 0 or budget < 0:
            break
        edits = cost_fn(left, right)
        excess = excess - max(len(left), len(right)) + edits
        budget = budget - edits
    return excess <= 0


def edit_distance(first: str, second: str) -> int:
    """Compute Levenshtein distance with Myers' bit-parallel algorithm, storing each DP column as +1/-1 delta masks."""
    first, second = _strip_common_affixes(first, second)
    char_masks: dict[str, int] = {}
    for pos, character in enumerate(first):
        char_masks[character] = char_masks.get(character, 0) | 1 << pos

    column_mask = (1 << len(first)) - 1
    v_plus, v_minus = column_mask, 0
    for matches in map(char_masks.get, second, repeat(0)):
        diag_zero = (((matches & v_plus) + v_plus) ^ v_plus) | matches | v_minus
        # Invert bits by XOR with the column mask, because bitwise operations on large negative integers are slow.
        h_plus = (v_minus | column_mask ^ (diag_zero | v_plus)) << 1 | 1
        v_plus = (
            (v_plus & diag_zero) << 1 | column_mask ^ (diag_zero | h_plus)
        ) & column_mask
        v_minus = h_plus & diag_zero
    return len(second) + v_plus.bit_count() - (v_minus & column_mask).bit_count()


class DistanceBounds:
    """Vectorized prefilter that rejects most distant line pairs using lower bounds, with no false negatives."""

    def __init__(self, lines: list[str]) -> None:
        self.lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        self._starts = lengths_to_offsets(self.lengths)
        # Pad the buffer: every window is scanned to the widest width in its batch, which may overrun the last line.
        self._letters = np.zeros(
            self._starts[-1] + 2 * SEARCH_LENGTH_THRESHOLD, np.uint8
        )
        self._counts = np.empty((len(lines), CLASSES), np.int32)
        for start, end in pairwise(
            run_offsets(self._starts[:-1] // (BLOCK_LENGTH * BLOCKS_AT_ONCE))
        ):
            char_classes = np.frombuffer(
                "".join(lines[start:end]).encode("utf-32-le"), "<u4"
            ) & (CLASSES - 1)
            bins = (
                lengths_to_row_indices(self.lengths[start:end]) * CLASSES + char_classes
            )
            self._letters[self._starts[start] : self._starts[end]] = char_classes
            self._counts[start:end] = np.bincount(
                bins, minlength=CLASSES * (end - start)
            ).reshape(-1, CLASSES)

    def share_enough_letters(
        self, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Check the cheapest bound, bag distance: each unmatched character in the longer line costs one edit."""
        shared = np.minimum(self._counts[left], self._counts[right]).sum(axis=1)
        return np.maximum(self.lengths[left], self.lengths[right]) - shared <= max_edits

    def may_be_within(
        self, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return a mask that is false only for line pairs whose distance is guaranteed to exceed ``max_edits``."""
        longer, shorter = np.where(
            self.lengths[left] < self.lengths[right], [right, left], [left, right]
        )
        is_candidate = self.share_enough_letters(left, right, max_edits)
        pairs = np.flatnonzero(
            is_candidate & (self.lengths[longer] <= SEARCH_LENGTH_THRESHOLD)
        )
        is_candidate[pairs] = (
            self._block_edits(
                longer[pairs], shorter[pairs], max_edits[pairs].astype(np.int64)
            )
            <= max_edits[pairs]
        )
        return is_candidate

    def _block_edits(
        self, longer: np.ndarray, shorter: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Compute a lower bound by summing the best match cost of each block in the window ``max_edits`` allows."""
        block_counts = -(-self.lengths[longer] // BLOCK_LENGTH)
        pair = lengths_to_row_indices(block_counts)
        pos = ranges(0, block_counts) * BLOCK_LENGTH
        long_len = self.lengths[longer][pair]
        short_len = self.lengths[shorter][pair]
        sizes = np.minimum(long_len - pos, BLOCK_LENGTH)
        slack = (max_edits[pair] - (long_len - short_len)) // 2
        window_pos = np.maximum(pos - (long_len - short_len) - slack, 0)
        widths = np.maximum(np.minimum(pos + sizes + slack, short_len) - window_pos, 1)
        starts = self._starts[longer][pair] + pos
        window_starts = self._starts[shorter][pair] + window_pos

        costs = np.empty(len(pair), np.int64)
        width_buckets = (2 * np.log2(widths)).astype(int)
        if len(pair) <= SMALL_BLOCK_COUNT:
            width_buckets[:] = 0
        for bucket in distinct(width_buckets):
            bucket_rows = np.flatnonzero(width_buckets == bucket)
            for rows in np.array_split(
                bucket_rows, -(-len(bucket_rows) // BLOCKS_AT_ONCE)
            ):
                costs[rows] = self._best_matches(
                    starts[rows], sizes[rows], window_starts[rows], widths[rows].max()
                )
        return row_sums(costs, lengths_to_offsets(block_counts))

    def _best_matches(
        self,
        starts: np.ndarray,
        sizes: np.ndarray,
        window_starts: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Run Myers' approximate search for each block in its window. Short blocks are left-padded with wildcards."""
        one = np.uint64(1)
        high_bit = np.uint64(1 << BLOCK_LENGTH - 1)
        padding = (one << (BLOCK_LENGTH - sizes).astype(np.uint64)) - one
        mask_offsets = np.arange(len(starts)) * CLASSES
        char_masks = np.repeat(padding, CLASSES)
        padded_starts = starts + sizes - BLOCK_LENGTH
        for pos in range(BLOCK_LENGTH - sizes.max(), BLOCK_LENGTH):
            char_masks[
                mask_offsets + self._letters.take(padded_starts + pos, mode="clip")
            ] |= np.uint64(1 << pos)

        v_plus = ~padding
        v_minus = np.zeros_like(padding)
        cost = sizes.astype(np.uint8)
        min_cost = cost.copy()
        for char_classes in sliding_window_view(self._letters, width)[window_starts].T:
            matches = char_masks.take(mask_offsets + char_classes)
            diag_zero = (((matches & v_plus) + v_plus) ^ v_plus) | matches | v_minus
            h_plus = v_minus | ~(diag_zero | v_plus)
            h_minus = v_plus & diag_zero
            cost += h_plus >= high_bit
            cost -= h_minus >= high_bit
            np.minimum(min_cost, cost, out=min_cost)
            h_plus += h_plus
            v_plus = h_minus + h_minus | ~(diag_zero | h_plus)
            v_minus = h_plus & diag_zero
        return min_cost


def _diff_span_length(first: str, second: str) -> int:
    """Return the length of the span from the first difference to the last, an upper bound on the distance."""
    return max(map(len, _strip_common_affixes(first, second)))


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, located by the highest differing bit of the strings read as integers."""
    for _ in range(2):
        size = min(len(first), len(second))
        first_bytes = first[:size].encode("utf-32-be")
        second_bytes = second[:size].encode("utf-32-be")
        prefix_len = (
            size
            - (
                (
                    int.from_bytes(first_bytes) ^ int.from_bytes(second_bytes)
                ).bit_length()
                + 31
            )
            // 32
        )
        first = first[prefix_len:][::-1]
        second = second[prefix_len:][::-1]
    return first, second


def _split_at_anchors(first: str, second: str) -> Iterator[tuple[str, str]]:
    """Yield segment pairs split at matching anchors. Their distances sum to an upper bound on the full distance."""
    first_start = second_start = 0
    for pos in range(ANCHOR_STEP, len(first) - ANCHOR_LENGTH, ANCHOR_STEP):
        anchor = first[pos : pos + ANCHOR_LENGTH]
        expected = second_start + pos - first_start
        before = second.rfind(anchor, second_start, expected + ANCHOR_LENGTH)
        after = second.find(
            anchor, expected, expected + pos - first_start + ANCHOR_DRIFT
        )
        match_pos = (
            before
            if after < 0 or (before >= 0 and expected - before <= after - expected)
            else after
        )
        if match_pos >= 0:
            yield first[first_start:pos], second[second_start:match_pos]
            first_start, second_start = pos, match_pos
    yield first[first_start:], second[second_start:]
