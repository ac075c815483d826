"""Vectorized Levenshtein distance threshold checks for thousands of line pairs at once.

The longer line of a pair (the pattern) is split into 64-row blocks of the distance matrix, and the shorter line (the
text) forms the columns. Each step of Myers' bit-parallel algorithm advances the blocks of all pairs by one column.
A block lags one column behind the block above it, since it depends on that block's carry. Only blocks in the band
reachable within the edit limit are computed. Distances never decrease along a diagonal, so a pair is rejected as soon
as the diagonal ending in the bottom-right cell exceeds its limit.
"""

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    run_offsets,
)

# BLOCK is both the number of rows per block and the number of columns between band updates.
BLOCK, BLOCKS_AT_ONCE = 64, 1 << 14
# The most frequent characters get distinct codes, which rarer characters reuse. Code 0 matches nothing.
ALPHABET_SIZE = 127
# The band grows quadratically with line length, so distance bounds work better for longer lines.
MAX_BANDED_LENGTH = 1 << 13
# Approximate cost of a vectorized step in single-pair steps, no matter how few pairs remain.
STEP_COST = 8
# Number of lines decoded at a time.
LINES_PER_BATCH = 1 << 7

_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(BLOCK + 1)], np.uint64)


class BandedDistances:
    """Banded edit distance checks over lines encoded as one byte per character."""

    def __init__(self, lines: list[str]) -> None:
        lines = [line if len(line) <= MAX_BANDED_LENGTH else "" for line in lines]
        self._lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        self._starts = lengths_to_offsets(self._lengths)[:-1] + BLOCK

        counts = np.zeros(1, np.int64)
        for code_points in _iter_code_points(lines):
            prev_counts = counts
            counts = np.bincount(code_points, minlength=len(counts))
            counts[: len(prev_counts)] += prev_counts
        alphabet = np.flatnonzero(counts)
        ranks = np.arange(len(alphabet))
        codes = np.zeros(len(counts), np.uint8)
        # The high bit flags characters that reuse another character's code.
        codes[alphabet[np.argsort(-counts[alphabet])]] = (
            1 + ranks % ALPHABET_SIZE + (ALPHABET_SIZE + 1) * (ranks >= ALPHABET_SIZE)
        )
        letters = np.pad(
            np.hstack(
                [codes.take(code_points) for code_points in _iter_code_points(lines)]
            ),
            BLOCK,
        )
        self._shares_codes = np.maximum.reduceat(letters, self._starts) > ALPHABET_SIZE
        self._windows = np.ndarray(
            len(letters) - BLOCK + 1, f"V{BLOCK}", letters & ALPHABET_SIZE, strides=(1,)
        )
        self._code_bits = min(len(alphabet), ALPHABET_SIZE).bit_length()

    def within(
        self, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the pairs confirmed within ``max_edits`` and the undecided pairs. All others exceed it.

        A pair is undecided if either line is empty or too long, if it matches but contains rare characters with
        shared codes, or if it is still active when too few pairs remain to benefit from vectorization.
        """
        longer, shorter = np.where(
            self._lengths[left] < self._lengths[right], [right, left], [left, right]
        )
        pattern_starts = self._starts[longer]
        text_starts = self._starts[shorter]
        max_edits = max_edits.astype(np.int64)
        height = self._lengths[longer]
        width = self._lengths[shorter]
        is_undecided = width == 0
        prefix_len = self._shared(pattern_starts, text_starts, width, 1)
        suffix_len = self._shared(
            pattern_starts + height - BLOCK,
            text_starts + width - BLOCK,
            width - prefix_len,
            -1,
        )
        height = height - prefix_len - suffix_len
        width = width - prefix_len - suffix_len

        is_match = height <= max_edits
        pair_args = np.stack(
            [
                pattern_starts + prefix_len,
                text_starts + prefix_len,
                height,
                width,
                max_edits,
            ]
        )
        pairs = np.flatnonzero(
            ~is_undecided & ~is_match & (height - width <= max_edits)
        )
        pairs = pairs[np.argsort(-height[pairs])]
        for start, end in pairwise(
            run_offsets(np.cumsum(-(-height[pairs] // BLOCK)) // BLOCKS_AT_ONCE)
        ):
            batch = pairs[start:end]
            is_match[batch], is_undecided[batch] = self._compare(*pair_args[:, batch])
        is_undecided |= is_match & (
            self._shares_codes[left] | self._shares_codes[right]
        )
        return is_match & ~is_undecided, is_undecided

    def _letters(self, starts: np.ndarray) -> np.ndarray:
        return self._windows[starts].view(np.uint8).reshape(-1, BLOCK)

    def _shared(
        self,
        pattern_starts: np.ndarray,
        text_starts: np.ndarray,
        max_len: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Return the common prefix (``direction`` 1) or suffix (-1) length, scanning from the given blocks."""
        common_len = np.zeros(len(max_len), np.int64)
        pairs = np.arange(len(max_len))
        while len(pairs := pairs[common_len[pairs] < max_len[pairs]]):
            offsets = direction * common_len[pairs]
            mismatches = (
                self._letters(pattern_starts[pairs] + offsets)
                != self._letters(text_starts[pairs] + offsets)
            )[:, ::direction]
            all_equal = ~mismatches.any(axis=1)
            common_len[pairs] += np.where(all_equal, BLOCK, mismatches.argmax(axis=1))
            pairs = pairs[all_equal]
        return np.minimum(common_len, max_len)

    def _compare(
        self,
        pattern_starts: np.ndarray,
        text_starts: np.ndarray,
        height: np.ndarray,
        width: np.ndarray,
        max_edits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the ``within`` masks for patterns of length ``height`` and texts of length ``width``."""
        length_diff = height - width
        num_blocks = -(-height // BLOCK)
        pair = lengths_to_row_indices(num_blocks)
        block = ranges(0, num_blocks)
        block_offsets = lengths_to_offsets(num_blocks)[:-1]
        top_row = block * BLOCK
        band_margin = ((max_edits - length_diff) // 2)[pair]
        band_start = top_row - length_diff[pair] - band_margin - BLOCK
        band_end = top_row + BLOCK + band_margin
        match_masks = self._places(pattern_starts[pair] + top_row)
        state = np.zeros((4, len(pair)), np.uint64)
        vp, vn, hp_carry, hn_carry = state
        vp[:] = _LOW_BIT_MASKS[BLOCK]

        # Start each pair with padding columns so that its last block finishes exactly at the end of an iteration.
        cols_done = -(-(width + num_blocks - 1) % BLOCK)
        is_match = np.zeros(len(width), bool)
        is_active = np.ones(len(width), bool)
        while (
            is_active.any()
            and width[is_active].sum()
            >= STEP_COST * (width - cols_done)[is_active].max()
        ):
            column = cols_done[pair] - block
            band = np.flatnonzero(
                is_active[pair] & (column > band_start) & (column < band_end)
            )
            column = column[band]
            band_pair = pair[band]
            is_top = block[band] == 0
            carries = (
                np.where(is_top, column >= 0, hp_carry[band - 1]),
                hn_carry[band - 1] * ~is_top,
            )
            letters = self._letters(
                text_starts[band_pair] + np.clip(column, -BLOCK, width[band_pair])
            )
            next_state = _advance_band(
                match_masks,
                band,
                band_pair,
                column,
                letters,
                vp[band],
                vn[band],
                *carries,
            )
            hp_carry[:], hn_carry[:] = 1, 0
            vp[band], vn[band], hp_carry[band], hn_carry[band] = next_state
            cols_done += BLOCK

            # The distance on the diagonal is the sum of the vertical deltas above it, minus any pending carries.
            diagonal_block = (cols_done + length_diff - 1) // (BLOCK + 1)
            row = cols_done - diagonal_block + length_diff
            above_mask = _LOW_BIT_MASKS.take(row[pair] - top_row, mode="clip")
            deltas = np.bitwise_count(vp & above_mask).astype(
                np.int64
            ) - np.bitwise_count(vn & above_mask)
            deltas += (1 + hn_carry - hp_carry).view(np.int64) * (
                block < diagonal_block[pair]
            )
            distance = (
                cols_done - diagonal_block + np.add.reduceat(deltas, block_offsets)
            )
            has_distance = (
                is_active
                & (cols_done > diagonal_block)
                & (row <= (diagonal_block + 1) * BLOCK)
            )
            is_match |= has_distance & (distance + height - row <= max_edits)
            is_active &= ~is_match & ~(has_distance & (distance > max_edits))
        return is_match, is_active

    def _places(self, starts: np.ndarray) -> np.ndarray:
        """Build the bitmask of matching rows for each character code and block (Myers' Peq table)."""
        letters = self._letters(starts)
        match_masks = np.empty((1 << self._code_bits, len(starts)), np.uint64)
        match_masks[0] = _LOW_BIT_MASKS[BLOCK]
        for bit in (1 << shift for shift in range(self._code_bits)):
            has_bit = np.packbits(letters & bit, bitorder="little").view("<u8")
            np.bitwise_and(match_masks[:bit], has_bit, out=match_masks[bit : 2 * bit])
            match_masks[:bit] &= ~has_bit
        match_masks[0] = 0
        return match_masks


def _iter_code_points(lines: list[str]) -> Iterator[np.ndarray]:
    for start in range(0, len(lines), LINES_PER_BATCH):
        yield np.frombuffer(
            "".join(lines[start : start + LINES_PER_BATCH]).encode("utf-32-le"), "<u4"
        )


def _advance_band(
    places: np.ndarray,
    band: np.ndarray,
    pair: np.ndarray,
    column: np.ndarray,
    letters: np.ndarray,
    *state: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Advance the blocks in ``band`` over ``letters``, starting at ``column``, and return their new state.

    ``places`` holds the match bitmasks. ``state`` holds the positive and negative vertical deltas (``vp``, ``vn``),
    followed by the carries of the positive and negative horizontal deltas (``hp``, ``hn``).
    """
    vp, vn, hp_carry, hn_carry = state
    has_block_above = np.append(False, pair[1:] == pair[:-1]).astype(np.uint64)
    last_row = np.uint64(BLOCK - 1)
    # Along the upper edge of a pair's band, the distance increases by one in every non-padding column.
    letters = np.ascontiguousarray(letters.T)
    edge_carries = repeat(1 - has_block_above)
    if column.min() < 0:
        has_started = np.arange(BLOCK + 1, dtype=np.int16)[:, None] >= -column.astype(
            np.int16
        )
        letters = letters * has_started[:-1]
        edge_carries = has_started[1:] & (has_block_above == 0)
    for codes, edge_carry in zip(letters, edge_carries):
        flat_indices = codes.astype(np.int64)
        flat_indices *= places.shape[1]
        flat_indices += band
        matches = places.take(flat_indices, mode="wrap")
        matches |= hn_carry
        diagonal_zero = matches & vp
        diagonal_zero += vp
        diagonal_zero ^= vp
        diagonal_zero |= matches
        diagonal_zero |= vn
        hp, hn = ~(diagonal_zero | vp), vp & diagonal_zero
        hp |= vn
        vn, vp = hp + hp, hn + hn
        vn |= hp_carry
        vp |= hn_carry
        vp |= ~(diagonal_zero | vn)
        vn &= diagonal_zero
        np.right_shift(hp[:-1], last_row, out=hp_carry[1:])
        np.right_shift(hn[:-1], last_row, out=hn_carry[1:])
        hp_carry &= has_block_above
        hp_carry |= edge_carry
        hn_carry &= has_block_above
    return vp, vn, hp >> last_row, hn >> last_row
