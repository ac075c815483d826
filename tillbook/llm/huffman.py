"""Length-limited canonical Huffman coding, vectorized over rows of token ids."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillbook.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    row_sums,
    run_offsets,
)

# Bounds the decoding table, which has 2 ** (maximum code length) entries.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute each id's optimal code length, at most ``max_bits``, using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS} and leave room for {len(used_ids)} ids"
        )
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[ids_by_frequency]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(weights))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int64)
    # A single-symbol alphabet still needs a one-bit code.
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[ids_by_frequency[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


@dataclass(frozen=True)
class EncodedRows:
    """Byte-aligned rows of encoded ids. Each block has a checkpoint holding its bit offset within the row."""

    data: np.ndarray
    offsets: np.ndarray
    checkpoints: np.ndarray
    checkpoint_offsets: np.ndarray


@dataclass(frozen=True)
class HuffmanCode:
    """Canonical Huffman code. Codewords are assigned by length and then id, so ``lengths`` fully defines the code."""

    lengths: np.ndarray
    block_tokens: int

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _shares(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids in canonical order and the number of decoding table entries for each."""
        used_ids = np.flatnonzero(self.lengths)
        sorted_ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return sorted_ids, 1 << (self._longest - self.lengths[sorted_ids])

    @cached_property
    def _words(self) -> np.ndarray:
        """The codeword for each id, left-aligned in 64 bits."""
        sorted_ids, entry_counts = self._shares
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[sorted_ids] = lengths_to_offsets(entry_counts)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._longest)
        return codewords

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping each bit pattern to ``id << 5 | length`` for its leading codeword."""
        sorted_ids, entry_counts = self._shares
        return np.repeat(
            (sorted_ids << 5 | self.lengths[sorted_ids]).astype(np.uint32), entry_counts
        )

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedRows:
        """Encode rows of ids, most significant bit first. Rows must be non-empty."""
        ids = ids.astype(np.intp)
        widths = self.lengths.take(ids)
        widths[offsets[1:] - 1] += -row_sums(widths, offsets) % 8
        bit_offsets = lengths_to_offsets(widths)

        # Sum codewords starting in the same 32-bit word into 64 bits; the lower half carries over to the next word.
        word_index = bit_offsets[:-1] >> 5
        runs = run_offsets(word_index)
        sums = np.zeros(bit_offsets[-1] // 32 + 2, np.uint64)
        sums[word_index[runs[:-1]] + 1] = row_sums(
            self._words.take(ids) >> (bit_offsets[:-1] & 31).view(np.uint64), runs
        )
        packed = (sums[1:] >> np.uint64(32) | sums[:-1]).astype(">u4")

        block_counts = -(-np.diff(offsets) // self.block_tokens)
        row_start = offsets[lengths_to_row_indices(block_counts)]
        checkpoints = (
            bit_offsets[row_start + ranges(0, block_counts) * self.block_tokens]
            - bit_offsets[row_start]
        )
        return EncodedRows(
            packed.view(np.uint8)[: bit_offsets[-1] >> 3],
            bit_offsets[offsets] >> 3,
            checkpoints,
            lengths_to_offsets(block_counts),
        )

    def decode(
        self, encoded: EncodedRows, skip: np.ndarray, take: np.ndarray
    ) -> np.ndarray:
        """Return ``take`` ids from each row after the first ``skip``, decoding only the blocks that contain them."""
        first_block = skip // self.block_tokens
        block_counts = -(-(skip + take) // self.block_tokens) - first_block
        row = lengths_to_row_indices(block_counts)
        block = ranges(first_block, block_counts)
        bit_offsets = (
            8 * encoded.offsets[row]
            + encoded.checkpoints[encoded.checkpoint_offsets[row] + block]
        )
        counts = np.minimum(
            (skip + take)[row] - block * self.block_tokens, self.block_tokens
        )
        ids = self._decode_blocks(encoded.data, bit_offsets, counts)
        slice_starts = (
            lengths_to_offsets(block_counts)[:-1] * self.block_tokens
            + skip % self.block_tokens
        )
        return ids.ravel().take(ranges(slice_starts, take))

    def _decode_blocks(
        self, data: np.ndarray, bit_offsets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode independent blocks in lockstep, using one vectorized table lookup per step."""
        lookahead = sliding_uint64(data, ">").astype(np.int64)
        longest_first = np.argsort(-counts)
        bit_offsets = bit_offsets[longest_first]
        ids = np.zeros((self.block_tokens, len(counts)), np.uint32)
        active_counts = np.searchsorted(
            -counts[longest_first], -np.arange(counts.max(initial=0))
        )
        unused_bits = 64 - self._longest
        pattern_mask = (1 << self._longest) - 1
        for step, num_active in enumerate(active_counts.tolist()):
            cursors = bit_offsets[:num_active]
            entries = self._table.take(
                lookahead.take(cursors >> 3) >> (unused_bits - (cursors & 7))
                & pattern_mask
            )
            ids[step, :num_active] = entries
            cursors += entries & 31
        return ids.T[np.argsort(longest_first)] >> 5
