"""Vectorised word splitting, hashing and normalisation on UTF-8 bytes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import hash_spans, lengths_to_offsets, row_sums
from tillbook.llm.batches import flatten_bytes

_SPACE = ord(" ")

# Non-ASCII spaces and punctuation, as UTF-8 (lead byte, min second byte, max second byte, length):
# U+00A0 to U+00BF, U+2000 to U+203F and U+3000 to U+303F.
_WIDE_PUNCTUATION = [
    (0xC2, 0xA0, 0xBF, 2),
    (0xE2, 0x80, 0x80, 3),
    (0xE3, 0x80, 0x80, 3),
]


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in ``data``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Join each text's words with single spaces, and return the bytes and per-text offsets."""
        word_counts = np.diff(self.offsets)
        separators = np.delete(
            self.starts + self.lengths, self.offsets[1:][word_counts > 0] - 1
        )
        data = self.data.copy()
        keep_mask = self.inside.copy()
        data[separators], keep_mask[separators] = ord(" "), True
        return data[keep_mask], lengths_to_offsets(
            row_sums(self.lengths + 1, self.offsets) - (word_counts > 0)
        )


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace without normalising them."""
    data, offsets = flatten_bytes(texts)
    return _words(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def tokenize_alphanumeric(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase runs of letters and digits. Non-ASCII symbols count as letters."""
    return _words(*_letters(texts))


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the same result as ``tokenize_alphanumeric(texts).joined()`` without computing word spans."""
    data, offsets, word_mask = _letters(texts)
    follows_letter = np.append(False, word_mask)
    follows_letter[offsets] = False
    keep_mask = word_mask | follows_letter[:-1]
    collapsed = ((data - _SPACE) * word_mask + _SPACE)[keep_mask]
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    last_indices = offsets[1:][np.diff(offsets) > 0] - 1
    trailing_spaces = last_indices[collapsed[last_indices] == _SPACE]
    return np.delete(collapsed, trailing_spaces), offsets - np.searchsorted(
        trailing_spaces, offsets
    )


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased bytes, per-text offsets and a mask of the bytes that belong to a letter or digit."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    word_mask = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    lead_indices = np.flatnonzero(data >= 0xC2)
    first_bytes = data[lead_indices]
    second_bytes = data[lead_indices + 1]
    for lead_byte, low, high, width in _WIDE_PUNCTUATION:
        punctuation_starts = lead_indices[
            (first_bytes == lead_byte) & (second_bytes >= low) & (second_bytes <= high)
        ]
        word_mask[punctuation_starts[:, None] + np.arange(width)] = False
    return data, offsets, word_mask


def _words(data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray) -> WordSpans:
    continues = np.zeros(len(data) + 1, bool)
    np.logical_and(word_mask[1:], word_mask[:-1], out=continues[1:-1])
    continues[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues[:-1])
    last_indices = np.flatnonzero(word_mask & ~continues[1:])
    return WordSpans(
        data,
        word_mask,
        starts,
        last_indices - starts + 1,
        np.searchsorted(starts, offsets),
    )
