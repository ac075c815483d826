"""Tokenize full documents with a ``tokenizers`` file, several times faster than encoding them one by one.

Most words in a corpus are repeats, so texts are split into pieces at boundaries that no token can span. Each worker
looks up the pieces' token ids in a fixed-size cache and only sends cache misses to the tokenizer.
"""

import os
import zlib
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import AddedToken, Tokenizer

from tillbook.llm.arrays import (
    DirectMappedCache,
    hash_spans,
    lengths_to_offsets,
    ranges,
)
from tillbook.llm.batches import (
    Columns,
    to_binary_array,
    flatten_bytes,
    map_slices,
    prepare_session,
)
from tillbook.llm.corpus import prepare_texts

CACHE_BITS = 22
CACHED_IDS = 1 << 23
PIECES_PER_BATCH = 200

# Delimits the pieces within one tokenizer input. It contains a piece boundary, so it cannot occur inside a piece.
SEPARATOR = "<|piece end|>"
# If encoding this text in pieces changes its token ids, the encoder falls back to encoding whole texts.
PROBE_TEXT = "It's 12,345.6 km:  naïve\n\nwords ,  and\tsigns!?\n日本語 x;y \n Über.\n"


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_ALPHANUMERIC = _byte_class(bytes(byte for byte in range(128) if chr(byte).isalnum()))
_PUNCTUATION = _byte_class(b".,!?;:")
_VISIBLE_ASCII = _byte_class(bytes(range(0x21, 0x7F)))
# UTF-8 lead bytes of characters that cannot be whitespace.
_VISIBLE_LEAD_BYTES = _VISIBLE_ASCII | _byte_class(
    bytes([*range(0xC3, 0xE1), *range(0xE4, 0xEF)])
)


class Encoding:
    """A tokenizer file and its end-of-document token id. The file must exist at ``path`` on every node.

    Binary columns store token ids as ``dtype``: little-endian uint16 if all ``size`` ids fit, otherwise uint32.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self.path = path
        self.end_id = end_id
        self.size = max(Tokenizer.from_file(path).get_vocab_size(), end_id + 1)
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        ids, offsets = _get_encoder(self.path).encode(texts)
        return np.insert(
            ids.astype(self.dtype), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))

    def unpack(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack a binary column into flattened token ids and per-row offsets."""
        data, offsets = flatten_bytes(column)
        return data.view(self.dtype), offsets // self.dtype.itemsize


def tokenize(documents: DataFrame, encoding: Encoding) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and binary ``ids`` for each row. Null or empty text yields only ``end_id``."""

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoding.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets),
        }

    return map_slices(
        prepare_texts(documents),
        "text",
        encode_batch,
        "doc_id long, n_tokens long, ids binary",
    )


def count_tokens(documents: DataFrame, encoding: Encoding, *carried: str) -> DataFrame:
    """Return ``doc_id``, the ``carried`` passthrough columns and ``n_tokens`` (including ``end_id``) for each row."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        lengths = np.diff(encoding.encode(batch["text"])[1])
        return {name: batch[name] for name in ("doc_id", *carried)} | {
            "n_tokens": lengths
        }

    texts_df = prepare_texts(documents, *carried)
    return map_slices(
        texts_df,
        "text",
        count_batch,
        f"{texts_df.drop('text').schema.toDDL()}, n_tokens long",
    )


def with_checksums(rows: DataFrame, encoding: Encoding) -> DataFrame:
    """Add ``ids_crc32``: the CRC-32 of column ``ids`` as little-endian 32-bit integers."""
    prepare_session(rows.sparkSession)
    dtype = encoding.dtype

    def ids_crc32(ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                zlib.crc32(np.frombuffer(row, dtype).astype("<u4"))
                for row in ids.to_pylist()
            ],
            pa.int64(),
        )

    return rows.withColumn("ids_crc32", arrow_udf(ids_crc32, "long")("ids"))


class _CachingEncoder:
    def __init__(self, path: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = _load_tokenizer(path)
        expected_ids = self._tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
        self._tokenizer.add_tokens([AddedToken(SEPARATOR, normalized=False)])
        self._forget()
        self._takes_pieces = (
            self._encode_in_pieces(pa.array([PROBE_TEXT]))[0].tolist() == expected_ids
        )
        if not self._takes_pieces:
            self._tokenizer = _load_tokenizer(path)

    def _forget(self) -> None:
        self._places = DirectMappedCache(CACHE_BITS, np.int64)
        self._ids, self._used = np.empty(CACHED_IDS, np.uint32), 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._takes_pieces:
            return self._encode_whole(texts.to_pylist())
        if self._used >= CACHED_IDS:
            self._forget()
        return self._encode_in_pieces(texts)

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoded.ids
            for encoded in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_in_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        bounds = _find_piece_boundaries(data, offsets)
        raw_bytes = data.tobytes()

        def encode_misses(piece_indices: np.ndarray) -> np.ndarray:
            spans = zip(
                bounds[piece_indices].tolist(), bounds[piece_indices + 1].tolist()
            )
            return self._remember([raw_bytes[start:end] for start, end in spans])

        entries = self._places.find_or_compute(
            hash_spans(data, bounds[:-1], np.diff(bounds)), encode_misses
        )
        counts = entries & 0xFFFFFFFF
        return (
            self._ids.take(ranges(entries >> 32, counts)),
            lengths_to_offsets(counts)[np.searchsorted(bounds, offsets)],
        )

    def _remember(self, pieces: list[bytes]) -> np.ndarray:
        """Encode and cache new pieces. Return each one's buffer offset (high 32 bits) and token count (low 32 bits)."""
        separator = SEPARATOR.encode()
        inputs = [
            separator.join([*batch, b""]).decode(errors="replace")
            for batch in batched(pieces, PIECES_PER_BATCH)
        ]
        ids, _ = self._encode_whole(inputs)
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(SEPARATOR))
        starts = np.concatenate([[0], ends[:-1] + 1])
        write_offset, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.concatenate([self._ids[:write_offset], ids])
        else:
            self._ids[write_offset : self._used] = ids
        return (write_offset + starts) << 32 | (ends - starts)


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _CachingEncoder:
    return _CachingEncoder(path)


def _load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _find_piece_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries, each word's leading space and trailing punctuation, and line ends."""
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary[1:-1] = _ALPHANUMERIC.take(prev_bytes) & _PUNCTUATION.take(next_bytes)
    line_ends = np.flatnonzero(next_bytes == ord("\n"))
    is_boundary[line_ends + 1] = _VISIBLE_ASCII.take(prev_bytes[line_ends])
    spaces = np.flatnonzero(prev_bytes == ord(" "))
    is_boundary[spaces] = _VISIBLE_LEAD_BYTES.take(next_bytes[spaces])
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
