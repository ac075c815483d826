"""Pack documents into training sequences using the minimum bin slack heuristic.

Each document is split into full-window chunks and one remainder. Packing is planned on the histogram of chunk
lengths, whose size depends on the window rather than the corpus: the longest remaining length starts a window, a
bitset subset-sum finds the lengths that fill it best, and that pattern is repeated while enough chunks remain.
Spark then ranks the chunks of each length, and a chunk's rank determines its position.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from tillbook.llm.arrays import lengths_to_offsets, lengths_to_row_indices, ranges
from tillbook.llm.batches import Columns, to_binary_array, to_list_array, map_slices
from tillbook.llm.corpus import prepare_texts
from tillbook.llm.tokens import Encoding
from tillbook.operators.ordering import with_row_number
from tillbook.sources.workspace import materialize


@dataclass(frozen=True)
class PackingPattern:
    """A window layout with ``counts[length]`` chunks of each length, repeated ``windows`` times."""

    counts: Mapping[int, int]
    windows: int

    @property
    def fill(self) -> int:
        return sum(length * count for length, count in self.counts.items())


def pack(
    documents: DataFrame, encoding: Encoding, capacity: int = 2048, max_slack: int = 16
) -> DataFrame:
    """Pack all tokens of ``documents`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``,
    ``sequence_id`` and ``offset`` (both contiguous from 0), and its binary ``ids`` in ``encoding.dtype``.

    If even the best pattern leaves more than ``max_slack`` tokens unused, its windows are concatenated and split
    again, so only the last sequence can have more slack. With ``max_slack=capacity``, remainders are never split.

    Null or empty text encodes to just the end token, and long text is never truncated. Rows with null or duplicate
    ids are packed too, so a document repeated in a mixture is packed once per occurrence. Chunks of equal length are
    ordered deterministically. Other columns are ignored, and empty input produces no chunks.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    tokenized = map_slices(
        prepare_texts(documents),
        "text",
        partial(_tokenize_and_split, encoding, capacity),
        schema,
    )
    # Ordering by hash spreads out adjacent chunks. Materializing keeps the generated ids stable for the join below.
    key_columns = {
        "piece": monotonically_increasing_id(),
        "draw": xxhash64("doc_id", "start", "doc_tokens", "ids"),
    }
    chunks = materialize(tokenized.withColumns(key_columns), "zstd")

    histogram = dict(chunks.groupBy("length").count().collect())
    slots = _slots(
        documents.sparkSession,
        list(plan_windows(histogram, capacity)),
        capacity,
        max_slack,
    )
    ranked = with_row_number(
        chunks.select("piece", "length", "draw"),
        ["draw", "piece"],
        "rank",
        by=["length"],
    )
    index = "(rank - first_rank)"
    positions = (
        ranked.join(broadcast(slots), "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "piece",
            f"origin + {index} div per_window * stride + {index} % per_window * length AS place",
        )
    )
    return _assign_sequences(
        chunks.join(positions.hint("shuffle_hash"), "piece"),
        capacity,
        encoding.dtype.itemsize,
    )


def assemble_sequences(
    chunks: DataFrame, encoding: Encoding, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Build sequences from ``pack`` output: ``sequence_id``, ``input_ids``, ``n_tokens`` and the chunk ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """

    def pad_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoding.unpack(batch["ids"])
        lengths = np.diff(offsets)
        bounds = lengths_to_offsets(
            np.where(np.bitwise_count(lengths) == 1, lengths, capacity)
        )
        padded = np.full(bounds[-1], pad_id, np.int32)
        padded[ranges(bounds[:-1], lengths)] = ids
        passthrough = {name: batch[name] for name in ("sequence_id", "offsets")}
        return passthrough | {
            "input_ids": to_list_array(padded, bounds),
            "n_tokens": lengths,
        }

    sequences = chunks.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sort_array(collect_list("offset")).alias("offsets"),
    )
    schema = (
        "sequence_id long, input_ids array<int>, n_tokens long, offsets array<long>"
    )
    return map_slices(sequences, "ids", pad_batch, schema)


def plan_windows(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns that cover ``histogram``, the number of chunks of each length.

    Each pattern reduces some length's count to less than one window needs and to under half its previous value. This
    bounds the number of patterns at about ``capacity * log2(capacity)``, regardless of the number of chunks.
    """
    remaining = Counter(histogram)
    lengths = sorted(+remaining)
    while lengths:
        counts = _fill_window(lengths, remaining, capacity)
        num_windows = min(
            remaining[length] // count for length, count in counts.items()
        )
        yield PackingPattern(counts, num_windows)
        for length, count in counts.items():
            remaining[length] -= num_windows * count
            if not remaining[length]:
                lengths.remove(length)


def _fill_window(
    lengths: Sequence[int], histogram: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Select the longest chunk and the subset of other chunks that best fills the rest of its window."""
    longest = lengths[-1]
    free_space = capacity - longest
    # Bit s of ``sums`` is set if a subset of the chunks so far sums to s. Try long chunks first to save short ones.
    sums, mask, history = 1, (2 << free_space) - 1, []
    for length in reversed(lengths[: bisect_right(lengths, free_space)]):
        history.append((length, sums))
        available = min(histogram[length] - (length == longest), free_space // length)
        group_size = 1
        while available:
            group_size = min(group_size, available)
            sums |= (sums << group_size * length) & mask
            available = available - group_size
            group_size = 2 * group_size
        if sums >> free_space:
            break

    counts = Counter({longest: 1})
    remaining = sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        while not previous_sums >> remaining & 1:
            counts[length] += 1
            remaining -= length
    return counts


def _tokenize_and_split(
    encoding: Encoding, capacity: int, batch: pa.RecordBatch
) -> Columns:
    ids, offsets = encoding.encode(batch["text"])
    doc_lengths = np.diff(offsets)
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = lengths_to_row_indices(chunk_counts)
    starts = ranges(0, chunk_counts) * capacity
    bounds = np.append(offsets[doc_indices] + starts, len(ids))
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": starts,
        "length": np.diff(bounds),
        "doc_tokens": doc_lengths[doc_indices],
        "ids": to_binary_array(ids, bounds),
    }


def _slots(
    spark: SparkSession, patterns: list[PackingPattern], capacity: int, max_slack: int
) -> DataFrame:
    """Build a lookup table from chunk rank ranges to global token offsets, with one row per pattern and length."""

    def exceeds_max_slack(pattern: PackingPattern) -> bool:
        return capacity - pattern.fill > max_slack

    rows, assigned, pattern_offset = [], Counter(), 0
    for pattern in sorted(patterns, key=exceeds_max_slack):
        stride = pattern.fill if exceeds_max_slack(pattern) else capacity
        offset = pattern_offset
        for length, count in pattern.counts.items():
            rows.append(
                (
                    length,
                    assigned[length] + 1,
                    assigned[length] + count * pattern.windows,
                    count,
                    offset,
                    stride,
                )
            )
            assigned[length] += count * pattern.windows
            offset += count * length
        pattern_offset += stride * pattern.windows
    names = ["length", "first_rank", "last_rank", "per_window", "origin", "stride"]
    return spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, len(names)).T), names=names)
    )


def _assign_sequences(chunks: DataFrame, capacity: int, id_bytes: int) -> DataFrame:
    """Convert global positions to sequence ids and offsets, splitting any chunk that crosses a window boundary."""
    head_length = least("length", capacity - col("place") % capacity)
    parts = array(
        struct(lit(0).cast("long").alias("skipped"), head_length.alias("taken")),
        struct(
            head_length.alias("skipped"), (col("length") - head_length).alias("taken")
        ),
    )
    return (
        chunks.select("*", inline(parts))
        .filter("taken > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            "doc_tokens",
            f"(place + skipped) div {capacity} AS sequence_id",
            f"(place + skipped) % {capacity} AS offset",
            f"substring(ids, int(skipped * {id_bytes} + 1), int(taken * {id_bytes})) AS ids",
        )
    )
