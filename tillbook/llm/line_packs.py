"""Per-line metadata and signatures for duplicate searches, packed many lines to a row.

Every search scans all lines, and Spark's per-row overhead for transfers to Python far exceeds the cost of one line.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tillbook.llm.arrays import run_offsets
from tillbook.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    flatten_bytes,
    rebatch,
    map_batches,
    map_groups,
)
from tillbook.llm.line_keys import MINHASHES, SKETCH_WORDS
from tillbook.sources.workspace import materialize

# Lines per packed row, and MinHash fingerprints per column. Each pass shuffles one such column.
PACK_LINES, MINHASHES_PER_PASS = 64, 8
# Minimum number of shuffle buckets for deduplication, and target number of distinct lines per bucket.
LOTS, LOT_LINES = 64, 1 << 14
# Size of the duplicate digest bitmap in 64-bit words. As it saturates, false positives add to the shuffle.
DUPLICATE_BITMAP_WORDS = 1 << 18

MINHASH_COLUMNS = [f"minhashes_{i}" for i in range(MINHASHES // MINHASHES_PER_PASS)]
MEMBER_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("doc_id", "<i8"), ("line_no", "<i4"), ("length", "<i4")]
)
LINE_DTYPE = np.dtype(
    [
        ("digest", "<u8"),
        ("member", MEMBER_DTYPE),
        ("characters", "<i8"),
        ("sketch", "<u8", SKETCH_WORDS),
    ]
    + [(name, "<u4", MINHASHES_PER_PASS) for name in MINHASH_COLUMNS]
)
PACKS_SCHEMA = ", ".join(f"{name} binary" for name in LINE_DTYPE.names)
BUCKET_PACKS_SCHEMA = "bucket long, members binary"


@dataclass(frozen=True)
class DistinctLines:
    """Packs from which ``unpack_distinct_lines`` reads the first occurrence of each of ``count`` distinct lines.

    Reading them requires ``suspects``, a broadcast bitmap of the ``repeated`` digests.
    """

    packs: DataFrame
    repeated: DataFrame
    suspects: Broadcast
    count: int


def find_distinct_lines(packs: DataFrame, digests: DataFrame) -> DistinctLines:
    """Deduplicate lines, shuffling only duplicate candidates. Their first occurrences go into ``settled`` packs."""
    digest_counts = digests.groupBy("digest").agg(F.count("*").alias("copies"))
    # Lines that occur once only need counting, so collapse them into one row with a null digest.
    summary = materialize(
        digest_counts.groupBy(expr("if(copies > 1, digest, NULL) AS digest")).count()
    )
    duplicate_digests = summary.select("digest").dropna()
    count = summary.agg(F.sum("count")).first()[0] or 0
    word = f"pmod(shiftright(digest, 6), {DUPLICATE_BITMAP_WORDS}) AS word"
    bit_mask = "shiftleft(1L, int(digest & 63))"
    words = (
        duplicate_digests.groupBy(expr(word))
        .agg(expr(f"bit_or({bit_mask}) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(DUPLICATE_BITMAP_WORDS, np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    bitmap_bc = packs.sparkSession.sparkContext.broadcast(bitmap)

    packs = packs.select(*LINE_DTYPE.names)
    candidates = map_batches(
        packs,
        partial(_pack_duplicate_candidates, bitmap_bc, shuffle_bucket_count(count)),
        BUCKET_PACKS_SCHEMA,
    )
    deduplicated = materialize(
        map_groups(candidates, "bucket", _resolve_duplicates, PACKS_SCHEMA)
    ).withColumn("settled", lit(True))
    return DistinctLines(
        packs.withColumn("settled", lit(False)).unionByName(deduplicated),
        duplicate_digests,
        bitmap_bc,
        count,
    )


def pack_lines(lines: np.ndarray) -> Columns:
    bounds = compute_pack_offsets(len(lines))
    return {
        name: to_binary_array(
            np.ascontiguousarray(lines[name]).ravel().view(np.uint8),
            bounds * LINE_DTYPE[name].itemsize,
        )
        for name in LINE_DTYPE.names
    }


def compute_pack_offsets(num_lines: int) -> np.ndarray:
    return np.append(np.arange(0, num_lines, PACK_LINES), num_lines)


def unpack_distinct_lines(
    suspects: Broadcast, batch: pa.RecordBatch, *names: str
) -> list[np.ndarray]:
    """Return the named fields of the distinct lines. Requires ``digest`` and ``settled``; null packs count as empty."""
    pack_sizes = (
        np.diff(flatten_bytes(batch["digest"])[1]) // LINE_DTYPE["digest"].itemsize
    )
    is_deduplicated = np.repeat(
        batch["settled"].fill_null(False).to_numpy(zero_copy_only=False), pack_sizes
    )
    rows = np.flatnonzero(is_deduplicated | ~_may_be_duplicate(suspects, batch))
    return [_unpack_field(batch, name).take(rows, 0) for name in names]


def shuffle_bucket_count(num_lines: int) -> int:
    return max(LOTS, num_lines // LOT_LINES)


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each key to a bucket by its upper 32 bits. Keys must be uniformly distributed."""
    return ((keys >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).astype(
        np.min_scalar_type(num_buckets)
    )


def pack_by_bucket(members: np.ndarray, bucket_ids: np.ndarray) -> Columns:
    """Pack the members of each bucket into a single row for the shuffle."""
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_offsets(bucket_ids := bucket_ids.take(order))
    return {
        "bucket": bucket_ids[bounds[:-1]],
        "members": to_binary_array(members.take(order), bounds),
    }


def _unpack_field(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return (
        flatten_bytes(batch[name])[0]
        .view(LINE_DTYPE[name].base)
        .reshape(-1, *LINE_DTYPE[name].shape)
    )


def _may_be_duplicate(suspects: Broadcast, batch: pa.RecordBatch) -> np.ndarray:
    digests = _unpack_field(batch, "digest")
    words = suspects.value.take(
        (digests >> np.uint64(6)).view(np.int64) & (DUPLICATE_BITMAP_WORDS - 1)
    )
    return (words >> (digests & np.uint64(63)) & np.uint64(1)).astype(bool)


def _pack_duplicate_candidates(
    suspects: Broadcast, lots: int, batches: Batches
) -> Iterator[Columns]:
    """Pack candidates into ``lots`` buckets, deduplicating each batch before the shuffle to avoid hot-key skew."""
    for batch in rebatch(batches, 2 * LOT_LINES // PACK_LINES):
        rows = np.flatnonzero(_may_be_duplicate(suspects, batch))
        lines = np.empty(len(rows), LINE_DTYPE)
        for name in LINE_DTYPE.names:
            lines[name] = _unpack_field(batch, name).take(rows, 0)
        lines = _keep_first_occurrences(lines)
        yield pack_by_bucket(lines, assign_buckets(lines["digest"], lots))


def _resolve_duplicates(batch: pa.RecordBatch) -> Columns:
    return pack_lines(
        _keep_first_occurrences(flatten_bytes(batch["members"])[0].view(LINE_DTYPE))
    )


def _keep_first_occurrences(lines: np.ndarray) -> np.ndarray:
    order = np.lexsort(
        [lines["member"]["line_no"], lines["member"]["doc_id"], lines["digest"]]
    )
    return lines.take(order[run_offsets(lines["digest"][order])[:-1]])
