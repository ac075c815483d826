"""Store a corpus as Huffman-coded token ids, so any token range can be read without decoding the rest.

The corpus root holds two Parquet directories, which works with any file system and committer that Spark supports:

``tokens``  One row per document, sorted by ``doc_id`` across files: ``start`` (its global token offset),
            ``n_tokens``, ``payload`` (its codewords, most significant bit first) and ``checkpoints`` (the bit
            offset of each token block in the payload).
``code``    One row: ``lengths``, the codeword length of each id in the canonical code, and ``block_tokens``. It is
            written last, so its presence marks the corpus as complete.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, spark_partition_id

from tillbook.functions.windows import cumulative_window
from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_batches,
    map_slices,
    slice_batches,
)
from tillbook.llm.corpus import deduplicate_by_id
from tillbook.llm.huffman import EncodedRows, HuffmanCode, compute_code_lengths
from tillbook.llm.tokens import Encoding, tokenize
from tillbook.sources.workspace import materialize

TOKENS_SCHEMA = (
    "doc_id long, start long, n_tokens long, checkpoints array<long>, payload binary"
)
CODE_SCHEMA = "lengths array<long>, block_tokens long"
# Decoding is vectorized across blocks, so each batch should contain many of them.
DECODE_BYTES = 1 << 20


def write_tokens(
    documents: DataFrame,
    encoding: Encoding,
    root: str,
    max_bits: int = 18,
    block_tokens: int = 256,
    shard_tokens: int = 1 << 25,
) -> None:
    """Tokenize ``documents`` (``doc_id``, ``text``) and write them to the new directory ``root``.

    The Huffman code is optimal for the corpus-wide token counts, with codewords limited to ``max_bits``. Files hold
    ``shard_tokens`` tokens on average, or fewer if that would leave cores idle.

    Null or empty text encodes to just the end token, and long text is never truncated. Rows with a null id are
    dropped, and duplicate ids keep the row with the greatest text. Ties in token count are broken by token id. Other
    columns are ignored, and empty input produces a corpus that reads back empty.
    """
    spark = documents.sparkSession
    tokens = materialize(
        tokenize(
            deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text"),
            encoding,
        ),
        "zstd",
    )
    counts = _count_ids(tokens, encoding)
    code = HuffmanCode(compute_code_lengths(counts, max_bits), block_tokens)
    num_shards = max(
        math.ceil(counts.sum() / shard_tokens), spark.sparkContext.defaultParallelism
    )
    bounds, shard_starts = _plan_shards(tokens, num_shards)

    def compress_batch(batch: pa.RecordBatch) -> Columns:
        encoded = code.encode(*encoding.unpack(batch["ids"]))
        shard_ids = np.searchsorted(bounds, batch["doc_id"].to_numpy())
        return {
            "shard": shard_ids,
            "doc_id": batch["doc_id"],
            "start": shard_starts[shard_ids],
            "n_tokens": batch["n_tokens"],
            "checkpoints": to_list_array(
                encoded.checkpoints, encoded.checkpoint_offsets
            ),
            "payload": to_binary_array(encoded.data, encoded.offsets),
        }

    # Compress documents before their only shuffle to minimise the shuffle size.
    compressed = map_slices(
        tokens, "ids", compress_batch, f"shard int, {TOKENS_SCHEMA}"
    )
    partitioned = compressed.repartitionById(len(bounds) + 1, "shard")
    start = (
        col("start")
        + F.sum("n_tokens").over(cumulative_window("doc_id", by=["shard"]))
        - col("n_tokens")
    )
    ordered = (
        partitioned.withColumn("start", start)
        .sortWithinPartitions("shard", "doc_id")
        .drop("shard")
    )
    ordered.write.parquet(f"{root}/tokens")
    header = pa.table({"lengths": [code.lengths], "block_tokens": [block_tokens]})
    spark.createDataFrame(header).write.parquet(f"{root}/code")


def read_tokens(
    spark: SparkSession,
    encoding: Encoding,
    root: str,
    first: int = 0,
    stop: int | None = None,
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens`` and its binary ``ids`` in ``encoding.dtype``.

    ``first`` (inclusive) and ``stop`` (exclusive) select a range of global token offsets. Documents are trimmed to
    that range, and their checkpoints let the decoder skip the blocks outside it.
    """
    header = spark.read.schema(CODE_SCHEMA).parquet(f"{root}/code").first()
    code = HuffmanCode(np.array(header.lengths, np.int64), header.block_tokens)

    def decompress_batch(batch: pa.RecordBatch) -> Columns:
        checkpoints = batch["checkpoints"]
        n_tokens = batch["take"].to_numpy()
        checkpoint_offsets = lengths_to_offsets(checkpoints.value_lengths().to_numpy())
        encoded = EncodedRows(
            *flatten_bytes(batch["payload"]),
            checkpoints.flatten().to_numpy(),
            checkpoint_offsets,
        )
        ids = to_binary_array(
            code.decode(encoded, batch["skip"].to_numpy(), n_tokens).astype(
                encoding.dtype
            ),
            lengths_to_offsets(n_tokens),
        )
        return {
            "doc_id": batch["doc_id"],
            "start": batch["start"],
            "n_tokens": n_tokens,
            "ids": ids,
        }

    compressed = spark.read.schema(TOKENS_SCHEMA).parquet(f"{root}/tokens")
    start = greatest("start", lit(first))
    end = col("start") + col("n_tokens")
    if stop is not None:
        compressed = compressed.filter(col("start") < stop)
        end = least(end, lit(stop))
    in_range = compressed.withColumns(
        {"start": start, "skip": start - col("start"), "take": end - start}
    ).filter("take > 0")
    return map_slices(
        in_range,
        "payload",
        decompress_batch,
        "doc_id long, start long, n_tokens long, ids binary",
        DECODE_BYTES,
    )


def _count_ids(tokens: DataFrame, encoding: Encoding) -> np.ndarray:
    """Count the occurrences of each vocabulary id across all documents."""
    vocab_size = encoding.size

    def count_partition(batches: Batches) -> Iterator[Columns]:
        local_counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            local_counts += np.bincount(
                encoding.unpack(batch["ids"])[0], minlength=vocab_size
            )
        yield {"id": np.flatnonzero(local_counts), "n": local_counts[local_counts > 0]}

    partial_counts = map_batches(
        tokens.select("ids"), count_partition, "id long, n long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _plan_shards(tokens: DataFrame, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum ``doc_id`` of every shard but the last, and the exact starting token offset of each shard."""
    partitioned = tokens.select("doc_id", "n_tokens").repartitionByRange(
        num_shards, "doc_id"
    )
    per_shard = partitioned.withColumn("shard", spark_partition_id()).groupBy("shard")
    shard_stats = (
        per_shard.agg(F.max("doc_id"), F.sum("n_tokens")).drop("shard").collect()
    )
    max_doc_ids, sizes = np.array(sorted(shard_stats), np.int64).reshape(-1, 2).T
    return max_doc_ids[:-1], lengths_to_offsets(sizes)
