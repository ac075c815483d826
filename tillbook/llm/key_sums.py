"""Count keys extracted from texts, such as words, and sum per-key values for each text.

There may be billions of distinct keys, but their frequencies are heavily skewed. The values of a bounded number of
frequent keys are therefore broadcast and summed map-side, and only rare keys go through a join.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, monotonically_increasing_id, size

from tillbook.llm.arrays import DirectMappedCache, mix64, row_sums, run_offsets
from tillbook.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    to_list_array,
    map_batches,
    slice_batches,
)
from tillbook.operators.joins import lookup
from tillbook.sources.workspace import materialize

# Maps texts to a flat array of 64-bit keys and each text's offsets into that array.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# A task flushes its partial counts once it has buffered this many distinct keys.
MAX_BUFFERED_KEYS = 1 << 20


def count_keys(
    texts: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Count each key's occurrences in column ``text``, as ``key`` and ``n``, pre-aggregating before the shuffle."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        keys = np.empty(0, np.uint64)
        counts = np.empty(0, np.int64)
        for batch in slice_batches(batches, "text", 8 * SLICE_BYTES):
            batch_keys = np.sort(
                np.concatenate(
                    [
                        extract_keys(part["text"])
                        for part in slice_batches([batch], "text")
                    ]
                )
            )
            runs = run_offsets(batch_keys)
            keys = np.concatenate([keys, batch_keys[runs[:-1]]])
            counts = np.concatenate([counts, np.diff(runs)])
            order = np.argsort(keys, kind="stable")
            runs = run_offsets(keys := keys[order])
            keys = keys[runs[:-1]]
            counts = row_sums(counts[order], runs)
            if len(keys) >= MAX_BUFFERED_KEYS:
                yield {"key": keys.view(np.int64), "n": counts}
                keys, counts = keys[:0], counts[:0]
        yield {"key": keys.view(np.int64), "n": counts}

    # Each task's keys are already distinct, so repartition first to skip Spark's map-side aggregation.
    partial_counts = map_batches(
        texts.select("text"), count_partition, "key long, n long"
    ).repartition("key")
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def find_count_threshold(counts: DataFrame, max_keys: int) -> int:
    """Return the lowest count that at most ``max_keys`` keys exceed."""
    # N occurrences yield fewer than sqrt(2N) distinct counts, so the histogram is small enough to collect.
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    excluded_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > max_keys
    ]
    return int(excluded_counts.max(initial=0))


def sum_values(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    common: DataFrame,
    get_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Sum key values per text, returning ``doc_id``, ``n_keys``, ``n_valued`` (keys with a value) and ``total``.

    ``common`` is a bounded table of ``key``, its count ``n`` and its ``value``. ``get_values`` receives the remaining
    keys in the texts and returns a materialized table of ``key`` and ``value`` for those that have a value.
    """
    table = (
        common.select("key", "n", "value")
        .toArrow()
        .sort_by([("n", "ascending"), ("key", "ascending")])
    )
    broadcast = texts.sparkSession.sparkContext.broadcast(
        [table[name].to_numpy() for name in ("key", "value")]
    )

    def sum_common(batches: Batches) -> Iterator[Columns]:
        common_keys, common_values = broadcast.value
        # On a slot collision, the less frequent key is evicted and falls back to the join.
        cache = DirectMappedCache(len(common_keys).bit_length() + 2, np.float64)
        cache.store(mix64(common_keys.view(np.uint64)), common_values)
        for batch in slice_batches(batches, "text"):
            keys, offsets = extract_keys(batch["text"])
            values, is_hit = cache.find(mix64(keys))
            misses = np.flatnonzero(~is_hit)
            values[misses] = 0
            yield {
                "doc_id": batch["doc_id"],
                "n_keys": np.diff(offsets),
                "subtotal": row_sums(values, offsets),
                "rare": to_list_array(
                    keys[misses].view(np.int64), np.searchsorted(misses, offsets)
                ),
            }

    subtotals = map_batches(
        texts, sum_common, "doc_id long, n_keys long, subtotal double, rare array<long>"
    )
    subtotals = materialize(
        subtotals.withColumns(
            {"row": monotonically_increasing_id(), "n_rare": size("rare")}
        )
    )
    rare_keys = subtotals.select("row", explode("rare").alias("key"))
    rare_values = lookup(
        rare_keys, get_values(rare_keys.select("key")).select("key", "value"), ["key"]
    )
    rare_sums = rare_values.groupBy("row").agg(
        count("*").alias("n_joined"), F.sum("value").alias("joined")
    )
    return subtotals.join(rare_sums, "row", "left").selectExpr(
        "doc_id",
        "n_keys",
        "n_keys - n_rare + nvl(n_joined, 0) AS n_valued",
        "subtotal + nvl(joined, 0) AS total",
    )
