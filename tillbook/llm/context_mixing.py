"""Text scoring with a byte-level context-mixing language model.

Each bit is predicted once per order (context length in bytes), from the counts of 0s and 1s that followed the same
hashed context. A logistic mixer combines the predictions, with weights gated by the confidence levels of the longest
contexts, and an adaptive probability map (APM) refines its output. The mixer and APM are trained online: each step
predicts a mini-batch of bits and updates both before the next step.

A byte's cost depends only on its *window*: the byte plus its longest context. Spark therefore counts the windows in
the training text, and training and scoring process each distinct window once, regardless of its frequency. The counts
grow with the corpus and stay distributed. Windows are sharded by context suffix, so each shard holds the complete
counts for its high-order contexts. Only the small low-order count tables are broadcast.

The model is frozen after fitting, so scores do not depend on how documents are partitioned.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright

from tillbook.llm.arrays import LOW_BYTE_MASKS, sliding_uint64, mix64, ranges
from tillbook.llm.batches import Batches, Columns, flatten_bytes, map_batches
from tillbook.llm.corpus import prepare_texts
from tillbook.llm.key_sums import count_keys, find_count_threshold, sum_values
from tillbook.sources.workspace import materialize

# Pads the context before a text and marks its end. This byte never occurs in UTF-8.
BOUNDARY_BYTE = 0xFF
# Orders from SHARDED_ORDER up are sharded. Contexts add at most two bytes, so alphabet size bounds the skew per key.
SHARDED_ORDER, MAX_ORDER = 3, 5
WINDOWS_PER_SHARD = 1 << 17
COMMON_WINDOWS = (1 << 20) - 1
WINDOWS_PER_STEP = 256
WINDOWS_PER_CALL = 4096
LEARNING_RATE = 0.05
# Count thresholds for the context confidence levels, and the interpolation knots of the APM.
CONFIDENCE_STEPS = (1, 2, 4, 16, 64)
MAP_KNOTS, LOGIT_RANGE = 25, 12.0

_NUM_CONFIDENCE_LEVELS = len(CONFIDENCE_STEPS) + 1
_CONFIDENCE_LEVEL_BY_COUNT = np.digitize(
    np.arange(CONFIDENCE_STEPS[-1] + 1), CONFIDENCE_STEPS
)


@dataclass(frozen=True)
class BitFeatures:
    """Per-bit features: the bit value, each order's logit for a 1, the gate index, and the byte's preceding bits."""

    values: np.ndarray
    logits: np.ndarray
    gates: np.ndarray
    prefixes: np.ndarray


@dataclass(frozen=True)
class BitCounts:
    """Counts of 0s and 1s per node. The sorted ``nodes`` pack a context hash (high bits) and bit prefix (low byte)."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray

    @classmethod
    def of(cls, windows: np.ndarray, counts: np.ndarray, order: int) -> "BitCounts":
        ngrams, ngram_indices = np.unique(
            windows & LOW_BYTE_MASKS[order + 1], return_inverse=True
        )
        values, prefixes = _extract_bits_and_prefixes(ngrams)
        nodes, node_indices = np.unique(
            _compute_node_keys(ngrams, order, prefixes), return_inverse=True
        )
        weights = np.repeat(np.bincount(ngram_indices, counts), 8)
        return cls(
            nodes,
            np.bincount(node_indices, weights * ~values),
            np.bincount(node_indices, weights * values),
        )

    def at(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.nodes):
            return np.zeros(len(nodes)), np.zeros(len(nodes))
        indices = np.minimum(np.searchsorted(self.nodes, nodes), len(self.nodes) - 1)
        is_found = self.nodes[indices] == nodes
        return self.zeros[indices] * is_found, self.ones[indices] * is_found


def predict(
    tables: Mapping[int, BitCounts], windows: np.ndarray, as_if_unseen: bool = False
) -> BitFeatures:
    """Compute per-bit features from each order's count table.

    ``as_if_unseen`` uses leave-one-out counts, so that training text behaves like unseen text.
    """
    (values, prefixes), logits, confidence_levels = (
        _extract_bits_and_prefixes(windows),
        [],
        [0],
    )
    for order in sorted(tables):
        zeros, ones = tables[order].at(_compute_node_keys(windows, order, prefixes))
        if as_if_unseen:
            zeros, ones = zeros - ~values, ones - values
        logits.append(np.log((ones + 0.1) / (zeros + 0.1)))
        confidence_levels.append(
            _CONFIDENCE_LEVEL_BY_COUNT.take((zeros + ones).astype(np.intp), mode="clip")
        )
    gates = (
        confidence_levels[-1] * _NUM_CONFIDENCE_LEVELS + confidence_levels[-2]
    ) * 8 + np.tile(np.arange(8), len(windows))
    return BitFeatures(values, np.stack(logits), gates, prefixes.ravel())


@dataclass(frozen=True)
class Mixer:
    """Gated logistic mixer. ``weights`` has one column per gate; ``outcomes`` counts the 0s and 1s at each APM knot."""

    weights: np.ndarray
    outcomes: np.ndarray

    @classmethod
    def untrained(cls, num_inputs: int) -> "Mixer":
        return cls(
            np.full(
                (num_inputs, _NUM_CONFIDENCE_LEVELS * _NUM_CONFIDENCE_LEVELS * 8),
                1 / num_inputs,
            ),
            np.zeros((2, 256 * MAP_KNOTS)),
        )

    def costs(self, bits: BitFeatures) -> np.ndarray:
        """Return the code length (negative log2 probability) of each bit."""
        logits = self._mixed(bits)
        mixer_prob, knots, fraction = _sigmoid(logits), *_locate_knots(bits, logits)
        zeros, ones = (
            counts.take(knots) * (1 - fraction) + counts.take(knots + 1) * fraction
            for counts in self.outcomes
        )
        # The APM uses the mixer's probability as a prior and moves away from it as observations accumulate.
        prob_one = (mixer_prob + (ones + 64 * mixer_prob) / (zeros + ones + 64)) / 2
        return -np.log2(np.where(bits.values, prob_one, 1 - prob_one))

    def learn(
        self, bits: BitFeatures, counts: np.ndarray, squared_grad_sum: np.ndarray
    ) -> None:
        """Run one AdaGrad step on the weights and update the APM, weighting each bit by its occurrence count."""
        logits = self._mixed(bits)
        errors = (bits.values - _sigmoid(logits)) * counts
        gradient = np.stack(
            [
                np.bincount(bits.gates, errors * inputs, squared_grad_sum.shape[1])
                for inputs in bits.logits
            ]
        )
        squared_grad_sum += gradient**2
        self.weights[:] += LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)

        knots, fraction = _locate_knots(bits, logits)
        flat_indices = bits.values * self.outcomes.shape[1] + knots
        np.add.at(self.outcomes.ravel(), flat_indices, counts * (1 - fraction))
        np.add.at(self.outcomes.ravel(), flat_indices + 1, counts * fraction)

    def _mixed(self, bits: BitFeatures) -> np.ndarray:
        logits = np.einsum(
            "ib,ib->b", self.weights.take(bits.gates, axis=1), bits.logits
        )
        return np.clip(logits, -LOGIT_RANGE, LOGIT_RANGE)


@dataclass(frozen=True)
class _ShardContext:
    """Shared state a task needs to process a shard of windows and their training counts ``n``."""

    orders: tuple[int, ...]
    short_tables: Broadcast
    mixer: Mixer

    def learn(self, batches: Batches) -> Iterator[Columns]:
        """Train a mixer on the shard in pseudorandom order, and yield its parameters weighted for aggregation."""
        if not (all_batches := list(batches)):
            return
        windows, counts = _extract_key_counts(pa.concat_batches(all_batches))
        tables = self._tables(windows, counts)
        mixer = Mixer.untrained(len(self.orders))
        squared_grad_sum = np.ones_like(mixer.weights)
        for indices in np.array_split(
            np.argsort(mix64(windows)), math.ceil(len(windows) / WINDOWS_PER_STEP)
        ):
            mixer.learn(
                predict(tables, windows[indices], as_if_unseen=True),
                np.repeat(counts[indices], 8),
                squared_grad_sum,
            )
        values = np.concatenate(
            [
                [len(windows)],
                len(windows) * mixer.weights.ravel(),
                mixer.outcomes.ravel(),
            ]
        )
        yield {"place": np.arange(len(values)), "value": values}

    def price(self, batches: Batches) -> Iterator[Columns]:
        """Yield the cost in bits of each window flagged in the ``asked`` column."""
        if not (all_batches := list(batches)):
            return
        shard = pa.concat_batches(all_batches)
        windows, counts = _extract_key_counts(shard)
        tables = self._tables(windows[counts > 0], counts[counts > 0])
        requested = shard.filter(shard["asked"])
        for start in range(0, requested.num_rows, WINDOWS_PER_CALL):
            batch = requested.slice(start, WINDOWS_PER_CALL)
            costs = self.mixer.costs(predict(tables, _extract_key_counts(batch)[0]))
            yield {
                "key": batch["key"],
                "n": batch["n"],
                "value": costs.reshape(-1, 8).sum(axis=1),
            }

    def _tables(self, windows: np.ndarray, counts: np.ndarray) -> dict[int, BitCounts]:
        high_order_tables = {
            order: BitCounts.of(windows, counts, order)
            for order in self.orders
            if order >= SHARDED_ORDER
        }
        return self.short_tables.value | high_order_tables


@dataclass(frozen=True)
class ContextMixingModel:
    """Fitted model. ``windows`` is the materialized table of training windows (``key``) and their counts (``n``)."""

    windows: DataFrame
    shards: int
    work: _ShardContext

    @classmethod
    def fit(
        cls, documents: DataFrame, orders: Sequence[int] = (1, 2, 3, 4, 5)
    ) -> "ContextMixingModel":
        """Train on every byte of the ``text`` column, including duplicate rows and treating nulls as empty.

        Each shard trains its own mixer; the weights are then averaged and the APM counts summed. With no training
        text, the model predicts a probability of 0.5 for every bit.
        """
        orders = tuple(sorted(set(orders)))
        if not orders or orders[0] < 0 or orders[-1] > MAX_ORDER:
            raise ValueError(f"orders must be between 0 and {MAX_ORDER} bytes")
        windows_df = materialize(
            count_keys(
                prepare_texts(documents), lambda texts: _windows(texts, orders[-1])[0]
            )
        )
        low_order_tables = documents.sparkSession.sparkContext.broadcast(
            _build_low_order_tables(windows_df, orders)
        )
        shard_context = _ShardContext(
            orders, low_order_tables, Mixer.untrained(len(orders))
        )
        if not (num_shards := math.ceil(windows_df.count() / WINDOWS_PER_SHARD)):
            return cls(windows_df, 1, shard_context)

        shard_params_df = map_batches(
            _repartition_by_context(windows_df, num_shards),
            shard_context.learn,
            "place int, value double",
        )
        # Round to single precision to mask differences caused by Spark's nondeterministic summation order.
        sums = (
            shard_params_df.groupBy("place")
            .agg(F.sum("value").cast("float").alias("value"))
            .toArrow()
            .sort_by("place")
        )
        num_windows, weights, outcomes = np.split(
            sums["value"].to_numpy().astype(float),
            [1, 1 + shard_context.mixer.weights.size],
        )
        mixer = Mixer(
            weights.reshape(len(orders), -1) / num_windows, outcomes.reshape(2, -1)
        )
        return cls(windows_df, num_shards, replace(shard_context, mixer=mixer))

    def score(
        self, documents: DataFrame, common_windows: int = COMMON_WINDOWS
    ) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, ``bits`` (total code length) and ``bits_per_byte`` for each row.

        The costs of up to ``common_windows`` frequent windows are broadcast and the rest are joined. This limit does
        not affect the result.

        The end-of-text marker is also predicted and counts as a byte, so null or empty text has ``n_bytes`` of 1.
        Rows with null or duplicate IDs are scored normally, and identical texts get identical scores. Other columns
        are ignored, and empty input produces empty output.
        """
        is_common = col("n") > find_count_threshold(self.windows, common_windows)
        common_costs_df = self._priced(
            self.windows.withColumn("asked", is_common), self.shards
        )
        totals_df = sum_values(
            prepare_texts(documents),
            partial(_windows, order=self.work.orders[-1]),
            common_costs_df,
            self.costs,
        )
        return totals_df.selectExpr(
            "doc_id",
            "n_keys AS n_bytes",
            "total AS bits",
            "total / n_keys AS bits_per_byte",
        )

    def costs(self, windows_df: DataFrame) -> DataFrame:
        """Return each distinct window ``key`` with the cost in bits of its last byte as ``value``."""
        requested_df = materialize(windows_df.select("key").distinct()).selectExpr(
            "key", "0L AS n", "true AS asked"
        )
        num_shards = self.shards + requested_df.count() // WINDOWS_PER_SHARD
        return materialize(
            self._priced(
                self.windows.withColumn("asked", lit(False)).union(requested_df),
                num_shards,
            ).drop("n")
        )

    def _priced(self, windows_df: DataFrame, num_shards: int) -> DataFrame:
        return map_batches(
            _repartition_by_context(windows_df, num_shards),
            self.work.price,
            "key long, n long, value double",
        )


def _repartition_by_context(windows_df: DataFrame, num_shards: int) -> DataFrame:
    context_suffix = shiftright("key", 8).bitwiseAND(int(LOW_BYTE_MASKS[SHARDED_ORDER]))
    return windows_df.repartitionById(
        num_shards, pmod(F.hash(context_suffix), lit(num_shards))
    )


def _build_low_order_tables(
    windows_df: DataFrame, orders: Sequence[int]
) -> dict[int, BitCounts]:
    """Build the count tables for the unsharded orders. An order-2 table has at most 2**24 nodes."""
    low_orders = [order for order in orders if order < SHARDED_ORDER]

    def count_bits(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for order in low_orders:
                table = BitCounts.of(*_extract_key_counts(batch), order)
                yield vars(table) | {"order": np.full(len(table.nodes), order)}

    ngrams_df = windows_df.groupBy(
        col("key").bitwiseAND(int(LOW_BYTE_MASKS[SHARDED_ORDER])).alias("key")
    ).sum("n")
    partial_counts_df = map_batches(
        ngrams_df.toDF("key", "n"),
        count_bits,
        "order int, nodes long, zeros double, ones double",
    )
    total_counts = (
        partial_counts_df.groupBy("order", "nodes")
        .sum("zeros", "ones")
        .toArrow()
        .sort_by("nodes")
    )
    node_orders, *columns = (column.to_numpy() for column in total_counts.columns)
    return {
        order: BitCounts(*(column[node_orders == order] for column in columns))
        for order in low_orders
    }


def _extract_key_counts(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return rows["key"].to_numpy().view(np.uint64), rows["n"].to_numpy()


def _windows(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a window with ``order`` context bytes for every byte and end-of-text marker, plus per-text offsets."""
    data, offsets = flatten_bytes(texts)
    window_size = order + 1
    padded = np.insert(data, np.repeat(offsets, window_size), BOUNDARY_BYTE)
    starts = offsets[:-1] + window_size * np.arange(len(texts)) + 1
    windows = sliding_uint64(padded, ">") >> np.uint64(64 - 8 * window_size)
    return windows.take(ranges(starts, np.diff(offsets) + 1)), offsets + np.arange(
        len(offsets)
    )


def _extract_bits_and_prefixes(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits of each window's last byte (MSB first), and each bit's prefix with a leading sentinel 1."""
    with_sentinel = (windows & LOW_BYTE_MASKS[1]).view(np.int64)[:, None] | 256
    return (with_sentinel >> np.arange(7, -1, -1) & 1).astype(
        bool
    ).ravel(), with_sentinel >> np.arange(8, 0, -1)


def _compute_node_keys(
    windows: np.ndarray, order: int, prefixes: np.ndarray
) -> np.ndarray:
    context_hashes = mix64(windows >> np.uint64(8) & LOW_BYTE_MASKS[order]).view(
        np.int64
    )
    return (context_hashes[:, None] << 8 | prefixes).ravel()


def _locate_knots(
    bits: BitFeatures, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each logit's lower knot index in the APM row for its bit prefix, and its interpolation fraction."""
    position = (logits / LOGIT_RANGE + 1) / 2 * (MAP_KNOTS - 1)
    lower_knot = np.minimum(position.astype(np.intp), MAP_KNOTS - 2)
    return bits.prefixes * MAP_KNOTS + lower_knot, position - lower_knot


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
