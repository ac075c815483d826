"""A toxicity classifier: a factorization machine over hashed terms.

Each term has a linear weight and a small vector of latent factors, and each pair of terms in a text adds the dot
product of their vectors to its score. This captures interactions that a linear model cannot, such as an insult and
the mention of a group being toxic only in combination. The model is trained on a bounded sample and scores all rows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillbook.llm.arrays import (
    LOW_BYTE_MASKS,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    row_sums,
    run_offsets,
)
from tillbook.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    flatten_bytes,
    map_batches,
    map_slices,
    prepare_session,
    slice_batches,
)
from tillbook.llm.corpus import prepare_texts, sanitize_text
from tillbook.llm.key_sums import count_keys
from tillbook.llm.words import tokenize_alphanumeric
from tillbook.sources.workspace import materialize

# Terms are whole words plus their prefixes of these byte lengths, which approximate stemming.
STEM_BYTES = (4, 5, 6, 7, 8)
# Term frequency saturates towards 1, reaching 0.5 at a count of 1 + (words in the text) / WORDS_PER_OCCURRENCE.
WORDS_PER_OCCURRENCE = 200
PRIOR_OCCURRENCES = 4
# A posting packs a term hash and its row index within the slice into 64 bits, with the row index in the low bits.
ROW_BITS = np.uint64(18)
ROW_MASK = np.uint64((1 << 18) - 1)


class Features(NamedTuple):
    """A sparse (CSR) feature matrix with one row per text: vocabulary indices, feature values and row offsets."""

    terms: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "Features":
        counts = self.offsets[rows + 1] - self.offsets[rows]
        entries = ranges(self.offsets[rows], counts)
        return Features(
            self.terms[entries], self.values[entries], lengths_to_offsets(counts)
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model. ``terms`` holds sorted hashes; each ``parameters`` row is a term's weight, then its factors."""

    terms: np.ndarray
    parameters: np.ndarray
    bias: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the full ``text`` is toxic, for each row.

        The score depends only on the text. Text that is null, empty or entirely out of vocabulary is scored from the
        bias alone. Rows with null or duplicate ids are scored normally. Other columns are ignored, and empty input
        yields empty output.
        """
        return prepare_texts(documents).select(
            "doc_id", self._scorer(documents.sparkSession)("text").alias("score")
        )

    def keep_clean(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows scoring below ``threshold``, preserving all columns. Does not shuffle."""
        return documents.filter(
            self._scorer(documents.sparkSession)(sanitize_text()) < threshold
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        logits = [
            _forward_pass(
                self.parameters, _extract_features(self.terms, batch["text"])
            )[0]
            for batch in batches
        ]
        return _sigmoid(self.bias + np.concatenate([np.empty(0), *logits]))

    def _scorer(self, spark: SparkSession) -> Callable[[Column | str], Column]:
        prepare_session(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(broadcast_model.value.probabilities(texts))

        return arrow_udf(toxicity, "double")


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    For each label, the sample is capped at ``rows_per_label`` documents and roughly ``bytes_per_label`` bytes, without
    truncating texts. The vocabulary is the top ``max_terms`` terms by document frequency, which bounds the model size
    regardless of the corpus.
    """

    rows_per_label: int = 6000
    bytes_per_label: int = 32 << 20
    max_terms: int = 1 << 18
    factors: int = 4
    epochs: int = 4
    min_steps: int = 200
    batch_rows: int = 64
    weight_rate: float = 0.5
    factor_rate: float = 0.2
    factor_decay: float = 0.01
    seed: int = 0

    def fit(self, documents: DataFrame, labels: DataFrame) -> FactorizationMachine:
        """Train on the ``documents`` that ``labels`` (``doc_id``, ``label``) marks as 1 (toxic) or 0 (clean).

        Other labels and null ids are ignored, and a document with both labels counts as toxic. If either class is
        missing, the model predicts a constant score, which is below 0.5 unless all examples are toxic.
        """
        sample_df, log_odds_shift = self._sample(documents, labels)
        doc_freq_df = count_keys(
            sample_df, lambda texts: _build_postings(texts)[0] >> ROW_BITS
        ).filter("n > 1")
        top_terms = (
            doc_freq_df.orderBy(desc("n"), "key")
            .limit(self.max_terms)
            .select("key")
            .toArrow()
        )
        terms = np.sort(top_terms["key"].to_numpy().astype(np.uint64))

        schema = "draw long, label int, terms binary, values binary"
        examples_df = map_slices(
            sample_df, "text", partial(_encode_examples, terms), schema
        )
        sorted_df = examples_df.repartition(1).sortWithinPartitions("draw")
        fitted = map_batches(
            sorted_df,
            partial(self._train, len(terms)),
            "bias double, parameters binary",
        ).collect()
        bias, parameter_bytes = fitted[0] if fitted else (_prior_log_odds(0, 0), b"")
        parameters = np.frombuffer(parameter_bytes, np.float32).reshape(
            len(terms), 1 + self.factors
        )
        return FactorizationMachine(terms, parameters, bias + log_odds_shift)

    def _sample(
        self, documents: DataFrame, labels: DataFrame
    ) -> tuple[DataFrame, float]:
        """Return a stratified sample and the bias correction for sampling the two labels at different rates."""
        deduped_df = (
            labels.filter("label IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.max("label").cast("int").alias("label"))
        )
        matched_df = deduped_df.join(documents.select("doc_id").distinct(), "doc_id")
        hashed_df = materialize(
            matched_df.withColumn("draw", xxhash64("doc_id", lit(self.seed)))
        )
        clean_df, toxic_df = (
            hashed_df.filter(f"label = {label}")
            .orderBy("draw")
            .limit(self.rows_per_label)
            for label in (0, 1)
        )
        texts_df = prepare_texts(documents).join(
            broadcast(clean_df.union(toxic_df)), "doc_id"
        )
        sample_df = materialize(
            texts_df.groupBy("draw", "label").agg(F.max("text").alias("text"))
        )

        label_counts = dict(hashed_df.groupBy("label").count().collect())
        sampling_rates = [1.0, 1.0]
        within_byte_limit = lit(False)
        for label, n_rows, n_bytes in (
            sample_df.groupBy("label")
            .agg(count("*"), F.sum(octet_length("text")))
            .collect()
        ):
            fraction = min(1.0, self.bytes_per_label / max(n_bytes, 1))
            sampling_rates[label] = fraction * n_rows / label_counts[label]
            within_byte_limit |= (col("label") == label) & (
                pmod("draw", lit(1 << 20)) < fraction * (1 << 20)
            )
        return sample_df.filter(within_byte_limit), math.log(
            sampling_rates[0] / sampling_rates[1]
        )

    def _train(self, n_terms: int, batches: Batches) -> Iterator[Columns]:
        if not (buffered_batches := list(batches)):
            return
        features, labels = _concat_batches(buffered_batches)
        buffered_batches.clear()
        bias = _prior_log_odds(labels.sum(), len(labels))
        parameters = np.zeros((n_terms, 1 + self.factors), np.float32)
        if 0 < labels.sum() < len(labels):
            bias = self._descend(parameters, bias, features, labels)
        yield {"bias": [bias], "parameters": [parameters.tobytes()]}

    def _descend(
        self,
        parameters: np.ndarray,
        bias: float,
        features: Features,
        labels: np.ndarray,
    ) -> float:
        """Minimise logistic loss with mini-batch AdaGrad. Update ``parameters`` in place and return the bias."""
        rng = np.random.default_rng(self.seed)
        parameters[:, 1:] = rng.normal(0, 0.05, parameters[:, 1:].shape)
        learning_rates = np.full_like(parameters, self.factor_rate)
        learning_rates[:, 0] = (
            self.weight_rate * _log_count_ratios(features, labels, len(parameters)) ** 2
        )
        accumulator = np.full_like(parameters, 1e-3)
        bias_accumulator = 1.0
        accumulator[:, 0] = 1

        steps_per_epoch = math.ceil(len(labels) / self.batch_rows)
        for _ in range(max(self.epochs, math.ceil(self.min_steps / steps_per_epoch))):
            for rows in np.array_split(rng.permutation(len(labels)), steps_per_epoch):
                term_ids, gradients, bias_gradient = _compute_gradients(
                    parameters, bias, features.take(rows), labels[rows]
                )
                current = parameters.take(term_ids, axis=0)
                gradients[:, 1:] += self.factor_decay * current[:, 1:]
                accumulator[term_ids] = sum_squares = (
                    accumulator.take(term_ids, axis=0) + gradients**2
                )
                parameters[term_ids] = current - learning_rates.take(
                    term_ids, axis=0
                ) * gradients / np.sqrt(sum_squares)
                bias_accumulator += bias_gradient**2
                bias -= bias_gradient / math.sqrt(bias_accumulator)
        return bias


def _build_postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct postings, packed as ``term_hash << ROW_BITS | row``, and their feature values."""
    words = tokenize_alphanumeric(texts)
    rows = lengths_to_row_indices(np.diff(words.offsets)).view(np.uint64)
    prefixes = sliding_uint64(words.data)[words.starts]
    occurrences = [words.hashes() << ROW_BITS | rows]
    for size in STEM_BYTES:
        is_longer = words.lengths > size
        occurrences.append(
            mix64(prefixes[is_longer] & LOW_BYTE_MASKS[size]) << ROW_BITS
            | rows[is_longer]
        )
    sorted_occurrences = np.sort(np.concatenate(occurrences))
    runs = run_offsets(sorted_occurrences)
    postings = sorted_occurrences[runs[:-1]]
    counts = np.diff(runs)
    half_saturation = 1 + np.diff(words.offsets) / WORDS_PER_OCCURRENCE
    return postings, counts / (
        counts + half_saturation[(postings & ROW_MASK).view(np.int64)]
    )


def _extract_features(terms: np.ndarray, texts: pa.Array) -> Features:
    postings, values = _build_postings(texts)
    term_ids = np.searchsorted(terms, postings >> ROW_BITS)
    in_vocab = np.flatnonzero(term_ids < len(terms))
    in_vocab = in_vocab[terms[term_ids[in_vocab]] == postings[in_vocab] >> ROW_BITS]
    by_row = np.sort((postings[in_vocab] & ROW_MASK).view(np.int64) << 32 | in_vocab)
    entries = by_row & 0xFFFFFFFF
    offsets = np.searchsorted(by_row, np.arange(len(texts) + 1) << 32)
    return Features(
        term_ids[entries].astype(np.int32), values[entries].astype(np.float16), offsets
    )


def _encode_examples(terms: np.ndarray, batch: pa.RecordBatch) -> Columns:
    term_ids, values, offsets = _extract_features(terms, batch["text"])
    packed = {
        "terms": to_binary_array(term_ids, offsets),
        "values": to_binary_array(values, offsets),
    }
    return {"draw": batch["draw"], "label": batch["label"]} | packed


def _concat_batches(batches: list[pa.RecordBatch]) -> tuple[Features, np.ndarray]:
    combined = pa.concat_batches(batches)
    (terms, offsets), (values, _) = flatten_bytes(combined["terms"]), flatten_bytes(
        combined["values"]
    )
    return (
        Features(terms.view(np.int32), values.view(np.float16), offsets // 4),
        combined["label"].to_numpy(),
    )


def _forward_pass(
    parameters: np.ndarray, features: Features
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's logit (excluding the bias), summed factor vectors and interaction normaliser.

    Pairwise interactions are computed in linear time as (squared sum - sum of squares) / 2. Dividing by the
    normaliser keeps them from growing faster with text length than the linear term.
    """
    values = features.values.astype(np.float32)
    scaled = parameters.take(features.terms, axis=0) * values[:, None]
    sums = row_sums(scaled, features.offsets)
    norms = 1 + row_sums(values, features.offsets)
    sum_squares = row_sums(
        np.einsum("tf,tf->t", scaled[:, 1:], scaled[:, 1:]), features.offsets
    )
    interactions = (np.einsum("df,df->d", sums[:, 1:], sums[:, 1:]) - sum_squares) / 2
    return sums[:, 0] + interactions / norms, sums[:, 1:], norms


def _compute_gradients(
    parameters: np.ndarray, bias: float, features: Features, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return a mini-batch's distinct term ids, the loss gradient for each term, and the bias gradient."""
    logits, factor_sums, norms = _forward_pass(parameters, features)
    errors = _sigmoid(bias + logits) - labels
    per_text = np.column_stack(
        [errors / norms, errors, (errors / norms)[:, None] * factor_sums]
    ).astype(np.float32)

    by_term = np.sort(
        features.terms.astype(np.int64) << 32 | np.arange(len(features.terms))
    )
    entries = by_term & 0xFFFFFFFF
    runs = run_offsets(by_term >> 32)
    values = features.values[entries].astype(np.float32)
    contributions = (
        per_text.take(
            lengths_to_row_indices(np.diff(features.offsets))[entries], axis=0
        )
        * values[:, None]
    )
    contributions[:, 0] *= values
    term_ids = by_term[runs[:-1]] >> 32
    sums = row_sums(contributions, runs)
    # Exclude each term's interaction with itself.
    sums[:, 2:] -= sums[:, :1] * parameters[term_ids, 1:]
    return term_ids, sums[:, 1:], float(errors.sum())


def _log_count_ratios(
    features: Features, labels: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return each term's toxic-to-clean log-count ratio, smoothed towards zero for rare terms.

    Each weight's learning rate scales with the squared ratio, so a few discriminative terms outweigh thousands of
    uninformative ones.
    """
    totals = np.zeros((2, n_terms))
    for label in (0, 1):
        for rows in np.array_split(np.flatnonzero(labels == label), 16):
            chunk = features.take(rows)
            totals[label] += np.bincount(chunk.terms, chunk.values, n_terms)
    means = totals / np.bincount(labels)[:, None] + PRIOR_OCCURRENCES / len(labels)
    return np.log(means[1] / means[0])


def _prior_log_odds(n_toxic: int, n_examples: int) -> float:
    return math.log((n_toxic + 0.5) / (n_examples - n_toxic + 1))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
