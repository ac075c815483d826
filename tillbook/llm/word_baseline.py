"""A unigram baseline with add-one (Laplace) smoothing for evaluating language model scores."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from tillbook.llm.corpus import prepare_texts
from tillbook.llm.key_sums import count_keys, find_count_threshold, sum_values
from tillbook.llm.words import split_on_whitespace
from tillbook.sources.workspace import materialize

END_TOKEN = np.uint64(0)
MAX_COMMON_TOKENS = 1 << 18


def compute_baseline_scores(
    documents: DataFrame, train_df: DataFrame, common_tokens: int = MAX_COMMON_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for each row of ``documents``.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Tokens are identified by a
    64-bit hash. The score is the sum of log10((c + 1) / (N + V + 1)), where c is a token's count in ``train_df``, N is
    the total number of training tokens and V is the vocabulary size. Counts for up to ``common_tokens`` of the most
    frequent tokens are broadcast; the remaining rare tokens are looked up with a join.

    Null or empty text yields only the end token. Every row is counted and scored, including rows with null or
    duplicate ids. Other columns are ignored, and empty input yields empty output.
    """
    counts_df = materialize(
        count_keys(prepare_texts(train_df), lambda texts: _tokenize(texts)[0])
    )
    total_tokens, vocab_size = counts_df.agg(
        coalesce(F.sum("n"), lit(0)), count("*")
    ).first()
    log_counts_df = counts_df.withColumn("value", log10(col("n") + 1))
    common_df = log_counts_df.filter(
        col("n") > find_count_threshold(counts_df, common_tokens)
    )
    return sum_values(
        prepare_texts(documents), _tokenize, common_df, lambda _: log_counts_df
    ).selectExpr(
        "doc_id",
        "n_keys AS n_tokens",
        "n_valued AS n_known",
        f"{total_tokens}L AS train_tokens",
        f"total - n_keys * {math.log10(total_tokens + vocab_size + 1)!r}D AS base_score",
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_on_whitespace(pc.ascii_lower(texts))
    return np.insert(
        words.hashes(), words.offsets[1:], END_TOKEN
    ), words.offsets + np.arange(len(words.offsets))
