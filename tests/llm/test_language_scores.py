import math
import re
import zlib
from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.comparing import collect_sorted_rows
from tests.datasets import frame
from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_random_text
from tillbook.llm import context_mixing, jobs
from tillbook.llm.context_mixing import BitCounts, ContextMixingModel, Mixer, predict
from tillbook.llm.word_baseline import compute_baseline_scores


def reference_unigram_scores(
    texts: list[str | None], training: list[str | None]
) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes | None]:
        return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]

    counts = Counter(token for text in training for token in tokenize(text))
    total = counts.total()
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(
                sum(
                    math.log10((counts[token] + 1) / (total + len(counts) + 1))
                    for token in tokens
                )
            ),
        )
        for tokens in map(tokenize, texts)
    ]


def windows_of(text: str | None) -> np.ndarray:
    padded = b"\xff" * 5 + (text or "").encode() + b"\xff"
    return np.array(
        [int.from_bytes(padded[start : start + 6]) for start in range(len(padded) - 5)],
        np.uint64,
    )


def compute_text_bits(
    text: str | None, tables: dict[int, BitCounts], mixer: Mixer
) -> float:
    """Compute the code length of a text in bits, without Spark."""
    return mixer.costs(predict(tables, windows_of(text))).sum()


@pytest.fixture(scope="module")
def training(small_texts) -> list[str]:
    return list(small_texts.values())[:170]


@pytest.fixture(scope="module")
def held_out(small_texts) -> str:
    return "\n".join(list(small_texts.values())[170:])


@pytest.fixture(scope="module")
def model(spark, training) -> ContextMixingModel:
    with patch.object(context_mixing, "WINDOWS_PER_SHARD", 30_000):
        return ContextMixingModel.fit(documents(spark, enumerate(training)))


@pytest.fixture(scope="module")
def tables(training) -> dict[int, BitCounts]:
    """Return unsharded bit counts over the full training set, keyed by context order."""
    windows = np.concatenate(list(map(windows_of, training)))
    return {
        order: BitCounts.of(windows, np.ones(len(windows)), order)
        for order in range(1, 6)
    }


def test_each_order_predicts_from_its_context_counts():
    windows = windows_of("xab yab yac")
    tables = {
        order: BitCounts.of(windows, np.ones(len(windows)), order)
        for order in (1, 2, 3)
    }
    # The last bit is 0 for b and 1 for c. Counts of (b, c) are (2, 1) after "a", (1, 1) after "ya", (0, 0) after "zya".
    assert predict(tables, windows_of("zyab")[3:4]).logits[:, 7] == pytest.approx(
        [math.log(1.1 / 2.1), 0, 0]
    )


def test_next_byte_probabilities_sum_to_one(spark, model):
    contexts = [b" the ", b"\xff" * 5, b"#new#"]
    windows = [
        (int.from_bytes(context + bytes([byte])),)
        for context in contexts
        for byte in range(256)
    ]
    prob_sums = (
        model.costs(frame(spark, "key long", windows))
        .groupBy(expr("key >> 8"))
        .agg(F.sum(F.pow(0.5, "value")))
    )
    assert [total for _, total in prob_sums.collect()] == pytest.approx([1, 1, 1])


def test_model_beats_zlib_on_held_out_text_and_penalizes_reversed_text(
    model, tables, held_out
):
    cost, reversed_cost = (
        compute_text_bits(text, tables, model.work.mixer)
        for text in (held_out, held_out[::-1])
    )
    assert cost < 0.9 * 8 * len(zlib.compress(held_out.encode(), 9))
    assert reversed_cost > 2 * cost


def test_mixer_weights_and_probability_map_each_reduce_cost(model, tables, held_out):
    untrained = Mixer.untrained(5)
    weights_only = replace(untrained, weights=model.work.mixer.weights)
    costs = [
        compute_text_bits(held_out, tables, mixer)
        for mixer in (untrained, weights_only, model.work.mixer)
    ]
    assert costs[0] > costs[1] > costs[2]


def test_sharded_scores_match_unsharded_scores_on_edge_cases(
    spark, model, tables, held_out
):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, held_out, make_random_text(20_000, 0)]),
        (99, "twice"),
        (99, "twice"),
    ]
    expected = [
        (
            doc_id,
            len(windows_of(text)),
            compute_text_bits(text, tables, model.work.mixer),
        )
        for doc_id, text in rows
    ]
    assert model.shards > 2
    assert collect_sorted_rows(
        model.score(documents(spark, rows), common_windows=1000)
    ) == [
        (doc_id, size, pytest.approx(cost), pytest.approx(cost / size))
        for doc_id, size, cost in expected
    ]


def test_model_is_independent_of_session_config(spark, spread_out):
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(make_random_text(50, seed % 9) for seed in range(30))]
        )
    )
    first = ContextMixingModel.fit(documents(spark, rows))
    second = ContextMixingModel.fit(documents(spread_out, rows))
    expected_counts = Counter(
        window for _, text in rows for window in windows_of(text).tolist()
    )
    assert (
        dict(collect_sorted_rows(first.windows))
        == dict(collect_sorted_rows(second.windows))
        == expected_counts
    )
    assert first.work.mixer.weights == pytest.approx(second.work.mixer.weights)


def test_untrained_model_is_uniform_and_empty_input_returns_no_rows(spark):
    empty_docs = documents(spark, [])
    single_doc = documents(spark, [(1, "abc")])
    untrained = ContextMixingModel.fit(empty_docs)
    assert collect_sorted_rows(untrained.score(single_doc)) == [(1, 4, 32, 8)]
    assert collect_sorted_rows(compute_baseline_scores(single_doc, empty_docs)) == [
        (1, 2, 0, 0, 0)
    ]
    assert (
        untrained.score(empty_docs).collect()
        == compute_baseline_scores(empty_docs, empty_docs).collect()
        == []
    )


def test_baseline_matches_reference_for_broadcast_and_joined_counts(spread_out):
    training = [
        *EDGE_CASE_TEXTS,
        "The THE the É é",
        make_random_text(300, 1),
        make_random_text(300, 1),
    ]
    texts = [*training, make_random_text(900, 1), "unseen " * 50]
    scores = compute_baseline_scores(
        *(documents(spread_out, enumerate(rows)) for rows in (texts, training)),
        common_tokens=5,
    )
    assert [row[1:] for row in collect_sorted_rows(scores)] == reference_unigram_scores(
        texts, training
    )


def test_scores_sample_data_with_one_seventh_held_out(spark, small_dir, small_texts):
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in small_texts
    ]
    training = [
        text
        for text, is_held_out in zip(small_texts.values(), held_out_mask)
        if not is_held_out
    ]
    expected = zip(
        small_texts,
        held_out_mask,
        reference_unigram_scores(list(small_texts.values()), training),
    )
    scores = collect_sorted_rows(jobs.score_language(spark, small_dir))
    assert [row[:6] for row in scores] == [
        (doc_id, is_held_out, *baseline) for doc_id, is_held_out, baseline in expected
    ]
    for (*_, score, bits_per_byte), text in zip(scores, small_texts.values()):
        assert score == pytest.approx(
            -bits_per_byte * (len(text.encode()) + 1) * math.log10(2)
        )
