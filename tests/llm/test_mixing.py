import random
from collections import Counter

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.datasets import frame
from tests.llm.samples import with_conflicting_columns
from tillbook.llm.mixing import MixTarget, mix_sources

SIZES = np.array([10.0, 90.0, 900.0])
ONE_EACH = np.ones(3)
SOURCES = ["web"] * 1500 + ["books"] * 300 + [None] * 100
ROWS = [
    (doc_id, source, random.Random(doc_id).randint(1, 40))
    for doc_id, source in enumerate(SOURCES)
]
TARGET = MixTarget(entropy=0.95, budget=50_000)


def run_mix_sources(spark, rows, target=TARGET, **options):
    token_counts_df = with_conflicting_columns(
        frame(spark, "doc_id long, source string, n_tokens long", rows)
    )
    return mix_sources(token_counts_df, target, block_tokens=500, **options)


def shares(exponent: float) -> np.ndarray:
    return SIZES**exponent / (SIZES**exponent).sum()


@pytest.fixture(scope="module")
def mixture(spread_out):
    return run_mix_sources(spread_out, ROWS).collect()


def test_exponent_achieves_target_entropy():
    weights = shares(MixTarget(entropy=0.8, max_epochs=100).exponent(SIZES, ONE_EACH))
    assert -weights @ np.log(weights) == pytest.approx(0.8 * np.log(3))


def test_max_epochs_takes_precedence_over_target_entropy():
    weights = shares(MixTarget(entropy=1, max_epochs=4).exponent(SIZES, ONE_EACH))
    assert 1000 * weights[0] / SIZES[0] == pytest.approx(4)


def test_weights_are_unchanged_when_target_entropy_is_already_met():
    assert (
        MixTarget(entropy=0.1).exponent(SIZES, ONE_EACH)
        == MixTarget().exponent(SIZES[:1], ONE_EACH[:1])
        == 1
    )


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="epochs"):
        MixTarget(max_epochs=2, budget=2001).exponent(SIZES, ONE_EACH)


@pytest.mark.parametrize("source", ["web", "books", None])
def test_source_quota_is_distributed_evenly_across_documents_and_positions(
    mixture, source
):
    samples = [row for row in mixture if row.source == source]
    source_sizes = Counter()
    for _, name, n_tokens in ROWS:
        source_sizes[name] += n_tokens
    weight = source_sizes[source] ** samples[0].exponent / sum(
        size ** samples[0].exponent for size in source_sizes.values()
    )
    assert samples[0].weight == pytest.approx(weight)
    assert sum(row.n_tokens for row in samples) == pytest.approx(
        weight * 50_000, abs=21
    )
    assert sum(row.n_tokens for row in samples if row.position < 0.3) == pytest.approx(
        weight * 15_000, abs=21
    )

    sample_counts = Counter(row.doc_id for row in samples)
    assert (
        np.ptp([sample_counts[doc_id] for doc_id, name, _ in ROWS if name == source])
        <= 1
    )
    assert len({(row.doc_id, row.epoch) for row in samples}) == len(samples)


def test_documents_are_reshuffled_each_epoch(mixture):
    sorted_rows = sorted(
        (row for row in mixture if row.source is None), key=lambda row: row.position
    )
    first, second = (
        [row.doc_id for row in sorted_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert sorted(first) == sorted(second) != first != second


def test_sampling_depends_on_seed_but_not_on_partitioning_or_invalid_rows(
    spark, mixture
):
    invalid_rows = [
        (None, "web", 5),
        (5000, "web", None),
        (5001, "empty", 0),
        ROWS[0],
        (1, "books", 0),
    ]
    assert (
        set(run_mix_sources(spark, invalid_rows + ROWS[::-1]).collect())
        == set(mixture)
        != set(run_mix_sources(spark, ROWS, seed=1).collect())
    )


def test_oversized_document_is_not_split_and_empty_input_returns_no_rows(spark):
    two_epochs_df = run_mix_sources(
        spark, [(1, "only", 10**9)], MixTarget(budget=2 * 10**9)
    )
    assert collect_sorted_rows(two_epochs_df, "doc_id", "epoch", "position") == [
        (1, 0, 0.25),
        (1, 1, 0.75),
    ]
    assert run_mix_sources(spark, []).collect() == []
