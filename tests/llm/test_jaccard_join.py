from collections import Counter
from itertools import combinations

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    documents,
    reference_components,
    make_random_text,
    replace_random_words,
)
from tillbook.llm import jaccard_join, jobs
from tillbook.llm.jaccard_join import ChosenPathJoin


def brute_force_jaccard_join(texts: dict[int, str]) -> list[tuple[int, int, int]]:
    def make_shingles(text: str) -> set:
        words = text.lower().split()
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    shingles = {doc_id: make_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        / (len(shingles[a]) + len(shingles[b]) - overlap)
        >= 0.8
    ]
    components = reference_components(shingles, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [(doc_id, components[doc_id], degrees[doc_id]) for doc_id in sorted(texts)]


def test_clusters_edge_case_documents(spread_out):
    long_text = make_random_text(30_000, 0)
    words = make_random_text(14, 1).split()
    rows = [
        *enumerate([None, "", "", " \n", "Two words", "two\tWORDS ", "two words more"]),
        (10, long_text),
        (11, replace_random_words(long_text, 50, 0)),
        # Only the suffix differs, which a prefix comparison would miss.
        (12, f"{long_text[:100_000]} {make_random_text(15_000, 2)}"),
        # These have 10, 8 and 6 shingles, so the first two are exactly at the similarity threshold.
        *((20 + i, " ".join(words[:size])) for i, size in enumerate([14, 12, 10])),
        (4, "Two words"),
        (None, "two words"),
    ]
    assert collect_sorted_rows(
        ChosenPathJoin().classes(documents(spread_out, rows))
    ) == [
        *[(0, 0, 0), (1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 1), (5, 4, 1), (6, 6, 0)],
        *[(10, 10, 1), (11, 10, 1), (12, 12, 0), (20, 20, 1), (21, 20, 1), (22, 22, 0)],
    ]


def test_small_buckets_match_brute_force_on_duplicates_chains_and_shared_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "VERIFIED_SHINGLES", 30_000)
    original = make_random_text(200, 0)
    passage = make_random_text(60, 1)
    chain_words = make_random_text(900, 2).split()
    texts = [
        *[original] * 60,
        *(replace_random_words(original, 1 + seed % 5, seed) for seed in range(90)),
        *(
            f"{passage} {make_random_text(90, 100 + seed // 2)} {seed}"
            for seed in range(100)
        ),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 700, 20)),
    ]
    texts = {(i * 37) % 1009: text for i, text in enumerate(texts)}
    result = ChosenPathJoin(bucket_limit=12, max_depth=3).classes(
        documents(spark, texts.items())
    )
    assert collect_sorted_rows(result) == brute_force_jaccard_join(texts)


def test_lower_recall_target_is_met_with_fewer_runs_for_pairs_at_threshold(spark):
    join = ChosenPathJoin(recall=0.9, max_depth=1)
    assert ChosenPathJoin(threshold=1).runs == 1 < join.runs < ChosenPathJoin().runs
    texts = [make_random_text(104, seed).split() for seed in range(300)]
    rows = [
        (2 * n + trim, " ".join(words[: 104 - 20 * trim]))
        for n, words in enumerate(texts)
        for trim in (0, 1)
    ]
    assert join.classes(documents(spark, rows)).filter(
        "n_links = 1"
    ).count() >= 0.9 * len(rows)


def test_matches_brute_force_on_sample_data(spark, small_dir, small_texts):
    assert collect_sorted_rows(
        jobs.near_duplicate_classes(spark, small_dir)
    ) == brute_force_jaccard_join(small_texts)


def test_empty_input_returns_no_rows(spark):
    assert ChosenPathJoin().classes(documents(spark, [])).collect() == []


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError, match="recall"):
        ChosenPathJoin(recall=1)
