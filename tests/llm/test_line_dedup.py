import random
import re
from collections import Counter
from functools import cache
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    documents,
    reference_components,
    make_random_text,
    replace_random_words,
)
from tillbook.llm import jobs, line_dedup
from tillbook.llm.arrays import mix64
from tillbook.llm.edit_distance import DistanceBounds, are_similar, edit_distance
from tillbook.llm.line_dedup import build_block_masks, dedup_lines, simhash
from tillbook.llm.line_packs import MEMBER_DTYPE
from tillbook.llm.words import normalize_texts, tokenize_alphanumeric


def reference_edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for char_a in first:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(second):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def plain_simhash(line: str, width: int = 5, seed: int = 0) -> int:
    data = line.encode()
    starts = range(max(len(data) - width + 1, 1))
    ngrams = {
        int.from_bytes(data[start : start + width], "little") | seed << 8 * width
        for start in starts
    }
    bits = mix64(np.array(list(ngrams), np.uint64))[:, None] >> np.arange(
        64, dtype=np.uint64
    ) & np.uint64(1)
    return sum(
        1 << bit
        for bit, votes in enumerate(bits.sum(axis=0).tolist())
        if 2 * votes > len(ngrams)
    )


def brute_force_dedup(
    texts: dict[int, str], similarity: float = 0.8
) -> list[tuple[int, str]]:
    """Cluster distinct lines by all-pairs edit similarity and keep each cluster's first line in document order."""

    def normalize(line: str) -> str:
        return " ".join(re.findall(r"[a-z0-9À-῿]+", line.lower()))

    @cache
    def ngrams(line: str, width: int) -> set[str]:
        counts = Counter(
            line[start : start + width] for start in range(len(line) - width + 1)
        )
        return {
            f"{ngram}{occurrence}"
            for ngram, count in counts.items()
            for occurrence in range(count)
        }

    def are_near_duplicates(a: str, b: str) -> bool:
        """Check edit similarity. An edit changes at most ``width`` n-grams, so the prefilters drop no true match."""
        max_length = max(len(a), len(b))
        max_edits = int((1 - similarity) * max_length + 1e-9)
        return (
            abs(len(a) - len(b)) <= max_edits
            and all(
                len(ngrams(a, width) & ngrams(b, width))
                > max_length - width * (max_edits + 1)
                for width in (3, 2)
            )
            and edit_distance(a, b) <= max_edits
        )

    lines = {
        normalize(line) for text in texts.values() for line in text.split("\n")
    } - {""}
    edges = [(a, b) for a, b in combinations(lines, 2) if are_near_duplicates(a, b)]
    component_by_line = reference_components(lines, edges)
    seen = set()

    def should_keep(line: str) -> bool:
        component = component_by_line.get(normalize(line))
        num_seen = len(seen)
        seen.add(component)
        return component is None or len(seen) > num_seen

    return [
        (doc_id, "\n".join(filter(should_keep, texts[doc_id].split("\n"))))
        for doc_id in sorted(texts)
    ]


@settings(deadline=None, database=None)
@given(
    st.text("abé", max_size=90),
    st.text("abé", max_size=90),
    st.sampled_from([0.25, 0.5, 0.75]),
)
def test_edit_distance_matches_reference(first, second, threshold):
    distance = reference_edit_distance(first, second)
    assert edit_distance(first, second) == distance
    assert are_similar(first, second, threshold) == (
        distance <= (1 - threshold) * max(len(first), len(second))
    )


def test_lower_bounds_never_exceed_edit_distance():
    rng, lines = random.Random(0), ["a", "é" * 64, "é" * 65, "日本語" * 43]
    for num_words in (3, 12, 30, 90):
        line = make_random_text(num_words, num_words)
        for pos in rng.sample(range(1, len(line)), 3):
            lines += [
                line[pos:],
                line[:pos],
                line[pos:] + line[:pos],
                line[:pos] + "ü" * (pos % 70) + line[pos:],
            ]
    left, right = np.triu_indices(len(lines))
    distances = np.array(
        [edit_distance(lines[a], lines[b]) for a, b in zip(left, right)]
    )
    assert DistanceBounds(lines).may_be_within(left, right, distances).all()


def test_word_permutations_are_pruned_before_computing_edit_distance(monkeypatch):
    words = make_random_text(120, 0).split()
    lines = [" ".join(random.Random(n).sample(words, len(words))) for n in range(40)]
    lines.append(replace_random_words(lines[7], 5, 0))
    tile = pa.RecordBatch.from_pylist(
        [{"tile": 1, "radius": 0, "sketch": bytes(32), "line": line} for line in lines]
    )
    monkeypatch.setattr(
        line_dedup, "are_similar", are_similar_spy := Mock(wraps=are_similar)
    )
    assert len(line_dedup._find_spanning_links(0.8, tile)["a"]) == 1
    assert are_similar_spy.call_count == 1


def test_lightly_edited_lines_are_linked_without_block_search(monkeypatch):
    rows = [
        {
            "tile": n,
            "radius": 6,
            "sketch": bytes(32),
            "line": replace_random_words(make_random_text(120, n), num_edits, n),
        }
        for n in range(20)
        for num_edits in (0, 3)
    ]
    monkeypatch.setattr(
        DistanceBounds, "_best_matches", best_matches_mock := Mock(return_value=0)
    )
    assert (
        len(line_dedup._find_spanning_links(0.8, pa.RecordBatch.from_pylist(rows))["a"])
        == 20
    )
    assert best_matches_mock.call_count == 0


def test_all_verification_paths_match_reference():
    rng, rows, num_similar = random.Random(0), [], 0
    for n in range(120):
        chars = rng.choices("abcdefghé日", k=rng.randrange(20, 200))
        line = "".join(chars)
        for pos in rng.sample(
            range(len(chars) // (1 + n % 3)), len(chars) // rng.randrange(4, 8)
        ):
            chars[pos] = rng.choice(["", "ü", f"7{chars[pos]}"])
        edited = "".join(chars)
        num_similar += 5 * reference_edit_distance(line, edited) <= max(
            len(line), len(edited)
        )
        rows += [
            {"tile": n, "radius": 6 * (n % 2), "sketch": bytes(32), "line": text}
            for text in (line, edited)
        ]
    assert (
        0
        < len(
            line_dedup._find_spanning_links(0.8, pa.RecordBatch.from_pylist(rows))["a"]
        )
        == num_similar
        < 120
    )


def test_pairs_near_threshold_are_verified_in_batch(monkeypatch):
    # Synthetic data: random strings paired with corrupted copies.
    rng, rows, num_similar = random.Random(0), [], 0
    for n in range(300):
        line = "".join(rng.choices("abcdefgh", k=150))
        edited = "".join(
            rng.choice("abcdefgh") if rng.random() < 0.23 else char for char in line
        )
        num_similar += 5 * edit_distance(line, edited) <= len(line)
        rows += [
            {"tile": n, "radius": 6, "sketch": bytes(32), "line": text}
            for text in (line, edited)
        ]
    monkeypatch.setattr(
        line_dedup, "are_similar", are_similar_spy := Mock(wraps=are_similar)
    )
    assert (
        100
        < len(
            line_dedup._find_spanning_links(0.8, pa.RecordBatch.from_pylist(rows))["a"]
        )
        == num_similar
        < 200
    )
    assert are_similar_spy.call_count < 10


def test_simhash_hamming_distances_match_reference():
    lines = [
        "a",
        "abcde",
        "abcdef",
        make_random_text(10, 1),
        make_random_text(400, 2),
        replace_random_words(make_random_text(400, 2), 9, 0),
    ]
    data = [line.encode() for line in lines]
    fingerprints = simhash(
        np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])
    ).tolist()
    for (a, b), (ref_a, ref_b) in zip(
        combinations(fingerprints, 2), combinations(map(plain_simhash, lines), 2)
    ):
        assert (a ^ b).bit_count() == (ref_a ^ ref_b).bit_count()


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 63), max_size=6), st.sampled_from([1, 10**4, 10**7]))
def test_fingerprints_within_radius_match_on_at_least_one_mask(
    differing_bits, num_rows
):
    masks = build_block_masks(range(64), 6, num_rows, bucket_rows=8).tolist()
    assert any(not mask & sum(1 << bit for bit in differing_bits) for mask in masks)


@pytest.mark.parametrize("radius, lines", [(1, 1), (3, 1), (6, 1), (6, 10**4)])
def test_every_pair_within_radius_shares_a_cluster(radius, lines):
    rng, fingerprints, masks = (
        random.Random(0),
        [],
        build_block_masks(range(64), radius, lines, bucket_rows=8),
    )
    for _ in range(1000):
        fingerprints += [
            base := rng.getrandbits(64),
            base ^ sum(1 << bit for bit in rng.sample(range(64), radius)),
        ]
    members = np.zeros(len(fingerprints), MEMBER_DTYPE)
    members["fingerprint"], members["doc_id"] = np.array(fingerprints, np.uint64).view(
        np.int64
    ), range(len(fingerprints))
    rows = [
        {
            "tile": block << 48 | (fingerprint & mask) % (2**47 - 115),
            "members": member.tobytes(),
        }
        for block, mask in enumerate(masks.tolist())
        for fingerprint, member in zip(fingerprints, members)
    ]
    result = line_dedup._cluster_tiles(
        masks, radius, pa.RecordBatch.from_pylist(rows).sort_by("tile")
    )
    assignments = set(zip(result["cluster"].tolist(), result["doc_id"].tolist()))
    assert {
        doc_id
        for cluster, doc_id in assignments
        if (cluster, doc_id ^ 1) in assignments
    } == set(range(len(fingerprints)))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aZ9é日 ,\r\u00a0\u2014\u3001", max_size=12),
        min_size=1,
        max_size=8,
    )
)
def test_normalized_text_equals_joined_tokens(lines):
    texts = pa.array(lines, pa.string())
    assert [part.tolist() for part in normalize_texts(texts)] == [
        part.tolist() for part in tokenize_alphanumeric(texts).joined()
    ]


def test_dedup_lines_handles_edge_cases(spread_out):
    long_line = make_random_text(20_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, "Accept cookies\n\n---\nfirst\naccept   COOKIES!\n"),
        (4, "---\n\nAccept, cookies\r\nsecond"),
        (5, "First."),
        (5, "First."),
        (None, "second"),
        (6, long_line),
        (7, f"third\n{replace_random_words(long_line, 20, 0)}"),
    ]
    result = dedup_lines(documents(spread_out, rows))
    assert collect_sorted_rows(
        result, "doc_id", "text", "lines_removed", "emptied", "digest"
    ) == [
        (1, None, 0, False, "in the way"),
        (2, "", 0, False, "in the way"),
        (3, "Accept cookies\n\n---\nfirst\n", 1, False, "in the way"),
        (4, "---\n\nsecond", 1, False, "in the way"),
        (5, "", 1, True, "in the way"),
        (6, long_line, 0, False, "in the way"),
        (7, "third", 1, False, "in the way"),
    ]


def test_skewed_bucket_split_into_tiles_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHUFFLED_BUCKET", 8)
    boilerplate = make_random_text(40, 0)
    left = make_random_text(200, 1)
    right = make_random_text(200, 2)
    texts = {
        n: f"{make_random_text(20, 100 + n)}\n{replace_random_words(boilerplate, 1 + n % 2, n)}\nhome"
        for n in range(150)
    }
    # Swapping the halves barely changes the SimHash features, so only edit similarity distinguishes these lines.
    texts |= {200: f"{left} {right}", 201: f"{right} {left}"}
    assert (plain_simhash(texts[200]) ^ plain_simhash(texts[201])).bit_count() <= 6

    result = collect_sorted_rows(
        dedup_lines(documents(spark, texts.items())), "doc_id", "text"
    )
    assert result == brute_force_dedup(texts)
    assert result[-1][1] == texts[201]
    assert sum("\n" in text for _, text in result) < 15


def test_deduplicates_most_short_lines_with_one_edit(spark):
    texts = {
        2 * n + num_edits: replace_random_words(make_random_text(12, n), num_edits, n)
        for n in range(200)
        for num_edits in (0, 1)
    }
    result = collect_sorted_rows(
        dedup_lines(documents(spark, texts.items())), "doc_id", "text"
    )
    assert result == brute_force_dedup(texts)
    assert sum(not text for _, text in result) > 0.8 * 200


def test_deduplicates_lines_of_varying_length_with_one_sixth_of_words_edited(spark):
    texts = {}
    for n in range(90):
        words = make_random_text([18, 48, 120][n // 30], n).split()
        num_edits = len(words) // 6
        positions = random.Random(n).sample(range(len(words)), num_edits)
        replaced = [
            make_random_text(1, 1000 * n + pos) if pos in positions else word
            for pos, word in enumerate(words)
        ]
        edited = [
            replaced,
            words[num_edits:],
            [*words, make_random_text(num_edits, 500 + n)],
        ][n % 3]
        texts |= {2 * n: " ".join(words), 2 * n + 1: " ".join(edited)}
    result = collect_sorted_rows(
        dedup_lines(documents(spark, texts.items())), "doc_id", "text"
    )
    assert result == brute_force_dedup(texts)
    assert sum(not text for _, text in result) > 80


def test_deduplicates_all_very_short_lines_without_merging_clusters(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MERGED_SLICES", 0, raising=False)
    texts = {1000: make_random_text(60, 0), 1001: make_random_text(69, 0)}
    for n in range(150):
        rng = random.Random(n)
        chars = rng.choices("abcdefghijklmnopqrstuvwxyzé", k=5 + n % 15)
        texts[2 * n] = "".join(chars)
        for pos in rng.sample(range(len(chars)), len(chars) // 5):
            chars[pos] = rng.choice(
                ["", "ü", f"7{chars[pos]}" if len(chars) < 15 else "7"]
            )
        texts[2 * n + 1] = "".join(chars)
    result = collect_sorted_rows(
        dedup_lines(documents(spark, texts.items())), "doc_id", "text"
    )
    assert result == brute_force_dedup(texts)
    assert sum(not text for _, text in result) == 151


def test_dedup_matches_brute_force_on_sample_data(spark, small_dir, small_texts):
    assert collect_sorted_rows(
        jobs.dedup_document_lines(spark, small_dir), "doc_id", "text"
    ) == brute_force_dedup(small_texts)


def test_bucket_sizes_for_all_passes_are_counted_in_one_scan(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "map_batches", map_batches_spy := Mock(wraps=line_dedup.map_batches)
    )
    result = dedup_lines(documents(spark, [(1, "read more"), (2, "read mare")]))
    assert collect_sorted_rows(result, "doc_id", "text") == [(1, "read more"), (2, "")]
    assert [call.args[1].func for call in map_batches_spy.call_args_list].count(
        line_dedup._count_key_bucket_sizes
    ) == 1


def test_texts_are_scanned_once_for_all_searches(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "map_slices", map_slices_spy := Mock(wraps=line_dedup.map_slices)
    )
    texts = {
        n: "\n".join(make_random_text(10, seed) for seed in range(50 * n, 50 * n + 100))
        for n in (2, 1, 0)
    }
    assert collect_sorted_rows(
        dedup_lines(documents(spark, texts.items())), "doc_id", "text"
    ) == brute_force_dedup(texts)
    assert map_slices_spy.call_count == 1


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_rejects_radius_too_large_for_block_masks(spark):
    with pytest.raises(ValueError, match="radius"):
        dedup_lines(documents(spark, []), radius=40)
