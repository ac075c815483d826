from collections import Counter
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    checksum,
    documents,
    reference_token_ids,
    make_random_text,
)
from tillbook.llm import jobs
from tillbook.llm.packing import assemble_sequences, pack, plan_windows

CAPACITY = 64
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            make_random_text(3000, 0),
            *(make_random_text(num_words, num_words) for num_words in range(1, 40)),
        ]
    ),
    *((doc_id, make_random_text(13, 99)) for doc_id in range(100, 140)),
    *[(200, "sent twice")] * 2,
    (None, "no id"),
]


def check_sequence_lengths(pieces) -> list[int]:
    """Assert that sequence IDs and offsets are contiguous, and return the length of each sequence."""
    lengths = []
    for sequence_id, rows in groupby(
        collect_sorted_rows(pieces, "sequence_id", "offset", "length"),
        lambda row: row[0],
    ):
        assert sequence_id == len(lengths)
        lengths.append(0)
        for _, offset, length in rows:
            assert offset == lengths[-1]
            lengths[-1] += length
    return lengths


@pytest.fixture(scope="module")
def pieces(spread_out):
    return pack(
        documents(spread_out, ROWS), jobs.training_encoding(), CAPACITY, max_slack=2
    ).cache()


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 4), max_size=5))
def test_each_pattern_maximizes_fill_from_remaining_lengths(length_counts):
    remaining = Counter(length_counts)
    for pattern in plan_windows(length_counts, 20):
        candidates = product(
            *(
                range(length == max(remaining), count + 1)
                for length, count in remaining.items()
            )
        )
        assert pattern.fill == max(
            fill
            for counts in candidates
            if (fill := np.dot(counts, list(remaining))) <= 20
        )
        used = Counter(
            {
                length: count * pattern.windows
                for length, count in pattern.counts.items()
            }
        )
        assert used <= remaining
        remaining -= used
    assert not remaining


def test_plan_packs_tighter_than_first_fit_decreasing():
    assert [dict(pattern.counts) for pattern in plan_windows({4: 2, 3: 4}, 10)] == [
        {4: 1, 3: 2}
    ]


def test_plan_size_is_bounded_for_large_counts():
    length_counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**10, 256).tolist(), start=1)
    )
    assert len(list(plan_windows(length_counts, 256))) < 3 * 256


def test_every_token_is_packed_exactly_once(pieces):
    encoding = jobs.training_encoding()
    expected = Counter(
        (doc_id, len(ids), pos, token)
        for (doc_id, _), ids in zip(
            ROWS, reference_token_ids(encoding, (text for _, text in ROWS))
        )
        for pos, token in enumerate(ids)
    )
    packed = Counter(
        (doc_id, doc_tokens, pos, token)
        for doc_id, doc_tokens, start, ids in collect_sorted_rows(
            pieces, "doc_id", "doc_tokens", "start", "ids"
        )
        for pos, token in enumerate(np.frombuffer(ids, encoding.dtype).tolist(), start)
    )
    assert packed == expected


def test_only_last_sequence_may_exceed_max_slack(pieces):
    *full_lengths, last_length = check_sequence_lengths(pieces)
    assert set(full_lengths) <= {CAPACITY - 2, CAPACITY - 1, CAPACITY}
    assert last_length <= CAPACITY


def test_packing_is_independent_of_partitioning(spark, pieces):
    assert collect_sorted_rows(
        pack(
            documents(spark, ROWS[::-1]),
            jobs.training_encoding(),
            CAPACITY,
            max_slack=2,
        )
    ) == collect_sorted_rows(pieces)


def test_slack_avoids_splitting_remainders_and_power_of_two_lengths_are_not_padded(
    spark,
):
    encoding = jobs.training_encoding()
    pieces = pack(
        documents(spark, enumerate(["a " * 7, "b " * 6, "c " * 8, ""])),
        encoding,
        capacity=10,
        max_slack=10,
    )
    a, b, c = (ids[0] for ids in reference_token_ids(encoding, "abc"))
    assert collect_sorted_rows(
        assemble_sequences(pieces, encoding, capacity=10, pad_id=9)
    ) == [
        (0, [c] * 8 + [1, 1], 10, [0, 9]),
        (1, [a] * 7 + [1], 8, [0]),
        (2, [b] * 6 + [1, 9, 9, 9], 7, [0]),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert jobs.packed_pieces(documents(spark, [])).collect() == []


def test_sample_manifest_has_correct_checksums_and_low_padding(
    spark, small_dir, small_texts
):
    manifest = jobs.pack_documents(spark, small_dir).cache()
    token_ids = dict(
        zip(
            small_texts,
            reference_token_ids(jobs.training_encoding(), small_texts.values()),
        )
    )
    for doc_id, start, length, crc, doc_tokens, *_ in collect_sorted_rows(manifest):
        assert (crc, doc_tokens) == (
            checksum(token_ids[doc_id][start : start + length]),
            len(token_ids[doc_id]),
        )
    lengths = check_sequence_lengths(manifest)
    assert sum(lengths) == sum(map(len, token_ids.values()))
    assert max(lengths) == 2048
    assert len(lengths) <= sum(lengths) / 2048 + 2
