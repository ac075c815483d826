import heapq
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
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
from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.huffman import HuffmanCode, compute_code_lengths
from tillbook.llm.token_files import read_tokens, write_tokens

TEXTS = dict(
    zip(
        range(-20, 400, 7),
        [
            *EDGE_CASE_TEXTS,
            make_random_text(20_000, 0),
            *(make_random_text(30, seed) for seed in range(40)),
        ],
    )
)


@pytest.fixture(scope="module")
def root(spread_out, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("archive") / "corpus")
    rows = [*reversed(TEXTS.items()), (None, "no id"), (8, "one"), (8, "a lesser text")]
    write_tokens(
        documents(spread_out, rows),
        jobs.archive_encoding(),
        archive_dir,
        max_bits=13,
        block_tokens=16,
    )
    return archive_dir


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6))
def test_length_limited_prefix_code_is_optimal(counts):
    valid_lengths = (
        lengths
        for lengths in product((1, 2, 3), repeat=len(counts))
        if sum(0.5**n for n in lengths) <= 1
    )
    code_lengths = compute_code_lengths(np.array(counts), max_bits=3)
    assert code_lengths.max() <= 3
    assert (0.5**code_lengths).sum() == 1
    assert code_lengths @ counts == min(
        np.dot(lengths, counts) for lengths in valid_lengths
    )


def test_large_max_bits_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).zipf(1.7, 500)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert compute_code_lengths(counts, max_bits=24) @ counts == cost


def test_rejects_max_bits_too_small_for_vocabulary():
    with pytest.raises(ValueError, match="room for 5 ids"):
        compute_code_lengths(np.ones(5, int), max_bits=2)


def test_codewords_are_canonical_and_checkpoints_are_bit_offsets():
    # The codewords for token IDs 0 to 3 are 10, 0, 110 and 111.
    code = HuffmanCode(np.array([2, 1, 3, 3]), block_tokens=2)
    encoded = code.encode(np.array([0, 1, 2, 3, 1, 3]), np.array([0, 5, 6]))
    assert encoded.data.tolist() == [0b10_0_110_11, 0b1_0_000000, 0b111_00000]
    assert encoded.checkpoints.tolist() == [0, 3, 9, 0]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 29), min_size=1), min_size=1),
    st.integers(1, 9),
    st.integers(5, 24),
)
def test_huffman_encoding_round_trips(rows, block_tokens, max_bits):
    ids = np.concatenate(rows)
    lengths = np.array(list(map(len, rows)))
    skewed_counts = np.where(np.bincount(ids, minlength=30), 2 ** np.arange(30), 0)
    code = HuffmanCode(compute_code_lengths(skewed_counts, max_bits), block_tokens)
    assert (
        code.decode(
            code.encode(ids, lengths_to_offsets(lengths)), 0 * lengths, lengths
        ).tolist()
        == ids.tolist()
    )


def test_documents_round_trip_in_doc_id_order(spark, root):
    encoding = jobs.archive_encoding()
    ids = reference_token_ids(encoding, TEXTS.values())
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (*row, len(tokens), np.array(tokens, encoding.dtype).tobytes())
        for *row, tokens in zip(TEXTS, starts, ids)
    ]
    assert collect_sorted_rows(read_tokens(spark, encoding, root)) == expected

    files = sorted(Path(root, "tokens").glob("part-*"))
    assert len(files) > 1
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(TEXTS)


def test_payload_size_is_close_to_token_entropy(root):
    counts = np.bincount(
        np.concatenate(reference_token_ids(jobs.archive_encoding(), TEXTS.values()))
    )
    entropy = -counts[counts > 0] @ np.log2(counts[counts > 0] / counts.sum())
    assert (
        entropy
        <= 8 * sum(map(len, pq.read_table(f"{root}/tokens")["payload"].to_pylist()))
        <= 1.03 * entropy
    )
    assert max(pq.read_table(f"{root}/code")["lengths"][0].as_py()) == 13


@pytest.mark.parametrize("first, stop", [(3, 70), (5001, 5002), (9000, None)])
def test_reads_arbitrary_token_range(spark, root, first, stop):
    encoding = jobs.archive_encoding()
    actual = b"".join(
        ids
        for _, ids in collect_sorted_rows(
            read_tokens(spark, encoding, root, first, stop), "start", "ids"
        )
    )
    assert (
        actual
        == np.concatenate(reference_token_ids(encoding, TEXTS.values()))[first:stop]
        .astype(encoding.dtype)
        .tobytes()
    )


@pytest.mark.parametrize(
    "rows, expected",
    [([], []), ([(4, None)], [(4, 0, 1, b"\0\0")])],
    ids=["no rows", "one id"],
)
def test_empty_and_single_token_corpora_round_trip(spark, tmp_path, rows, expected):
    write_tokens(documents(spark, rows), jobs.archive_encoding(), str(tmp_path))
    assert (
        collect_sorted_rows(read_tokens(spark, jobs.archive_encoding(), str(tmp_path)))
        == expected
    )


def test_sample_archive_has_correct_checksums(spark, small_dir, small_texts):
    ids = reference_token_ids(jobs.archive_encoding(), small_texts.values())
    expected = zip(
        small_texts,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(checksum, ids),
    )
    assert collect_sorted_rows(jobs.archive_tokens(spark, small_dir)) == list(expected)
