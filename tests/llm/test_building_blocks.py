import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.comparing import collect_sorted_rows
from tests.datasets import frame
from tests.llm.samples import DOCUMENTS_SCHEMA, reference_components
from tests.sessions import create_session_with_conf
from tillbook.llm import buckets, corpus
from tillbook.llm.arrays import (
    DirectMappedCache,
    hash_spans,
    mix64,
    lengths_to_offsets,
    find_duplicate_key_rows,
    deduplicate_keys,
)
from tillbook.llm.batches import map_each_group
from tillbook.llm.components import connected_components, find_component_roots
from tillbook.llm.words import tokenize_alphanumeric


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.binary(max_size=40)
        | st.sampled_from([b"", b"\0", b"\0" * 8, b"\0" * 9, b"a" * 8 + b"b" * 8])
    )
)
def test_span_hashes_match_iff_spans_are_equal(spans):
    lengths = np.array(list(map(len, spans)), np.int64)
    hashes = hash_spans(
        np.frombuffer(b"".join(spans), np.uint8),
        lengths_to_offsets(lengths)[:-1],
        lengths,
    ).tolist()
    assert len(set(hashes)) == len(set(spans)) == len(set(zip(spans, hashes)))


def test_undersized_cache_returns_correct_values():
    cache = DirectMappedCache(3, np.int64)
    batches = np.random.default_rng(0).integers(0, 50, (20, 100))
    for batch in batches:
        assert (
            cache.find_or_compute(mix64(batch.astype(np.uint64)), (batch + 1).take)
            == batch + 1
        ).all()


def test_tokenize_alphanumeric_normalizes_case_punctuation_and_whitespace():
    data, offsets = tokenize_alphanumeric(
        pa.array(["  Ça, c’est—ÜBER\t2!", "", "?!", "x", "a b。"])
    ).joined()
    assert [data[start:end].tobytes().decode() for start, end in pairwise(offsets)] == [
        "ça c est über 2",
        "",
        "",
        "x",
        "a b",
    ]


@pytest.mark.parametrize("size", [0, 1, 255, 256, 70_000])
def test_distinguishes_duplicate_keys_from_slot_collisions(size):
    keys = mix64(np.random.default_rng(0).integers(0, size + 1, size, dtype=np.uint64))
    unique_keys, inverse, counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    assert sorted(deduplicate_keys(keys)) == list(unique_keys)
    duplicate_rows = find_duplicate_key_rows(keys)
    assert sorted(duplicate_rows) == list(np.flatnonzero(counts[inverse] > 1))
    assert sorted(keys[duplicate_rows]) == list(keys[duplicate_rows])


@pytest.mark.parametrize("small_bucket", [10, 1000])
def test_spanning_pairs_yield_same_components_as_brute_force(monkeypatch, small_bucket):
    def are_close(left, right):
        return abs(left - right) <= 2

    monkeypatch.setattr(buckets, "SMALL_BUCKET", small_bucket)
    rng = np.random.default_rng(1)
    keys = np.sort(rng.zipf(1.5, 300))
    values = rng.integers(0, 150, 300)
    edges = [
        (i, j)
        for i, j in combinations(range(300), 2)
        if keys[i] == keys[j] and are_close(values[i], values[j])
    ]
    roots = find_component_roots(
        300, buckets.find_spanning_pairs(keys, values, are_close)
    )
    assert dict(enumerate(roots)) == reference_components(range(300), edges)


def test_each_bucket_pair_is_assigned_to_exactly_one_bounded_tile(spark):
    bucket_df = spark.range(200).withColumn("bucket", lit(7))
    rows = collect_sorted_rows(
        buckets.assign_tiles(bucket_df, "bucket", ["id"], lit(8)), "tile", "id", "side"
    )
    pairs = [
        (i, j)
        for (tile, i, side), (tile_j, j, side_j) in combinations(rows, 2)
        if (tile, side) == (tile_j, -side_j)
    ]
    assert sorted(pairs) == list(combinations(range(200), 2))
    assert max(Counter(tile for tile, *_ in rows).values()) < 80


def test_groups_stay_intact_across_arrow_batch_boundaries(spark):
    session = create_session_with_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    )
    df = session.range(60).selectExpr(
        "CASE WHEN id < 8 THEN 0 WHEN id < 30 THEN 1 ELSE id div 3 END AS key"
    )
    group_sizes = map_each_group(
        df, "key", lambda group: {"n": np.array([group.num_rows])}, "n long"
    )
    assert collect_sorted_rows(group_sizes) == [(3,)] * 10 + [(8,), (22,)]


def test_connected_components_handles_graph_too_large_for_one_task(spark):
    chain = random.Random(4).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(900, 1000)),
        (5000, 5001),
        (5001, 5000),
        (7000, 7000),
    ]
    result = connected_components(
        frame(spark, "a long, b long", edges), edges_per_task=80
    )
    assert dict(collect_sorted_rows(result)) == reference_components(
        {node for edge in edges[:-1] for node in edge}, edges[:-1]
    )


def test_deduplicate_by_id_drops_null_ids_and_keeps_max_text(spark):
    docs = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")],
    )
    assert collect_sorted_rows(corpus.deduplicate_by_id(docs, "doc_id", "text")) == [
        (1, "b"),
        (2, None),
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert collect_sorted_rows(corpus.prepare_texts(invalid_docs)) == [(1, "a�b")]
