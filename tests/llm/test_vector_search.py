import math

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import collect_sorted_rows
from tests.datasets import frame
from tests.llm.samples import with_conflicting_columns
from tillbook.llm import jobs
from tillbook.llm.__main__ import main
from tillbook.llm.graph_search import GraphIndex, robust_prune
from tillbook.llm.kd_search import KdTree, exact_top_k
from tillbook.llm.sql import QUANTISED_TOP_FIVE
from tillbook.llm.vectors import recall

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_ROWS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
]
EDGE_CASE_ROWS = [
    (0, [1.0, 1.0]),
    (1, [2.0, 0.0]),
    (2, [2.0]),
    (3, [0.0, 0.0]),
    (4, []),
    (5, [-1.0, 0.0]),
    (1, [1.0, 5.0]),
]


def make_vectors_df(spark, rows):
    return with_conflicting_columns(frame(spark, VECTORS_SCHEMA, rows))


def brute_force_top_k(
    matrix: np.ndarray, query_ids: range, k: int, metric: str = "inner_product"
) -> list[tuple]:
    ranked = []
    for query_id in query_ids:
        scores = (
            matrix @ matrix[query_id]
            if metric == "inner_product"
            else -((matrix - matrix[query_id]) ** 2).sum(axis=1)
        )
        sorted_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        ranked += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(sorted_ids[:k], start=1)
        ]
    return ranked


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_sharded_kd_tree_search_matches_brute_force_with_ties(spread_out, metric):
    matrix = np.random.default_rng(0).integers(-3, 4, (1500, 4)).astype(float)
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spread_out, enumerate(matrix.tolist()))
    result = exact_top_k(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        7,
        metric,
        shard_rows=400,
        block_rows=60,
    )
    assert collect_sorted_rows(result) == brute_force_top_k(
        matrix, range(0, 1500, 10), 7, metric
    )


def test_bounding_boxes_prune_most_leaves_and_score_threshold_prunes_more():
    points = np.random.default_rng(1).normal(size=(8192, 3))
    tree = KdTree(np.arange(8192), points, "euclidean")
    queries = points[:50] + 0.01
    tree.search(queries, 5, np.full(50, -np.inf), None)
    baseline_leaves_read, tree.leaves_read = tree.leaves_read, 0
    ids, _ = tree.search(queries, 5, np.full(50, -0.00031), None)
    assert tree.leaves_read < baseline_leaves_read < 50 * 128 / 20
    assert all(vec_id in neighbour_ids for vec_id, neighbour_ids in enumerate(ids))


def test_exact_search_handles_edge_cases_and_invalid_rows(spark):
    vectors_df = make_vectors_df(spark, EDGE_CASE_ROWS + INVALID_ROWS)
    result = exact_top_k(
        vectors_df,
        vectors_df.filter("vec_id IS NULL OR vec_id = 0 OR vec_id >= 90"),
        k=9,
    )
    assert collect_sorted_rows(result) == [
        (0, 1, 1, 2),
        (0, 2, 2, 2),
        (0, 3, 3, 0),
        (0, 4, 4, 0),
        (0, 5, 5, -1),
    ]


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors_df = make_vectors_df(
        spark, [(0, [2.0**30, 1.0]), *((n, [2.0**30, float(n)]) for n in range(1, 9))]
    )
    result = exact_top_k(
        vectors_df,
        vectors_df.filter("vec_id = 0"),
        k=2,
        whole_numbers=True,
        shard_rows=5,
    )
    assert collect_sorted_rows(result) == [(0, 1, 8, 2**60 + 8), (0, 2, 7, 2**60 + 7)]


def test_exact_search_matches_duckdb_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register(
            "embeddings", pq.read_table(f"{sample_dir}/embeddings.parquet")
        )
        assert collect_sorted_rows(jobs.exact_neighbours(spark, sample_dir)) == sorted(
            connection.sql(QUANTISED_TOP_FIVE).fetchall()
        )


def test_quantization_rounds_down_and_drops_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [1.0, 1.0]),
        (1, [-0.001, 0.999]),
        (2, [0.5 / 256, 1.5 / 256]),
        *INVALID_ROWS[:-1],
    ]
    frame(spark, "vec_id long, embedding array<float>", rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert collect_sorted_rows(jobs.exact_neighbours(spark, str(tmp_path))) == [
        (0, 1, 1, 256 * 254),
        (0, 2, 2, 256),
    ]


def test_robust_prune_prefers_neighbours_in_diverse_directions():
    points = np.array([[0, 0], [1, 0], [1.1, 0], [1.2, 0], [0, 2], [-3, 0]], np.float32)
    neighbours = robust_prune(
        points, np.array([0]), np.array([[5, 4, 3, 2, 1, 1, 0]]), degree=4, alpha=1.2
    )
    assert neighbours.tolist() == [[1, 4, 5, 2]]


def test_graph_search_has_high_recall_with_duplicates_near_duplicates_and_varying_norms(
    spread_out,
):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(4000, 24)) * rng.uniform(0.5, 2, (4000, 1))
    matrix[::3] = matrix[0]
    matrix[1::7] = 3 * matrix[1] + rng.normal(size=matrix[1::7].shape) * rng.uniform(
        0, 0.1, (len(matrix[1::7]), 1)
    )
    vectors_df = make_vectors_df(spread_out, enumerate(matrix.tolist()))
    index = GraphIndex.build(vectors_df, shard_rows=2000)
    assert index.rows.count() == 4000

    result = index.search(
        vectors_df.filter("vec_id % 20 = 0"), k=20, block_rows=120
    ).cache()
    ground_truth = brute_force_top_k(matrix, range(0, 4000, 20), 20)
    assert (
        recall(result, frame(spread_out, result.schema.toDDL(), ground_truth))
        .first()
        .recall
        >= 0.95
    )
    actual = collect_sorted_rows(result)
    assert [row[:2] for row in actual] == [row[:2] for row in ground_truth]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [score for *_, score in actual] == pytest.approx(
        [matrix[q] @ matrix[v] for q, _, v, _ in actual], rel=1e-12
    )


def test_graph_search_returns_all_candidates_for_edge_cases(spark):
    vectors_df = make_vectors_df(spark, EDGE_CASE_ROWS + INVALID_ROWS)
    result = GraphIndex.build(vectors_df).search(
        vectors_df.filter("vec_id IN (0, 3, 4) OR vec_id >= 90"), k=9
    )
    assert collect_sorted_rows(result) == [(0, 1, 1, 2), (0, 2, 2, 2), (0, 3, 5, -1)]


def test_recall_on_sample_data_meets_threshold_and_matches_cli(
    spark, sample_dir, tmp_path
):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    ground_truth = brute_force_top_k(
        np.array(table["embedding"].to_pylist()), range(0, len(table), 20), 20
    )
    retrieved = set(
        collect_sorted_rows(
            jobs.approximate_neighbours(spark, sample_dir), "query_id", "vec_id"
        )
    )
    recall_at_k = len(
        retrieved & {(query_id, vec_id) for query_id, _, vec_id, _ in ground_truth}
    ) / len(ground_truth)
    assert recall_at_k >= 0.98
    main(["neighbour_recall", sample_dir, str(tmp_path / "recall")])
    assert pq.read_table(tmp_path / "recall").to_pylist() == [{"recall": recall_at_k}]


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    non_empty_df = make_vectors_df(spark, EDGE_CASE_ROWS[:2])
    for vectors_df, queries_df in [(empty_df, non_empty_df), (non_empty_df, empty_df)]:
        assert exact_top_k(vectors_df, queries_df, k=3).collect() == []
        assert GraphIndex.build(vectors_df).search(queries_df, k=3).collect() == []
