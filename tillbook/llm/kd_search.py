"""Exact top-k search with a KD-tree per shard.

Each tree splits its points at the median of their widest dimension, and every node stores a tight bounding box.
Search is best-first: a query visits nodes in descending order of their score upper bound, and stops when that bound
falls below its current k-th best score. The k-th score from the first shard is the initial threshold for all others.
Pruning works well on low-dimensional or clustered data; on uniform high-dimensional data, most leaves are scanned.
"""

from functools import partial
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillbook.llm.vectors import (
    QUERIES_PER_BLOCK,
    Vectors,
    top_k_per_query,
    to_padded_matrix,
    shard_id,
    search_shards,
)
from tillbook.sources.workspace import materialize

Metric = Literal["inner_product", "euclidean"]

LEAF_SIZE = 64
# Queries traverse a tree in batches, sized so that the leaves scanned in one step fit in this many array elements.
MAX_TRAVERSAL_CELLS = 1 << 19
_NO_ID = np.iinfo(np.int64).max


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    exclude_self: bool = True,
    whole_numbers: bool = False,
    shard_rows: int = 8192,
    block_rows: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the inner product or the negative squared distance, in
    double precision. With ``whole_numbers`` (integer vectors) it is a long, exact up to 2**62 and clamped beyond that.
    Ties are broken by ascending id. ``exclude_self`` skips the vector with the same id as the query.

    Rows with a null id or vector, or a null or non-finite component, are dropped, and duplicate ids keep the greatest
    vector. Shorter vectors, including empty ones, are zero-padded. Other columns are ignored. The result is empty if
    either input is empty.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "k must be positive, and the metric inner_product or euclidean"
        )
    points = Vectors.usable(vectors, allow_zero=True)
    query_vecs = Vectors.usable(queries, allow_zero=True)
    n_shards = points.parts(shard_rows)
    n_blocks = query_vecs.parts(block_rows)
    sharded = points.rows.withColumn("shard", shard_id(n_shards))
    search_fn = partial(
        _search_shard,
        k,
        metric,
        exclude_self,
        whole_numbers,
        max(points.dimensions, query_vecs.dimensions),
    )
    score_type = "long" if whole_numbers else "double"
    search = partial(
        search_shards, sharded, blocks=n_blocks, search=search_fn, score_type=score_type
    )

    candidates = search(
        range(1), query_vecs.rows.withColumn("floor", lit(None).cast(score_type))
    )
    if n_shards > 1:
        candidates = materialize(candidates)
        kth_score = when(count("*") == k, F.min("score")).alias("floor")
        thresholds = candidates.groupBy(col("query_id").alias("vec_id")).agg(kth_score)
        candidates = candidates.union(
            search(
                range(1, n_shards), query_vecs.rows.join(thresholds, "vec_id", "left")
            )
        )
    return top_k_per_query(candidates, k)


class KdTree:
    """KD-tree stored as an array-backed complete binary tree: node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, metric: Metric) -> None:
        self.metric, self.leaves_read = metric, 0
        n_leaves = 1 << ((len(ids) - 1) // LEAF_SIZE).bit_length()
        self.first_leaf = n_leaves - 1
        self.low, self.high = np.empty(
            (2, 2 * n_leaves - 1, points.shape[1]), points.dtype
        )
        node_rows = [np.arange(len(ids))]
        for node in range(2 * n_leaves - 1):
            node_points = points[node_rows[node]]
            self.low[node], self.high[node] = node_points.min(axis=0), node_points.max(
                axis=0
            )
            if node < self.first_leaf:
                split_values = node_points[
                    :, np.argmax(self.high[node] - self.low[node])
                ]
                mid = len(node_points) // 2
                node_rows += np.split(
                    node_rows[node][np.argpartition(split_values, mid)], [mid]
                )

        # Leaf sizes differ by at most one. Pad the smaller leaves so that all fit in one array.
        sizes = np.array([len(rows) for rows in node_rows[self.first_leaf :]])
        leaf_rows = np.array(
            [np.resize(rows, sizes.max()) for rows in node_rows[self.first_leaf :]]
        )
        self.ids = ids[leaf_rows]
        self.points = points[leaf_rows]
        self.filled = np.arange(sizes.max()) < sizes[:, None]

    def search(
        self,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray,
        excluded_ids: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` ids and scores at or above its threshold. Unused slots score ``-inf``."""
        top_ids = np.full((len(queries), k), _NO_ID)
        top_scores = np.full((len(queries), k), -np.inf, queries.dtype)
        # Each query's priority queue is a row of upper bounds, with -inf for nodes that are not queued.
        queue = np.full((len(queries), len(self.low)), -np.inf, queries.dtype)
        queue[:, 0] = np.inf
        active = np.arange(len(queries))
        while len(active):
            nodes = queue[active].argmax(axis=1)
            bounds = queue[active, nodes]
            kth_scores = np.maximum(thresholds[active], top_scores[active, -1])
            # Don't prune a node whose bound ties the k-th score: it may contain a smaller id.
            can_improve = (bounds >= kth_scores) & (bounds > -np.inf)
            active = active[can_improve]
            nodes = nodes[can_improve]
            kth_scores = kth_scores[can_improve]
            queue[active, nodes] = -np.inf

            is_internal = nodes < self.first_leaf
            for children in (2 * nodes[is_internal] + 1, 2 * nodes[is_internal] + 2):
                queue[active[is_internal], children] = self._bounds(
                    queries[active[is_internal]], children
                )

            rows = active[~is_internal]
            leaves = nodes[~is_internal] - self.first_leaf
            ids = self.ids[leaves]
            scores = self._scores(queries[rows], self.points[leaves])
            eligible = self.filled[leaves] & (scores >= kth_scores[~is_internal, None])
            if excluded_ids is not None:
                eligible &= ids != excluded_ids[rows, None]
            to_update = eligible.any(axis=1)
            _update_top_k(
                top_ids,
                top_scores,
                rows[to_update],
                ids[to_update],
                np.where(eligible, scores, -np.inf)[to_update],
            )
            self.leaves_read += len(leaves)
        return top_ids, top_scores

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each bounding box's maximum score, summed like a point's so the bound holds despite rounding."""
        low, high = self.low[nodes], self.high[nodes]
        best_points = (
            np.where(queries > 0, high, low)
            if self.metric == "inner_product"
            else np.clip(queries, low, high)
        )
        return self._scores(queries, best_points[:, None])[:, 0]

    def _scores(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        if self.metric == "inner_product":
            return np.einsum("qpd,qd->qp", points, queries)
        differences = points - queries[:, None]
        return 0.0 - np.einsum("qpd,qpd->qp", differences, differences)


def _update_top_k(
    top_ids: np.ndarray,
    top_scores: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    ids = np.hstack([top_ids[rows], ids])
    scores = np.hstack([top_scores[rows], scores])
    order = np.lexsort((ids, -scores))[:, : top_scores.shape[1]]
    top_ids[rows], top_scores[rows] = np.take_along_axis(
        ids, order, 1
    ), np.take_along_axis(scores, order, 1)


def _search_shard(
    k: int,
    metric: Metric,
    exclude_self: bool,
    whole_numbers: bool,
    dimensions: int,
    shard: pa.Table,
    block: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points, queries = to_padded_matrix(
        shard["embedding"], dimensions
    ), to_padded_matrix(block["embedding"], dimensions)
    if (
        whole_numbers
        and dimensions * (np.abs(points).max() + np.abs(queries).max()) ** 2 > 2**53
    ):
        points, queries = points.astype(np.longdouble), queries.astype(np.longdouble)
    thresholds = np.full(len(queries), -np.inf, queries.dtype)
    thresholds[block["floor"].is_valid().to_numpy()] = (
        block["floor"].drop_null().to_numpy()
    )

    tree = KdTree(shard["vec_id"].to_numpy(), points, metric)
    query_ids = block["vec_id"].to_numpy()
    batch_size = max(16, MAX_TRAVERSAL_CELLS // (LEAF_SIZE * dimensions))
    results = [
        tree.search(
            queries[start:end],
            k,
            thresholds[start:end],
            query_ids[start:end] if exclude_self else None,
        )
        for start, end in pairwise(range(0, len(queries) + batch_size, batch_size))
    ]
    ids, scores = map(np.concatenate, zip(*results))
    rows, cols = np.nonzero(scores > -np.inf)
    scores = scores[rows, cols]
    return (
        query_ids[rows],
        ids[rows, cols],
        np.clip(scores, -(2**62), 2**62).astype(int) if whole_numbers else scores,
    )
