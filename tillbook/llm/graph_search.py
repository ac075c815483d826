"""Approximate maximum inner product search using a robust-pruned graph per shard (Subramanya et al., 2019).

A greedy search finds candidate neighbours for each point. Candidates are considered nearest first and pruned if an
already selected neighbour is closer to them by a factor of ``alpha``, which gives diverse edges, including long-range
ones. Queries run a beam search on every shard's graph, and the results are rescored exactly and merged.

An extra coordinate projects each shard's points onto a sphere, where the nearest point has the largest inner product.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tillbook.llm.arrays import ranges, run_offsets
from tillbook.llm.batches import as_matrix, matrix_to_list_array, prepare_session
from tillbook.llm.vectors import (
    QUERIES_PER_BLOCK,
    Vectors,
    top_k_per_query,
    to_padded_matrix,
    shard_id,
    search_shards,
)
from tillbook.sources.workspace import materialize

INDEX_SCHEMA = (
    "shard int, node int, vec_id long, embedding array<double>, neighbours array<int>"
)
# Number of searches per vectorized batch.
SEARCH_BATCH_SIZE = 256

# A beam entry packs the distance bits, node id and expanded flag into one integer that sorts by distance.
_EXPANDED, _VACANT = 1, np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphIndex:
    """Sharded graph index. ``rows`` holds each vector's shard, node and neighbours, and can be saved as a table."""

    rows: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        degree: int = 32,
        beam: int = 48,
        alpha: float = 1.2,
        shard_rows: int = 8192,
    ) -> "GraphIndex":
        """Build an index over ``vectors`` (``vec_id``, ``embedding``). Identical vectors in a shard share a node.

        Rows with a null id, a null or zero vector, or a null or non-finite component are dropped. Duplicate ids
        keep the greatest vector. Shorter vectors are zero-padded and other columns are ignored. Empty input
        produces an index that returns no results.
        """
        prepare_session(vectors.sparkSession)
        points = Vectors.usable(vectors, allow_zero=False)
        num_shards = points.parts(shard_rows)
        dimensions = points.dimensions

        def index_shard(shard: pa.Table) -> pa.Table:
            distinct, nodes = np.unique(
                to_padded_matrix(shard["embedding"], dimensions),
                axis=0,
                return_inverse=True,
            )
            order = np.random.default_rng(0).permutation(len(distinct))
            nodes = np.argsort(order).astype(np.int32)[nodes]
            graph = build_graph(
                _project_vectors_to_sphere(distinct[order]), degree, beam, alpha
            )
            return shard.append_column("node", [nodes]).append_column(
                "neighbours", matrix_to_list_array(graph[nodes])
            )

        sharded = points.rows.withColumn("shard", shard_id(num_shards)).repartitionById(
            num_shards, "shard"
        )
        return cls(
            materialize(
                sharded.groupBy("shard").applyInArrow(index_shard, INDEX_SCHEMA)
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int = 96,
        exclude_self: bool = True,
        block_rows: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return up to ``k`` approximate best matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the double-precision inner product of the original vectors, with ties broken by the smaller id.
        A wider ``beam`` improves recall. Queries are cleaned like the vectors in ``build``, and ``exclude_self``
        skips the vector with the query's own id.
        """
        if k < 1:
            raise ValueError("k must be positive")
        valid_queries = Vectors.usable(queries, allow_zero=False)
        last_shard, dimensions = self.rows.agg(
            F.max("shard"), F.max(size("embedding"))
        ).first()
        search = partial(
            _search_shard,
            k,
            max(beam, k + 1),
            exclude_self,
            max(dimensions or 0, valid_queries.dimensions),
        )
        shards = range(1 + (last_shard or 0))
        return top_k_per_query(
            search_shards(
                self.rows,
                shards,
                valid_queries.rows,
                valid_queries.parts(block_rows),
                search,
            ),
            k,
        )


def build_graph(points: np.ndarray, degree: int, beam: int, alpha: float) -> np.ndarray:
    """Build each point's adjacency list, padded with self-loops. ``points`` must be in random order.

    A random graph is refined in two passes, first with strict pruning and then with relaxed pruning. An extra edge
    from each point to the next keeps the graph strongly connected.
    """
    nodes = np.arange(len(points))
    graph = np.random.default_rng(0).integers(0, len(points), (len(points), degree))
    for pass_alpha in (1.0, alpha):
        for batch in _split_into_batches(nodes):
            nearest = beam_search(points, graph, points[batch], beam)
            graph[batch] = robust_prune(
                points, batch, np.hstack([nearest, graph[batch]]), degree, pass_alpha
            )
        candidates = np.hstack([graph, _incoming(graph)])
        for batch in _split_into_batches(nodes):
            graph[batch] = robust_prune(
                points, batch, candidates[batch], degree, pass_alpha
            )
    return np.column_stack([graph, np.roll(nodes, -1)]).astype(np.int32)


def beam_search(
    points: np.ndarray, graph: np.ndarray, targets: np.ndarray, width: int
) -> np.ndarray:
    """Return the ``width`` nearest nodes found for each target by repeatedly expanding the nearest unexpanded node.

    The beam is seeded with the first nodes, which form a random sample, to avoid getting stuck in a dense cluster.
    """
    width = min(width, len(points))
    active = np.arange(len(targets))
    beam = np.full((len(targets), width), _VACANT)
    visited = np.zeros(len(targets) * len(points), bool)
    frontier = np.tile(np.arange(width), (len(targets), 1))
    while len(active):
        flat_indices = active[:, None] * len(points) + frontier
        is_new = ~visited[flat_indices]
        is_new[:, 1:] &= frontier[:, 1:] != frontier[:, :-1]
        visited[flat_indices] = True
        distances = _squared_distances(points.take(frontier, axis=0), targets[active])
        entries = np.where(
            is_new,
            distances.view(np.int32).astype(np.int64) << 32 | frontier << 1,
            _VACANT,
        )
        beam[active] = top_entries = np.sort(np.hstack([beam[active], entries]))[
            :, :width
        ]

        nearest = (top_entries & _EXPANDED).argmin(axis=1)
        has_unexpanded = beam[active, nearest] & _EXPANDED == 0
        active = active[has_unexpanded]
        nearest = nearest[has_unexpanded]
        beam[active, nearest] |= _EXPANDED
        frontier = np.sort(graph[_decode_node_ids(beam[active, nearest])])
    return _decode_node_ids(beam)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` candidates per node, nearest first, pruning those much closer to a selected neighbour.

    The last quarter of the slots, and any left empty by pruning, are filled with the nearest remaining candidates.
    Otherwise, near-duplicate vectors would all link to the most central one and not to each other.
    """
    rows = np.arange(len(nodes))
    candidates = np.sort(candidates)
    # Use coordinates relative to the node to avoid losing precision in tight clusters.
    deltas = points.take(candidates, axis=0) - points[nodes, None]
    gram = deltas @ deltas.transpose(0, 2, 1)
    sq_dists = np.einsum("ncc->nc", gram).copy()
    remaining_dists = np.where(candidates == nodes[:, None], np.inf, sq_dists)
    unpruned_dists = remaining_dists.copy()
    neighbours = np.repeat(nodes[:, None], degree, axis=1)
    for slot in range(degree):
        nearest = unpruned_dists.argmin(axis=1)
        is_diverse = (unpruned_dists[rows, nearest] < np.inf) & (4 * slot < 3 * degree)
        nearest = np.where(is_diverse, nearest, remaining_dists.argmin(axis=1))
        has_candidate = remaining_dists[rows, nearest] < np.inf
        selected = candidates[rows, nearest]
        neighbours[has_candidate, slot] = selected[has_candidate]
        sq_dists_to_selected = (
            sq_dists + sq_dists[rows, nearest, None] - 2 * gram[rows, nearest]
        )
        is_selected = candidates == selected[:, None]
        remaining_dists[is_selected] = unpruned_dists[
            is_selected | (alpha**2 * sq_dists_to_selected <= sq_dists)
        ] = np.inf
    return neighbours


def _incoming(graph: np.ndarray) -> np.ndarray:
    """Return each node's in-neighbours, capped at the out-degree and preferring those that rank the node highest."""
    num_nodes, degree = graph.shape
    targets = graph.T.ravel()
    order = np.argsort(targets, kind="stable")
    slots = ranges(0, np.diff(run_offsets(targets[order])))
    incoming = np.repeat(np.arange(num_nodes)[:, None], degree, axis=1)
    incoming[targets[order[slots < degree]], slots[slots < degree]] = (
        order[slots < degree] % num_nodes
    )
    return incoming


def _search_shard(
    k: int,
    beam: int,
    exclude_self: bool,
    dimensions: int,
    shard: pa.Table,
    block: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
    ids = shard["vec_id"].to_numpy()
    node_offsets = run_offsets(shard["node"].to_numpy())
    nodes = shard.take(node_offsets[:-1])
    vectors = to_padded_matrix(nodes["embedding"], dimensions)
    graph = as_matrix(nodes["neighbours"].combine_chunks())
    query_ids = block["vec_id"].to_numpy()
    queries = to_padded_matrix(block["embedding"], dimensions)
    points = _project_vectors_to_sphere(vectors)
    targets = _project_queries_to_sphere(queries)

    results = []
    for batch in _split_into_batches(np.arange(len(queries))):
        candidates = beam_search(points, graph, targets[batch], beam)
        node_scores = np.einsum("qnd,qd->qn", vectors[candidates], queries[batch])
        # Only the k lowest ids among a node's duplicates can rank; take one extra in case it is the query's own id.
        counts = np.minimum(np.diff(node_offsets), k + 1)[candidates]
        hit_query_ids = np.repeat(query_ids[batch], counts.sum(axis=1))
        scores = np.repeat(node_scores.ravel(), counts.ravel())
        hit_ids = ids[ranges(node_offsets[candidates].ravel(), counts.ravel())]
        order = np.lexsort((hit_ids, -scores, hit_query_ids))
        if exclude_self:
            order = order[hit_ids[order] != hit_query_ids[order]]
        order = order[ranges(0, np.diff(run_offsets(hit_query_ids[order]))) < k]
        results.append((hit_query_ids[order], hit_ids[order], scores[order]))
    return tuple(map(np.concatenate, zip(*results)))


def _project_vectors_to_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    sq_norms = np.einsum("nd,nd->n", scaled, scaled)
    return (
        np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)])
        / np.sqrt(sq_norms.max())
    ).astype(np.float32)


def _project_queries_to_sphere(queries: np.ndarray) -> np.ndarray:
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    return np.pad(
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
    ).astype(np.float32)


def _squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    points -= targets[:, None]
    return np.einsum("tnd,tnd->tn", points, points)


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(SEARCH_BATCH_SIZE, len(rows), SEARCH_BATCH_SIZE))
