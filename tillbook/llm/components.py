"""Connected components, computed either distributed in Spark or locally within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, min_by, xxhash64

from tillbook.llm.batches import Batches, Columns, map_batches
from tillbook.operators.joins import sample_join_keys, lookup
from tillbook.sources.workspace import materialize

EDGES_PER_TASK = 1 << 20


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Label each ``node`` linked to another by an edge (``a``, ``b``) with the minimum node ID in its ``component``.

    The graph is contracted until at most ``edges_per_task`` edges remain, then resolved in a single task. Each round
    assigns every node to the node with the lowest hash among itself and its neighbors. This shrinks both long chains
    and large stars by a constant factor. Every step is materialized to truncate the lineage.
    """
    normalized_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    edges_df = materialize(normalized_df.filter("a != b").distinct())
    if edges_df.count() <= edges_per_task:
        return materialize(
            map_batches(
                edges_df.coalesce(1),
                _resolve_local_components,
                "node long, component long",
            )
        )

    neighbors_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node", "a", "b"
    ).selectExpr("node", "explode(array(a, b)) AS to")
    leaders_df = materialize(
        neighbors_df.groupBy("node").agg(
            min_by("to", xxhash64("to", lit(seed))).alias("leader")
        )
    )
    src_relabeled_df = lookup(edges_df, leaders_df.toDF("a", "from"), ["a"])
    relabeled_df = lookup(
        src_relabeled_df,
        leaders_df.toDF("b", "to"),
        ["b"],
        sample=sample_join_keys(edges_df),
    ).select("from", "to")
    contracted_df = connected_components(
        relabeled_df.toDF("a", "b"), edges_per_task, seed + 1
    ).toDF("leader", "group")

    node_groups_df = lookup(leaders_df, contracted_df, ["leader"], "left").selectExpr(
        "node", "coalesce(group, leader) AS group"
    )
    node_groups_df = materialize(node_groups_df)
    min_nodes_df = node_groups_df.groupBy("group").agg(F.min("node").alias("component"))
    return materialize(
        lookup(node_groups_df, min_nodes_df, ["group"]).select("node", "component")
    )


def find_component_roots(
    num_rows: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the minimum row index in each row's connected component. Pairs are merged incrementally."""
    labels = np.arange(num_rows)
    buffered = []
    num_buffered_pairs = 0
    for left, right in pairs:
        buffered.append(np.stack([left, right]))
        num_buffered_pairs += len(left)
        if num_buffered_pairs > EDGES_PER_TASK:
            labels = _merge_components(labels, np.hstack(buffered))
            buffered = []
            num_buffered_pairs = 0
    return _merge_components(labels, np.hstack(buffered)) if buffered else labels


def _merge_components(labels: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    while True:
        pairs = labels[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
        if not pairs.size:
            return labels
        np.minimum.at(labels, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels


def _resolve_local_components(batches: Batches) -> Iterator[Columns]:
    if all_batches := list(batches):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.concat_batches(all_batches).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        yield {
            "node": nodes,
            "component": nodes[
                find_component_roots(len(nodes), [tuple(node_indices.reshape(2, -1))])
            ],
        }
