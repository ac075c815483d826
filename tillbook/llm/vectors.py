"""Shared helpers for exact and approximate vector search: validation, sharding, query blocks and result merging."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.arrays import ranges
from tillbook.llm.batches import prepare_session
from tillbook.llm.corpus import deduplicate_by_id

QUERIES_PER_BLOCK = 4096

# Takes one shard and one query block, and returns query ids, matching vector ids and scores.
ShardSearch = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Vectors:
    """Embedding ``rows`` (``vec_id``, ``embedding``), with their count and maximum vector dimension."""

    rows: DataFrame
    count: int
    dimensions: int

    @classmethod
    def usable(cls, df: DataFrame, allow_zero: bool) -> "Vectors":
        """Filter to rows with an id and a finite vector, then deduplicate by id, keeping the maximum embedding."""
        typed_df = df.select(
            col("vec_id").cast("long"), col("embedding").cast("array<double>")
        )
        finite_df = typed_df.where(forall("embedding", lambda x: F.abs(x) < math.inf))
        valid_df = (
            finite_df
            if allow_zero
            else finite_df.where(exists("embedding", lambda x: x != 0))
        )
        deduped_df = deduplicate_by_id(valid_df, "vec_id", "embedding")
        count, dimensions = deduped_df.agg(
            F.count("*"), F.max(size("embedding"))
        ).first()
        return cls(deduped_df, count, dimensions or 1)

    def parts(self, rows_per_partition: int) -> int:
        return max(1, math.ceil(self.count / rows_per_partition))


def shard_id(n_shards: int) -> Column:
    """Assign shards by hashing ``vec_id``, so that duplicate embeddings do not cause skew."""
    return pmod(xxhash64("vec_id"), lit(n_shards)).cast("int")


def to_padded_matrix(embeddings: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding shorter ones."""
    lists = embeddings.combine_chunks()
    matrix = np.zeros((len(lists), dimensions))
    matrix.put(
        ranges(np.arange(len(lists)) * dimensions, lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )
    return matrix


def search_shards(
    sharded: DataFrame,
    shards: range,
    queries: DataFrame,
    blocks: int,
    search: ShardSearch,
    score_type: str = "double",
) -> DataFrame:
    """Search each shard in ``shards`` with every query block. Each ``search`` call holds one shard and one block."""
    prepare_session(sharded.sparkSession)
    schema = StructType.fromDDL(f"query_id long, vec_id long, score {score_type}")

    def search_group(group: pa.Table) -> pa.Table:
        vectors = group.filter(pc.invert(group["is_query"]))
        query_block = group.filter(group["is_query"])
        results = (
            search(vectors, query_block)
            if vectors.num_rows and query_block.num_rows
            else ([], [], [])
        )
        return pa.table(list(results), schema=to_arrow_schema(schema))

    vectors_df = sharded.where(col("shard").between(shards[0], shards[-1]))
    vectors_df = vectors_df.select(
        "*", _explode_range(0, blocks - 1).alias("block"), lit(False).alias("is_query")
    )
    query_blocks_df = queries.withColumns(
        {"block": shard_id(blocks), "is_query": lit(True)}
    )
    combined_df = vectors_df.unionByName(
        query_blocks_df.withColumn("shard", _explode_range(shards[0], shards[-1])),
        allowMissingColumns=True,
    )
    # Each (shard, block) group is small but compute-heavy, so assign them round-robin rather than by hash and size.
    n_tasks = min(
        len(shards) * blocks,
        int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    assigned_df = combined_df.withColumn(
        "task", expr(f"int((bigint(shard) * {blocks} + block) % {n_tasks})")
    )
    return (
        assigned_df.repartitionById(n_tasks, "task")
        .groupBy("task", "shard", "block")
        .applyInArrow(search_group, schema)
    )


def top_k_per_query(results_df: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` results by score, breaking ties by the lowest id.

    Spark applies the limit within each task before the shuffle.
    """
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        results_df.withColumn("rank", rank)
        .where(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def recall(results_df: DataFrame, exact_df: DataFrame) -> DataFrame:
    """Return one row with ``recall``: the fraction of exact neighbours retrieved, or 1 if ``exact_df`` is empty."""
    hits_df = exact_df.join(
        results_df.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits_df.agg(expr("nvl(try_divide(count(hit), count(*)), 1.0D) AS recall"))


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))
