"""Near-duplicate detection using the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Shingle sets are deduplicated, and each gets a signature of 128 MinHash tokens. Each run partitions the sets on a few
sampled tokens and recursively splits oversized buckets. Small buckets, and dense buckets that no longer shrink when
split, are compared by brute force on compact sketches. Enough runs are executed in parallel to reach the target
recall. Candidate groups are then verified exactly with a blocked matrix product, so links are counted and classes
assigned without materializing a row per pair.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    row_sums,
    run_offsets,
)
from tillbook.llm.batches import (
    Columns,
    to_binary_array,
    flatten_bytes,
    map_each_group,
    map_groups,
    map_slices,
    matrix_to_list_array,
)
from tillbook.llm.buckets import find_spanning_pairs, assign_tiles
from tillbook.llm.components import connected_components, find_component_roots
from tillbook.llm.corpus import deduplicate_by_id, prepare_texts
from tillbook.llm.words import split_on_whitespace
from tillbook.operators.joins import lookup, prefilter_by_keys
from tillbook.sources.workspace import materialize

NUM_MINHASHES = 128
# A shingle hash and its row index within a slice are packed into 64 bits.
ROW_BITS = np.uint64(18)
SHINGLE_BITS = np.uint64(46)
# A pair at the threshold fails the sketch filter only if it is this many standard deviations from the mean.
SKETCH_TOLERANCE = 4.0
# Stop splitting a bucket once it retains this fraction of the size expected for pairs at the threshold.
DENSE_FRACTION = 0.9
# Target slice size for exact verification. Each set counts as its number of shingles plus a fixed overhead.
VERIFIED_SHINGLES, SET_OVERHEAD = 1 << 19, 1 << 10
MAX_MATRIX_CELLS = 1 << 22

_MULTIPLIERS = (
    mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)) | np.uint64(1)
).astype(np.uint32)


@dataclass(frozen=True)
class ChosenPathJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    There are no false positives. ``recall`` is the worst-case probability of finding a pair: one exactly at the
    threshold that stays in oversized buckets (more than ``bucket_limit`` sets) down to ``max_depth``.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.999
    bucket_limit: int = 1024
    max_depth: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")

    @property
    def runs(self) -> int:
        """The number of independent runs needed to reach ``recall``.

        A bucket is split on ``1 / threshold`` tokens on average, so a pair at the threshold is expected to collide
        in one child bucket. Its probability of surviving to the deepest level follows from that branching process.
        """
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        survival_prob = 1.0
        for _ in range(self.max_depth):
            miss_prob = 1 - self.threshold * survival_prob
            survival_prob = 1 - miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        return (
            1
            if survival_prob == 1
            else math.ceil(math.log(1 - self.recall) / math.log(1 - survival_prob))
        )

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``class_id`` and ``n_links`` (the number of other documents it links to).

        A class is a connected component, identified by its lowest ``doc_id``. Text is lowercased and split on
        whitespace. A text with fewer than ``width`` words is a single shingle, and long texts are never truncated.

        Null, empty or blank texts have no links and form singleton classes. The threshold is inclusive.
        Rows with a null id are dropped, and duplicate ids keep the greatest text. Other columns are
        ignored, and empty input produces empty output.
        """
        texts = prepare_texts(
            deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
        )
        schema = "doc_id long, digest long, size long, tokens array<int>, sketch binary"
        signatures = materialize(
            map_slices(texts, "text", partial(_compute_signatures, self.width), schema)
        )
        sets = materialize(
            signatures.filter("size > 0")
            .groupBy("digest", "size")
            .agg(
                F.min("doc_id").alias("set_id"),
                count("*").alias("copies"),
                *(any_value(name).alias(name) for name in ("tokens", "sketch")),
            )
        )
        candidate_pairs = map_groups(
            self._leaves(sets),
            "tile",
            partial(_link_sketches, self.threshold),
            "a long, b long",
        )
        verified = materialize(
            self._compare(connected_components(candidate_pairs), sets, texts)
        )

        classes = connected_components(
            verified.selectExpr("set_id AS a", "root AS b")
        ).toDF("set_id", "class_id")
        link_counts = verified.groupBy("set_id").agg(F.sum("links").alias("links"))
        set_results = (
            sets.join(classes, "set_id", "left")
            .join(link_counts, "set_id", "left")
            .selectExpr(
                "digest",
                "size",
                "nvl(class_id, set_id) AS class_id",
                "nvl(links, 0) + copies - 1 AS links",
            )
        )
        doc_results = lookup(
            signatures.select("doc_id", "digest", "size"),
            set_results,
            ["digest", "size"],
            "left",
        )
        return doc_results.selectExpr(
            "doc_id", "nvl(class_id, doc_id) AS class_id", "nvl(links, 0) AS n_links"
        )

    def _leaves(self, sets: DataFrame) -> DataFrame:
        """Split buckets level by level across all runs and return the members of the leaf buckets."""
        roots = [
            xxhash64(lit(self.seed), lit(run)).alias("path") for run in range(self.runs)
        ]
        buckets = array(*(struct(root, lit(math.inf).alias("n")) for root in roots))
        frontier = sets.select("set_id", "tokens", "sketch", buckets.alias("buckets"))
        leaves = []
        for depth in range(1, self.max_depth + 1):
            members = self._split(frontier)
            sizes = members.groupBy("path").agg(
                count("*").alias("n"), F.max("parent_n").alias("parent_n")
            )
            has_shrunk = col("n") < DENSE_FRACTION * self.threshold * col("parent_n")
            should_split = (has_shrunk & lit(depth < self.max_depth)).alias("splits")
            oversized = materialize(
                sizes.filter(col("n") > self.bucket_limit).select(
                    "path", "n", should_split
                )
            )

            flagged_members = lookup(
                members.drop("parent_n"), oversized, ["path"], "left"
            )
            leaf_members = flagged_members.filter("splits IS NOT TRUE")
            leaves.append(
                assign_tiles(
                    leaf_members, "path", ["set_id"], ceil(col("n") / self.bucket_limit)
                )
            )
            if not oversized.filter("splits").count():
                break
            pending_buckets = (
                flagged_members.filter("splits")
                .groupBy("set_id")
                .agg(expr("collect_list(struct(path, n)) AS buckets"))
            )
            pending_sets = prefilter_by_keys(
                frontier.drop("buckets"), pending_buckets, ["set_id"]
            )
            frontier = materialize(pending_sets.join(pending_buckets, "set_id"))
        return reduce(
            DataFrame.union,
            (level.select("tile", "set_id", "sketch") for level in leaves),
        )

    def _split(self, frontier: DataFrame) -> DataFrame:
        """Sample token positions per bucket and assign each set to a child bucket by its token at each position."""
        jitter = pmod(xxhash64("parent"), lit(1 << 20)) / (1 << 20)
        branches = sequence(lit(1), floor(1 / self.threshold + jitter).cast("int"))
        token = get(
            "tokens", pmod(xxhash64("parent", "branch"), lit(NUM_MINHASHES)).cast("int")
        )
        return (
            frontier.select(
                "set_id",
                "tokens",
                "sketch",
                inline("buckets").alias("parent", "parent_n"),
            )
            .withColumn("branch", explode(branches))
            .select(
                "set_id",
                "sketch",
                "parent_n",
                xxhash64("parent", "branch", token).alias("path"),
            )
        )

    def _compare(
        self, candidates: DataFrame, sets: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Verify all pairs in each candidate group exactly. Return a link count and component root per set and tile."""
        members = candidates.toDF("doc_id", "group").join(
            sets.selectExpr("set_id doc_id", "size", "copies"), "doc_id"
        )
        members = materialize(members)
        num_slices = ceil(F.sum(col("size") + SET_OVERHEAD) / VERIFIED_SHINGLES)
        sizes = members.groupBy("group").agg(
            least(num_slices, count("*")).alias("parts")
        )
        with_text = prefilter_by_keys(texts, members, ["doc_id"]).join(
            lookup(members, sizes, ["group"]), "doc_id"
        )
        tiled = assign_tiles(with_text, "group", ["doc_id"], col("parts")).select(
            "tile", "side", "doc_id", "copies", "text"
        )
        compare = partial(_find_exact_links, self.threshold, self.width)
        return map_each_group(
            tiled, "tile", compare, "set_id long, root long, links long"
        )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array, along with per-text offsets."""
    words = split_on_whitespace(pc.utf8_lower(texts))
    counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(counts, width))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[ranges(padded_offsets[:-1], counts)] = words.hashes()
    rolling_hashes = padded[:-width]
    for step in range(1, width):
        rolling_hashes = rolling_hashes * GOLDEN_GAMMA + padded[step : step - width]

    num_windows = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    row_prefixes = np.arange(len(counts), dtype=np.uint64) << SHINGLE_BITS
    keys = distinct(
        mix64(rolling_hashes[ranges(padded_offsets[:-1], num_windows)]) >> ROW_BITS
        | np.repeat(row_prefixes, num_windows)
    )
    return keys << ROW_BITS >> ROW_BITS, np.append(
        np.searchsorted(keys, row_prefixes), len(keys)
    )


def _compute_signatures(width: int, batch: pa.RecordBatch) -> Columns:
    """Compute each shingle set's digest, size, MinHash tokens and 2-bit MinHash sketch."""
    shingles, offsets = build_shingle_sets(batch["text"], width)
    sizes = np.diff(offsets)
    hashes32 = shingles.astype(np.uint32)
    starts = offsets[:-1][sizes > 0]
    tokens = np.zeros((len(sizes), NUM_MINHASHES), np.uint32)
    tokens[sizes > 0] = np.transpose(
        [np.minimum.reduceat(hashes32 * factor, starts) for factor in _MULTIPLIERS]
    )
    token_hashes = mix64(tokens.astype(np.uint64))
    sketches = np.hstack(
        [np.packbits(token_hashes & np.uint64(bit) != 0, axis=1) for bit in (1, 2)]
    )
    return {
        "doc_id": batch["doc_id"],
        "digest": row_sums(mix64(shingles), offsets).view(np.int64),
        "size": sizes,
        "tokens": matrix_to_list_array(tokens.view(np.int32)),
        "sketch": to_binary_array(
            sketches.ravel(), np.arange(len(sizes) + 1) * sketches.shape[1]
        ),
    }


def _link_sketches(threshold: float, batch: pa.RecordBatch) -> Columns:
    """Compare sketches by brute force within each bucket and return a spanning forest of the matching sets."""
    # Different tokens still collide in their two bits with probability 1/4.
    mismatch_prob = 0.75 * (1 - threshold)
    max_mismatches = int(
        NUM_MINHASHES * mismatch_prob
        + SKETCH_TOLERANCE
        * math.sqrt(NUM_MINHASHES * mismatch_prob * (1 - mismatch_prob))
    )

    def are_close(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        low_bits, high_bits = np.split(left ^ right, 2)
        return (
            np.bitwise_count(low_bits | high_bits).sum(axis=0, dtype=np.uint8)
            <= max_mismatches
        )

    ids = batch["set_id"].to_numpy()
    sketches = flatten_bytes(batch["sketch"])[0].view(np.uint64).reshape(len(ids), -1).T
    roots = ids[
        find_component_roots(
            len(ids), find_spanning_pairs(batch["tile"].to_numpy(), sketches, are_close)
        )
    ]
    return {"a": ids[ids != roots], "b": roots[ids != roots]}


def _find_exact_links(threshold: float, width: int, tile: pa.RecordBatch) -> Columns:
    ids, copies, side = (tile[name].to_numpy() for name in ("doc_id", "copies", "side"))
    shingles, offsets = build_shingle_sets(tile["text"], width)
    sizes = np.diff(offsets)
    overlap = _count_shared_shingles(shingles, offsets)
    adjacency = (overlap / (sizes[:, None] + sizes - overlap) >= threshold) & (
        side[:, None] + side == 0
    )
    np.fill_diagonal(adjacency, False)
    return {
        "set_id": ids,
        "root": ids[find_component_roots(len(ids), [np.nonzero(adjacency)])],
        "links": adjacency @ copies,
    }


def _count_shared_shingles(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose in column chunks."""
    num_sets = len(offsets) - 1
    entries = np.sort(
        shingles << ROW_BITS | lengths_to_row_indices(np.diff(offsets)).view(np.uint64)
    )
    doc_freqs = np.diff(run_offsets(entries >> ROW_BITS))
    rows = (
        entries[np.repeat(doc_freqs > 1, doc_freqs)] << SHINGLE_BITS >> SHINGLE_BITS
    ).view(np.int64)
    doc_freqs = doc_freqs[doc_freqs > 1]

    overlap = np.zeros((num_sets, num_sets))
    chunk_size = MAX_MATRIX_CELLS // num_sets
    entry_offsets = lengths_to_offsets(doc_freqs)
    for start in range(0, len(doc_freqs), chunk_size):
        columns = lengths_to_row_indices(doc_freqs[start : start + chunk_size])
        incidence = np.zeros((num_sets, columns[-1] + 1), np.float32)
        incidence[
            rows[entry_offsets[start] : entry_offsets[start] + len(columns)], columns
        ] = 1
        overlap += incidence @ incidence.T
    return overlap
