"""Remove exact and near-duplicate lines across a corpus.

Lines are normalised and exact duplicates collapsed first, so a line in a third of all documents costs no more than any
other. Each distinct line gets a 64-bit SimHash. By the pigeonhole principle, fingerprints within a small Hamming
distance match on some block of bits, so a join on the blocks finds all such pairs. That only catches small edits, so
lines of every length are also bucketed by the independent keys of ``line_keys``. Text is fetched only for candidate
lines, to verify their edit similarity. The first occurrence in each connected component is kept.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    distinct,
    sliding_uint64,
    hash_spans,
    mix64,
    lengths_to_row_indices,
    ranges,
    run_offsets,
    find_duplicate_key_rows,
    deduplicate_keys,
)
from tillbook.llm.banded_distance import BandedDistances
from tillbook.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    to_binary_array,
    flatten_bytes,
    rebatch,
    to_list_array,
    map_batches,
    map_groups,
    map_slices,
    slice_batches,
)
from tillbook.llm.buckets import (
    Pairs,
    find_spanning_pairs,
    sort_by_key_hash,
    assign_tiles,
)
from tillbook.llm.components import connected_components, find_component_roots
from tillbook.llm.corpus import deduplicate_by_id, prepare_texts
from tillbook.llm.edit_distance import DistanceBounds, are_plainly_similar, are_similar
from tillbook.llm.line_keys import (
    DELETION_CHARACTERS,
    KEYS_PER_BATCH,
    SKETCH_RADIUS,
    SKETCH_WORDS,
    allowed_edits,
    generate_deletion_keys,
    compute_signatures,
    sketch_distance,
)
from tillbook.llm.line_packs import (
    LINE_DTYPE,
    MEMBER_DTYPE,
    MINHASH_COLUMNS,
    MINHASHES_PER_PASS,
    PACK_LINES,
    PACKS_SCHEMA,
    BUCKET_PACKS_SCHEMA,
    DistinctLines,
    assign_buckets,
    find_distinct_lines,
    shuffle_bucket_count,
    compute_pack_offsets,
    pack_lines,
    pack_by_bucket,
    unpack_distinct_lines,
)
from tillbook.llm.words import normalize_texts
from tillbook.operators.joins import lookup, prefilter_by_keys
from tillbook.sources.workspace import materialize, short_lived_shuffles

# A line's features are its distinct byte n-grams of this length.
NGRAM_BYTES = 5
# Hash lines in chunks of about this many bytes, since each input byte takes eight bytes of CPU cache.
HASH_CHUNK_BYTES = 3 << 14
# Maximum expected lines per bucket, used to choose the blocks: in the shuffle and within a task, respectively.
SHUFFLED_BUCKET, COMPARED_BUCKET = 1 << 18, 128
MAX_MATCHING_BLOCKS = 5
# Minimum bucket count and approximate maximum lines per bucket when shuffling keys.
KEY_BUCKETS, KEY_BUCKET_LINES = 512, 1 << 13
# Clusters are split into slices of this size for verification. Each line counts as its bytes plus a fixed overhead.
VERIFIED_BYTES, LINE_OVERHEAD = 1 << 22, 1 << 10
# Overlapping clusters are merged if the result fits in this many slices, and verified separately otherwise.
MERGED_SLICES = 4
# Each line is first checked with a cheap upper bound against this many following lines in its cluster.
NEIGHBOURS = 8
# Buffer this many line pairs so that their distance bounds are computed in one batch.
PAIRS_PER_BATCH = 1 << 12
# Each task emits a packed row per bucket, so small files are coalesced to about this many lines per task.
LINES_PER_TASK = 1 << 17

PLACE = ["doc_id", "line_no"]
BUCKET = ["block", "bits"]
KEYED_MEMBER_DTYPE = np.dtype(
    [("sketch", "<u8", SKETCH_WORDS), *MEMBER_DTYPE.descr[1:], ("key", "<u4")]
)
CLUSTER_MEMBER_DTYPE = np.dtype(
    [("cluster", "<i8"), ("parts", "<i8"), *KEYED_MEMBER_DTYPE.descr[:-1]]
)
OCCURRENCES_SCHEMA = (
    f"{PACKS_SCHEMA}, places array<struct<doc_id long, line_no int, doc_lines int, digest long>>, "
    "short array<struct<doc_id long, line_no int, letters string>>"
)
# Two lines of a cluster are verified if their sketches are within the cluster's radius.
CANDIDATES_SCHEMA = "cluster long, parts long, radius int, sketch binary, doc_id long, line_no int, length int"

# Batches of uniformly hashed keys, each key's row index, and all rows as ``KEYED_MEMBER_DTYPE``.
KeyBatches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
KeyExtractor = Callable[[pa.RecordBatch], KeyBatches]


def dedup_lines(
    documents: DataFrame, similarity: float = 0.8, radius: int = 6
) -> DataFrame:
    """Remove duplicate lines from ``text``, adding a ``lines_removed`` count and an ``emptied`` flag per document.

    Lines are split on line feeds and compared lowercased, with punctuation removed and whitespace collapsed. Two lines
    are linked if they form a candidate pair and their edit similarity is at least ``similarity``. A pair is always
    found if its SimHashes differ in at most ``radius`` bits or, at a similarity of 0.8 or more, if both lines have
    under 20 characters. Other pairs rely on MinHash: recall is near-complete for changed, inserted or deleted words,
    but lower when scattered single-character edits affect over a tenth of the line. Each connected component keeps the
    occurrence with the lowest ``doc_id``, then line number. A smaller radius leaves more pairs to MinHash, but needs
    far fewer blocks for billions of lines.

    Lines without a letter or digit are always kept and not counted. Null or empty texts are unchanged, and lines and
    texts are never truncated for comparison. Rows with a null id are dropped, and duplicate ids keep the greatest
    text. Other columns pass through, unless the two new ones overwrite them. Empty input gives empty output.
    """
    if not 0 <= radius < 16:
        raise ValueError("radius must be between 0 and 15 bits")
    documents = deduplicate_by_id(documents, "doc_id", "text")
    texts = prepare_texts(documents)
    packs = materialize(
        map_slices(texts, "text", _extract_occurrences, OCCURRENCES_SCHEMA)
    )
    occurrences = packs.select(inline("places"))

    with short_lived_shuffles(documents.sparkSession):
        lines = find_distinct_lines(
            packs, packs.select(explode("places.digest").alias("digest"))
        )
        by_simhash = materialize(_find_hamming_clusters(lines, radius))
        candidates = by_simhash.unionByName(
            _find_key_clusters(lines, packs.select(inline("short")), similarity)
        )
        edges = materialize(_verify_candidates(candidates, texts, similarity))
    components = connected_components(edges)
    return _remove_lines(
        documents, _find_duplicate_lines(occurrences, lines.repeated, components)
    )


def simhash(
    data: np.ndarray, offsets: np.ndarray, ngram_bytes: int = NGRAM_BYTES, seed: int = 0
) -> np.ndarray:
    """Compute each line's SimHash. Lines must be non-empty; a line shorter than an n-gram is a single feature."""
    fingerprints = np.empty(len(offsets) - 1, np.uint64)
    for start, end in pairwise(run_offsets(offsets[:-1] // HASH_CHUNK_BYTES)):
        bounds = offsets[start : end + 1]
        fingerprints[start:end] = _majority_bits(
            data[bounds[0] : bounds[-1]], bounds - bounds[0], ngram_bytes, seed
        )
    return fingerprints


def _majority_bits(
    data: np.ndarray, offsets: np.ndarray, ngram_bytes: int, seed: int
) -> np.ndarray:
    starts, lengths = offsets[:-1], np.diff(offsets)
    ngrams = sliding_uint64(data)[:-1] & LOW_BYTE_MASKS[ngram_bytes]
    ngrams[starts] &= LOW_BYTE_MASKS[np.minimum(lengths, ngram_bytes)]
    # Replace n-grams that overrun their line with the line's first n-gram, so deduplication drops them.
    for from_end in range(1, ngram_bytes):
        ngrams[np.maximum(offsets[1:] - from_end, starts)] = ngrams[starts]
    line_prefixes = np.arange(len(offsets), dtype=np.uint64) << np.uint64(
        8 * ngram_bytes
    )
    ngrams |= np.repeat(line_prefixes[:-1], lengths)
    features = deduplicate_keys(ngrams)
    bounds = np.searchsorted(features, line_prefixes)
    features &= LOW_BYTE_MASKS[ngram_bytes]
    features |= np.uint64(seed << 8 * ngram_bytes)
    return np.packbits(
        2 * _count_set_bits(mix64(features), bounds) > np.diff(bounds)[:, None]
    ).view("<u8")


def _count_set_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count set bits per row and bit position. A uint64 packs eight byte counters, summing 255 hashes at a time."""
    n_spans = -(-np.diff(bounds) // 255)
    span_starts = np.repeat(bounds[:-1], n_spans) + 255 * ranges(0, n_spans)
    counters = np.empty((8, len(span_starts)), np.uint64)
    bits = np.empty_like(hashes)
    for shift in range(8):
        np.bitwise_and(hashes, np.uint64(0x0101010101010101), out=bits)
        np.add.reduceat(bits, span_starts, out=counters[shift])
        hashes >>= np.uint64(1)
    totals = (
        np.ascontiguousarray(counters.T)
        .view(np.uint8)
        .cumsum(axis=0, dtype=np.int32)[np.cumsum(n_spans) - 1]
    )
    return np.diff(totals, axis=0, prepend=np.int32(0))


def build_block_masks(
    bits: Sequence[int], radius: int, rows: int, bucket_rows: int
) -> np.ndarray:
    """Build masks over ``bits`` so that any two values differing in at most ``radius`` of them match on some mask.

    With ``radius + k`` blocks, at least ``k`` blocks match exactly. More rows need a larger ``k``, which gives longer
    masks and smaller buckets at the cost of more masks. The choice does not affect which pairs are found.
    """
    n_matching = 1
    while (
        n_matching < MAX_MATCHING_BLOCKS
        and rows >> len(bits) * n_matching // (radius + n_matching) > bucket_rows
    ):
        n_matching += 1
    blocks = [
        sum(1 << int(bit) for bit in block)
        for block in np.array_split(bits, radius + n_matching)
    ]
    return np.array(
        [sum(subset) for subset in combinations(blocks, n_matching)], np.uint64
    )


def _extract_occurrences(batch: pa.RecordBatch) -> Columns:
    """Pack the lines that are non-empty after normalisation, with their positions and the text of short lines."""
    split = pc.split_pattern(batch["text"], "\n")
    counts = split.value_lengths().to_numpy()
    nonempty_masks, features, short_texts = [], [], []
    for part in slice_batches(
        [pa.record_batch({"line": split.flatten()})], "line", 2 * SLICE_BYTES
    ):
        data, offsets = normalize_texts(part["line"])
        nonempty_masks.append(np.diff(offsets) > 0)
        normalised = to_binary_array(data, distinct(offsets)).view(pa.large_string())
        features.append(_compute_line_features(normalised))
        short_texts.append(
            normalised.filter(features[-1]["characters"] <= DELETION_CHARACTERS)
        )
    nonempty = np.hstack(nonempty_masks)
    lines = np.hstack(features)
    doc_idx = lengths_to_row_indices(counts)[nonempty]
    positions = {
        "doc_id": batch["doc_id"].to_numpy()[doc_idx],
        "line_no": ranges(0, counts)[nonempty].astype(np.int32),
    }
    for name, values in positions.items():
        lines["member"][name] = values

    bounds = compute_pack_offsets(len(lines))
    short_idx = np.flatnonzero(lines["characters"] <= DELETION_CHARACTERS)
    metadata = {
        "doc_lines": np.bincount(doc_idx)[doc_idx].astype(np.int32),
        "digest": lines["digest"].view(np.int64),
    }
    short_cols = {name: values[short_idx] for name, values in positions.items()} | {
        "letters": pa.concat_arrays(short_texts)
    }
    return pack_lines(lines) | {
        "places": to_list_array(
            pa.record_batch(positions | metadata).to_struct_array(), bounds
        ),
        "short": to_list_array(
            pa.record_batch(short_cols).to_struct_array(),
            np.searchsorted(short_idx, bounds),
        ),
    }


def _compute_line_features(normalised: pa.Array) -> np.ndarray:
    """Compute each line's hashes, sketch and lengths for candidate search. The position fields are left unset."""
    data, offsets = flatten_bytes(normalised)
    lines = np.empty(len(normalised), LINE_DTYPE)
    signatures = compute_signatures(data, offsets)
    lines["digest"] = hash_spans(data, offsets[:-1], np.diff(offsets))
    lines["member"]["fingerprint"], lines["member"]["length"] = simhash(
        data, offsets
    ).view(np.int64), np.diff(offsets)
    lines["characters"], lines["sketch"] = (
        pc.utf8_length(normalised).to_numpy(),
        signatures["sketch"],
    )
    for name, minhashes in zip(
        MINHASH_COLUMNS, np.hsplit(signatures["minhashes"], len(MINHASH_COLUMNS))
    ):
        lines[name] = minhashes
    return lines


def _find_hamming_clusters(lines: DistinctLines, radius: int) -> DataFrame:
    """Cluster lines so that any two with SimHashes within Hamming distance ``radius`` share a cluster."""
    packs = _coalesce_by_line_count(
        lines.packs.select("settled", "digest", "member"), lines.count
    )
    masks = build_block_masks(range(64), radius, lines.count, SHUFFLED_BUCKET)
    sizes = map_batches(
        packs,
        partial(_count_block_bucket_sizes, lines.suspects, masks),
        "block int, bits long, size long",
    )

    schema = "block int, bits long, members binary"
    bucket_packs = map_batches(
        packs, partial(_pack_by_block, lines.suspects, masks), schema
    )
    with_parts = lookup(
        bucket_packs, _find_oversized_buckets(sizes, BUCKET), BUCKET, "left"
    ).withColumn("bucket", struct(*BUCKET))
    # Prefix the key with the block index so that each task processes its buckets in block order.
    tile_expr = "shiftleft(bigint(block), 48) | shiftrightunsigned(tile, 16) AS tile"
    tiled = assign_tiles(with_parts, "bucket", ["members"], col("parts")).selectExpr(
        tile_expr, "members"
    )
    return map_groups(
        tiled, "tile", partial(_cluster_tiles, masks, radius), CANDIDATES_SCHEMA
    )


def _find_oversized_buckets(sizes: DataFrame, bucket: Sequence[str]) -> DataFrame:
    n_parts = ceil(F.sum("size") / (2 * SHUFFLED_BUCKET)).alias("parts")
    return materialize(sizes.groupBy(*bucket).agg(n_parts).filter("parts > 1"))


def _coalesce_by_line_count(lines: DataFrame, n_lines: int) -> DataFrame:
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    return lines.coalesce(parallelism * (n_lines // (parallelism * LINES_PER_TASK) + 1))


def _count_block_bucket_sizes(
    suspects: Broadcast, masks: np.ndarray, batches: Batches
) -> Iterator[Columns]:
    for batch in rebatch(batches, SHUFFLED_BUCKET // PACK_LINES):
        [members] = unpack_distinct_lines(suspects, batch, "member")
        for block, mask in enumerate(masks.view(np.int64)):
            bounds = run_offsets(bits := np.sort(members["fingerprint"] & mask))
            yield {
                "block": np.full(len(bounds) - 1, block),
                "bits": bits[bounds[:-1]],
                "size": np.diff(bounds),
            }


def _pack_by_block(
    suspects: Broadcast, masks: np.ndarray, batches: Batches
) -> Iterator[Columns]:
    """Emit each line once per block, packing a task's lines for the same bucket into one shuffle row."""
    for batch in rebatch(batches, SHUFFLED_BUCKET // PACK_LINES):
        [members] = unpack_distinct_lines(suspects, batch, "member")
        for block, mask in enumerate(masks.view(np.int64)):
            sorted_members = members.take(np.argsort(members["fingerprint"] & mask))
            bounds = run_offsets(bits := sorted_members["fingerprint"] & mask)
            blocks = np.full(len(bounds) - 1, block)
            yield {
                "block": blocks,
                "bits": bits[bounds[:-1]],
                "members": to_binary_array(sorted_members, bounds),
            }


def _cluster_tiles(masks: np.ndarray, radius: int, batch: pa.RecordBatch) -> Columns:
    data, offsets = flatten_bytes(batch["members"])
    members = data.view(MEMBER_DTYPE)
    tile = np.repeat(
        batch["tile"].to_numpy().view(np.uint64),
        np.diff(offsets) // MEMBER_DTYPE.itemsize,
    )
    fingerprints = members["fingerprint"].astype(np.uint64)
    block = (tile >> np.uint64(48)).view(np.int64)

    def iter_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs within ``radius`` by reapplying the pigeonhole principle to bits outside the bucket's mask."""
        for start, end in pairwise(run_offsets(block)):
            # With disjoint masks, a pair missed by all earlier masks differs in at least one bit of each.
            known_diffs = (
                min(int(block[start]), radius // 2) if len(masks) == radius + 1 else 0
            )
            excluded_mask = sum(masks[[*range(known_diffs), block[start]]].tolist())
            remaining_bits = [bit for bit in range(64) if not excluded_mask >> bit & 1]
            max_tile_size = np.diff(run_offsets(tile[start:end])).max()
            for mask in build_block_masks(
                remaining_bits, radius - known_diffs, max_tile_size, COMPARED_BUCKET
            ):
                keys, rows = sort_by_key_hash(
                    tile[start:end] ^ (fingerprints[start:end] & mask)
                )
                for left, right in find_spanning_pairs(
                    keys,
                    fingerprints[start:].take(rows),
                    partial(_within_hamming_radius, radius),
                ):
                    yield start + rows[left], start + rows[right]

    root = find_component_roots(len(tile), iter_pairs())
    differing_bits = np.zeros_like(fingerprints)
    np.bitwise_or.at(differing_bits, root, fingerprints ^ fingerprints[root])
    rows = np.flatnonzero(np.bincount(root)[root] > 1)
    # Drop clusters that also match on an earlier mask, since that mask has already found them.
    for mask_idx, mask in enumerate(masks):
        rows = rows[
            (block[rows] <= mask_idx) | (differing_bits[root[rows]] & mask != 0)
        ]

    sketches = np.repeat(fingerprints[rows, None], SKETCH_WORDS, axis=1)
    return _to_candidate_columns(
        _build_cluster_members(members[rows], root[rows], sketches, radius), radius
    )


def _build_cluster_members(
    members: np.ndarray, root: np.ndarray, sketches: np.ndarray, radius: int
) -> np.ndarray:
    """Build membership records. Cluster ids hash the members, so a cluster found repeatedly is verified only once."""
    roots, cluster = np.unique(root, return_inverse=True)
    cluster_ids = np.full(len(roots), radius, np.uint64)
    np.add.at(cluster_ids, cluster, _hash_positions(members))
    n_parts = np.ceil(
        np.bincount(cluster, members["length"] + LINE_OVERHEAD) / VERIFIED_BYTES
    ).astype(int)
    rows = np.flatnonzero(
        np.isin(cluster, np.unique(cluster_ids, return_index=True)[1])
    )
    clustered = np.empty(len(rows), CLUSTER_MEMBER_DTYPE)
    clustered["cluster"], clustered["parts"] = (
        cluster_ids[cluster[rows]].view(np.int64),
        n_parts[cluster[rows]],
    )
    clustered["sketch"] = sketches[rows]
    for name in (*PLACE, "length"):
        clustered[name] = members[name][rows]
    return clustered


def _hash_positions(members: np.ndarray) -> np.ndarray:
    doc_id, line_no = (members[name].astype(np.uint64) for name in PLACE)
    return mix64(mix64(doc_id) + (line_no + np.uint64(1)) * GOLDEN_GAMMA)


def _to_candidate_columns(clustered: np.ndarray, radius: int) -> Columns:
    return {
        name: clustered[name].copy() for name in ("cluster", "parts", *PLACE, "length")
    } | {
        "radius": np.full(len(clustered), radius),
        "sketch": to_binary_array(
            clustered["sketch"].ravel(), np.arange(len(clustered) + 1) * SKETCH_WORDS
        ),
    }


def _within_hamming_radius(
    radius: int, prints: np.ndarray, others: np.ndarray
) -> np.ndarray:
    return np.bitwise_count(prints ^ others) <= radius


def _find_key_clusters(
    lines: DistinctLines, short: DataFrame, similarity: float
) -> DataFrame:
    """Cluster lines that share a key. Each pass is materialized so that only one pass's shuffle is on disk."""
    short = (
        short.groupBy("letters")
        .agg(F.min(struct(*PLACE)).alias("first"))
        .select("first.*", "letters")
    )
    short, packs = (
        _coalesce_by_line_count(df, lines.count)
        for df in (materialize(short), lines.packs)
    )
    buckets = max(KEY_BUCKETS, lines.count // KEY_BUCKET_LINES)
    dedup_buckets = shuffle_bucket_count(lines.count)
    keyed = packs.select("settled", "digest", *MINHASH_COLUMNS).unionByName(
        short, allowMissingColumns=True
    )
    count_keys = partial(_count_key_bucket_sizes, lines.suspects, similarity, buckets)
    oversized = _find_oversized_buckets(
        map_batches(keyed, count_keys, "pass int, bucket long, size long"),
        ["pass", "bucket"],
    )

    def cluster_by_key(
        bucket_packs: DataFrame, pass_idx: int, radius: int
    ) -> DataFrame:
        with_parts = lookup(
            bucket_packs,
            oversized.filter(col("pass") == pass_idx).drop("pass"),
            ["bucket"],
            "left",
        )
        tiled = assign_tiles(with_parts, "bucket", ["members"], col("parts")).select(
            "tile", "members"
        )
        return materialize(
            map_groups(
                tiled,
                "tile",
                partial(_cluster_keys, similarity, radius, dedup_buckets),
                BUCKET_PACKS_SCHEMA,
            )
        )

    def deduplicate_clusters(clusters: DataFrame, radius: int) -> DataFrame:
        return map_groups(
            clusters, "bucket", partial(_deduplicate_members, radius), CANDIDATES_SCHEMA
        )

    pass_results = []
    for pass_idx, column in enumerate(MINHASH_COLUMNS):
        extract_keys = partial(_iter_minhash_keys, lines.suspects, column)
        batch_size = KEYS_PER_BATCH // MINHASHES_PER_PASS // PACK_LINES
        signatures = packs.select(
            "settled", "digest", "member", "characters", "sketch", column
        )
        bucket_packs = map_batches(
            signatures,
            partial(_pack_by_key, extract_keys, batch_size, buckets),
            BUCKET_PACKS_SCHEMA,
        )
        pass_results.append(cluster_by_key(bucket_packs, pass_idx, SKETCH_RADIUS))
    by_minhash = materialize(
        deduplicate_clusters(
            reduce(lambda acc, df: acc.unionByName(df), pass_results), SKETCH_RADIUS
        )
    )

    extract_keys = partial(_iter_deletion_keys, similarity)
    batch_size = KEYS_PER_BATCH // MINHASHES_PER_PASS
    bucket_packs = map_batches(
        short,
        partial(_pack_by_key, extract_keys, batch_size, buckets),
        BUCKET_PACKS_SCHEMA,
    )
    by_deletion = deduplicate_clusters(
        cluster_by_key(bucket_packs, len(MINHASH_COLUMNS), 0), 0
    )
    return materialize(_merge_overlapping_clusters(by_minhash).unionByName(by_deletion))


def _merge_overlapping_clusters(clusters: DataFrame) -> DataFrame:
    """Merge overlapping clusters to verify them once, as each fingerprint finds a different subset of a large group."""
    members = clusters.withColumn("node", xxhash64(*PLACE))
    components = connected_components(
        members.selectExpr("cluster AS a", "node AS b")
    ).toDF("node", "cluster")
    lines = materialize(
        members.drop("cluster", "parts").distinct().join(components, "node")
    )
    n_parts = ceil(F.sum(col("length") + LINE_OVERHEAD) / VERIFIED_BYTES).alias("parts")
    small_clusters = (
        lines.groupBy("cluster").agg(n_parts).filter(col("parts") <= MERGED_SLICES)
    )
    merged = materialize(lookup(lines, small_clusters, ["cluster"]))
    return merged.unionByName(members.join(merged, "node", "left_anti")).drop("node")


def _iter_minhash_keys(
    suspects: Broadcast, column: str, batch: pa.RecordBatch
) -> KeyBatches:
    members, char_counts, sketches, minhashes = unpack_distinct_lines(
        suspects, batch, "member", "characters", "sketch", column
    )
    lines = np.zeros(len(members), KEYED_MEMBER_DTYPE)
    lines["sketch"], lines["length"] = sketches, char_counts
    for name in PLACE:
        lines[name] = members[name]
    yield _mixed(minhashes), np.repeat(np.arange(len(lines)), MINHASHES_PER_PASS), lines


def _mixed(minhashes: np.ndarray) -> np.ndarray:
    return mix64(
        (
            minhashes | np.arange(MINHASHES_PER_PASS, dtype=np.uint64) << np.uint64(32)
        ).ravel()
    )


def _iter_deletion_keys(similarity: float, batch: pa.RecordBatch) -> KeyBatches:
    """Yield deletion keys for short lines. All sketches are zero, so any two lines sharing a key are compared."""
    lines = np.zeros(batch.num_rows, KEYED_MEMBER_DTYPE)
    lines["length"] = pc.utf8_length(batch["letters"]).to_numpy()
    for name in PLACE:
        lines[name] = batch[name].to_numpy()
    for keys, rows in generate_deletion_keys(batch["letters"], similarity):
        yield keys, rows, lines


def _count_key_bucket_sizes(
    suspects: Broadcast, similarity: float, buckets: int, batches: Batches
) -> Iterator[Columns]:
    """Count keys per pass and bucket. Each input row is either a pack or a short line."""
    sizes = np.zeros((len(MINHASH_COLUMNS) + 1, buckets), np.int64)
    for batch in batches:
        for counts, minhashes in zip(
            sizes, unpack_distinct_lines(suspects, batch, *MINHASH_COLUMNS)
        ):
            np.add.at(counts, assign_buckets(_mixed(minhashes), buckets), 1)
        for keys, _ in generate_deletion_keys(batch["letters"].drop_null(), similarity):
            np.add.at(sizes[-1], assign_buckets(keys, buckets), 1)
    pass_idx, bucket = np.nonzero(sizes)
    yield {"pass": pass_idx, "bucket": bucket, "size": sizes[pass_idx, bucket]}


def _pack_by_key(
    keys_of: KeyExtractor, rows_at_once: int, buckets: int, batches: Batches
) -> Iterator[Columns]:
    """Emit each line once per key. The key's high 32 bits select the bucket; the low 32 are stored with the line."""
    for batch in rebatch(batches, rows_at_once):
        for keys, rows, lines in keys_of(batch):
            order = np.argsort(bucket := assign_buckets(keys, buckets), kind="stable")
            members = lines.take(rows.take(order))
            bounds = run_offsets(bucket.take(order))
            members["key"] = keys.astype(np.uint32).take(order)
            yield {
                "bucket": bucket[order[bounds[:-1]]],
                "members": to_binary_array(members, bounds),
            }


def _cluster_keys(
    similarity: float, radius: int, lots: int, batch: pa.RecordBatch
) -> Columns:
    data, offsets = flatten_bytes(batch["members"])
    members = data.view(KEYED_MEMBER_DTYPE)
    tile = np.repeat(
        batch["tile"].to_numpy().view(np.uint64),
        np.diff(offsets) // KEYED_MEMBER_DTYPE.itemsize,
    )
    # Compare full keys so that the candidate pairs do not depend on how tiles are batched.
    shared_key_rows = find_duplicate_key_rows(keys := tile ^ members["key"])
    keys = keys[shared_key_rows]
    members = members.take(shared_key_rows)

    def are_close(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_close = sketch_distance(left[1:], right[1:]) <= radius
        if is_close.any():
            len_a, len_b = (
                np.broadcast_to(side[0], is_close.shape)[is_close].view(np.int64)
                for side in (left, right)
            )
            is_close[is_close] = abs(len_a - len_b) <= allowed_edits(
                np.maximum(len_a, len_b), similarity
            )
        return is_close

    values = np.ascontiguousarray(
        np.vstack([members["length"].astype(np.uint64), members["sketch"].T])
    )
    root = find_component_roots(len(keys), find_spanning_pairs(keys, values, are_close))
    rows = np.flatnonzero(np.bincount(root)[root] > 1)
    clustered = _build_cluster_members(
        members[rows], root[rows], members["sketch"][rows], radius
    )
    return pack_by_bucket(clustered, assign_buckets(_hash_memberships(clustered), lots))


def _hash_memberships(clustered: np.ndarray) -> np.ndarray:
    return mix64(
        mix64(clustered["cluster"].astype(np.uint64)) + _hash_positions(clustered)
    )


def _deduplicate_members(radius: int, batch: pa.RecordBatch) -> Columns:
    """Drop duplicate membership rows, which arise because most clusters are found under many keys."""
    clustered = flatten_bytes(batch["members"])[0].view(CLUSTER_MEMBER_DTYPE)
    clustered = clustered.take(np.argsort(_hash_memberships(clustered)))
    return _to_candidate_columns(
        clustered[np.append(True, clustered[1:] != clustered[:-1])], radius
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    candidate_docs = prefilter_by_keys(texts, candidates, ["doc_id"])
    doc_lines = candidate_docs.select(
        "doc_id", posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    with_text = prefilter_by_keys(doc_lines, candidates, PLACE).join(candidates, PLACE)
    tiled = assign_tiles(with_text, "cluster", PLACE, col("parts")).select(
        "tile", "radius", "sketch", "line"
    )
    return map_groups(
        tiled, "tile", partial(_find_spanning_links, similarity), "a long, b long"
    )


def _find_spanning_links(similarity: float, batch: pa.RecordBatch) -> Columns:
    """Link similar lines within each tile. Already connected pairs are skipped, giving fewer edges than lines."""
    lines, digests = [], []
    for part in slice_batches([batch], "line"):
        data, offsets = normalize_texts(part["line"])
        lines += to_binary_array(data, offsets).cast(pa.large_string()).to_pylist()
        digests.append(hash_spans(data, offsets[:-1], np.diff(offsets)).view(np.int64))
    bounds = DistanceBounds(lines)
    digests = np.hstack(digests)
    root = np.arange(len(lines))
    tile_offsets = run_offsets(batch["tile"].to_numpy())
    starts = np.repeat(tile_offsets[:-1], np.diff(tile_offsets))
    ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))

    def union_if_similar(
        left: np.ndarray, right: np.ndarray, verify: Callable[[str, str, float], bool]
    ) -> None:
        for i, j in zip(left.tolist(), right.tolist()):
            if root[i] != root[j] and verify(lines[i], lines[j], similarity):
                tile_roots = root[starts[i] : ends[i]]
                tile_roots[tile_roots == root[j]] = root[i]

    def max_edits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return allowed_edits(
            np.maximum(bounds.lengths[left], bounds.lengths[right]), similarity
        )

    def filter_unlinked(pairs: np.ndarray) -> np.ndarray:
        return pairs[:, root[pairs[0]] != root[pairs[1]]]

    def verify_pairs(pairs: np.ndarray) -> None:
        similar, undecided = banded.within(*pairs, max_edits(*pairs))
        root[:] = find_component_roots(len(root), [root[pairs[:, similar]]])[root]
        left, right = pairs = filter_unlinked(pairs[:, undecided])
        # Close sketches suggest a match, so try the upper bound before the lower bounds. Zero sketches carry no signal.
        union_if_similar(
            *pairs[:, has_sketch[left] & (right - left <= NEIGHBOURS)],
            are_plainly_similar,
        )
        pairs = filter_unlinked(pairs)
        union_if_similar(
            *pairs[:, bounds.may_be_within(*pairs, max_edits(*pairs))], are_similar
        )

    banded = BandedDistances(lines)
    has_sketch = batch["radius"].to_numpy() > 0
    for pairs in _iter_unlinked_pairs(batch, ends, root):
        pairs = np.compress(
            bounds.share_enough_letters(*pairs, max_edits(*pairs)), pairs, axis=1
        )
        # One edge is enough to merge two components, so when many pairs span the same two, verify one pair first.
        _, first_idx = np.unique(
            root[pairs].min(axis=0) * len(root) + root[pairs].max(axis=0),
            return_index=True,
        )
        if 2 * len(first_idx) < pairs.shape[1]:
            verify_pairs(pairs[:, first_idx])
            pairs = filter_unlinked(np.delete(pairs, first_idx, axis=1))
        verify_pairs(pairs)
    linked_rows = np.flatnonzero(digests != digests[root])
    return {"a": digests[linked_rows], "b": digests[root[linked_rows]]}


def _iter_unlinked_pairs(
    batch: pa.RecordBatch, ends: np.ndarray, root: np.ndarray
) -> Pairs:
    """Yield each tile's pairs with close sketches, skipping any the caller has since merged by updating ``root``."""
    sketches = np.ascontiguousarray(
        flatten_bytes(batch["sketch"])[0].view(np.uint64).reshape(-1, SKETCH_WORDS).T
    )
    radii = batch["radius"].to_numpy()
    rows = np.arange(len(ends))
    buffer = []
    n_buffered = 0
    max_tile_size = (ends - rows).max()
    for gap in range(1, max_tile_size):
        rows = rows[rows + gap < ends[rows]]
        left = rows[root[rows] != root[rows + gap]]
        left = left[
            sketch_distance(sketches.take(left, 1), sketches.take(left + gap, 1))
            <= radii[left]
        ]
        buffer.append(np.stack([left, left + gap]))
        n_buffered += len(left)
        if n_buffered >= PAIRS_PER_BATCH or gap in (1, max_tile_size - 1):
            yield tuple(np.hstack(buffer))
            buffer, n_buffered = [], 0


def _find_duplicate_lines(
    occurrences: DataFrame, repeated_digests: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the line numbers to remove per affected document: all but the first occurrence in each group."""
    groups = groups.toDF("digest", "group")
    repeated = materialize(
        prefilter_by_keys(
            occurrences,
            repeated_digests.unionByName(groups.select("digest")),
            ["digest"],
        )
    )
    first_by_digest = repeated.groupBy("digest").agg(
        F.min(struct(*PLACE)).alias("first")
    )
    lines = materialize(
        first_by_digest.join(groups, "digest", "left").withColumn(
            "group", coalesce("group", "digest")
        )
    )
    first_by_group = lines.groupBy("group").agg(F.min("first").alias("first"))
    canonical_positions = materialize(
        lookup(lines.drop("first"), first_by_group, ["group"]).drop("group")
    )

    duplicates = lookup(repeated, canonical_positions, ["digest"]).filter(
        struct(*PLACE) != col("first")
    )
    return duplicates.groupBy("doc_id").agg(
        F.max("doc_lines").alias("doc_lines"), expr("collect_list(line_no) surplus")
    )


def _remove_lines(documents: DataFrame, duplicates: DataFrame) -> DataFrame:
    # Wrap the input columns in a struct to avoid name collisions with the intermediate columns.
    joined = documents.select("doc_id", struct("*").alias("row")).join(
        duplicates.hint("shuffle_hash"), "doc_id", "left"
    )
    n_removed = coalesce(array_size("surplus"), lit(0)).cast("long")
    with_lines = joined.withColumn(
        "lines", when(n_removed > 0, F.split("row.text", "\n"))
    )
    retained_lines = transform(
        expr("array_except(sequence(0, size(lines) - 1), surplus)"),
        lambda i: get("lines", i),
    )
    row = (
        col("row")
        .withField(
            "text",
            when(n_removed > 0, array_join(retained_lines, "\n")).otherwise(
                col("row.text")
            ),
        )
        .withField("lines_removed", n_removed)
        .withField("emptied", n_removed.eqNullSafe(col("doc_lines")))
    )
    return with_lines.select(row.alias("row")).select("row.*")
