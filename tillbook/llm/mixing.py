"""Temperature-based source mixing: upsample small sources and downsample large ones within a token budget.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1 keeps the natural
distribution and 0 makes it uniform; bisection finds the value in between that meets the target.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from tillbook.functions.windows import cumulative_window
from tillbook.llm.corpus import deduplicate_by_id
from tillbook.operators.joins import lookup
from tillbook.operators.ordering import running_totals
from tillbook.sources.workspace import materialize

BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Constraints for a source mixture.

    ``entropy`` is the target entropy of the weights, as a fraction of the entropy of uniform weights. ``max_epochs``
    caps the number of passes over a source and takes precedence if the two conflict. ``budget`` is the mixture size
    in tokens and defaults to the corpus size.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None

    def exponent(self, sizes: np.ndarray, source_counts: np.ndarray) -> float:
        """Find the exponent closest to 1 meeting the target for ``source_counts[i]`` sources of ``sizes[i]`` tokens."""
        total_tokens = sizes @ source_counts
        budget = total_tokens if self.budget is None else self.budget
        if budget > self.max_epochs * total_tokens:
            raise ValueError(
                f"{budget:.0f} tokens are more than {self.max_epochs} epochs of {total_tokens:.0f}"
            )

        def compute_weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (sizes**exponent @ source_counts)

        def meets_entropy_target(exponent: float) -> bool:
            weights = compute_weights(exponent)
            return -(
                weights * np.log(weights)
            ) @ source_counts >= self.entropy * np.log(source_counts.sum())

        def meets_epoch_limit(exponent: float) -> bool:
            return (budget * compute_weights(exponent) / sizes).max() <= self.max_epochs

        return max(
            _bisect(meets_entropy_target, safe=0.0, wanted=1.0),
            _bisect(meets_epoch_limit, safe=1.0, wanted=0.0),
        )


def mix_sources(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    block_tokens: int = 1 << 16,
    seed: int = 0,
) -> DataFrame:
    """Sample a mixture from ``documents`` (``doc_id``, ``source``, ``n_tokens``), one row per document occurrence.

    Each source's documents are hashed into blocks of about ``block_tokens``. Every epoch uses a new permutation of
    the blocks, and of the documents within them, until the source's quota is reached. Quotas are therefore met to
    within half a document, and the sample counts of a source's documents differ by at most one.

    Returns ``doc_id``, ``source``, ``n_tokens``, ``epoch`` (zero-based), the source's ``weight``, the ``exponent``,
    and a ``position`` between 0 and 1. Sorting by position interleaves the sources with the same weights in any range.

    A null source is treated as a regular source. Rows with a null id or no tokens are dropped, and duplicate ids keep
    the longest row. The result is deterministic for the same rows and seed. Other columns are ignored, and empty
    input produces an empty mixture.
    """
    non_empty = materialize(
        documents.select("doc_id", "source", col("n_tokens").cast("long")).filter(
            "n_tokens > 0"
        )
    )
    # Wrapping the source in a struct makes the join key null-safe, so the null source also matches its quota.
    deduplicated = deduplicate_by_id(non_empty, "doc_id", "n_tokens").select(
        "doc_id", struct("source").alias("origin"), "n_tokens"
    )
    quotas = _compute_quotas(deduplicated, target)

    block = pmod(xxhash64("doc_id", lit(seed)), ceil(col("size") / block_tokens))
    bucketed = (
        lookup(deduplicated, quotas.select("origin", "size"), ["origin"])
        .withColumn("block", block)
        .drop("size")
    )
    blocks = bucketed.groupBy("origin", "block").agg(
        F.sum("n_tokens").alias("block_size")
    )
    candidates = bucketed.join(
        _plan_block_visits(lookup(blocks, quotas, ["origin"]), seed),
        ["origin", "block"],
    )

    block_window = cumulative_window(
        xxhash64("doc_id", "epoch", lit(seed)),
        "doc_id",
        by=["origin", "block", "epoch"],
    )
    midpoint = col("spent") + F.sum("n_tokens").over(block_window) - col("n_tokens") / 2
    sampled = candidates.withColumn("position", midpoint / col("quota")).filter(
        "position < 1"
    )
    return sampled.select(
        "doc_id", "origin.source", "n_tokens", "epoch", "weight", "exponent", "position"
    )


def _compute_quotas(documents: DataFrame, target: MixTarget) -> DataFrame:
    """Compute the ``size``, ``weight`` and token ``quota`` of each source."""
    sources = materialize(
        documents.groupBy("origin").agg(F.sum("n_tokens").alias("size"))
    )
    # Safe to collect for any number of sources: n tokens allow fewer than sqrt(2n) distinct sizes.
    histogram = sources.groupBy("size").count().toArrow().sort_by("size")
    sizes, counts = (
        histogram[name].to_numpy().astype(float) for name in ("size", "count")
    )
    exponent = target.exponent(sizes, counts) if len(sizes) else 1.0
    budget = float(sizes @ counts if target.budget is None else target.budget)
    weight = try_divide(F.pow("size", exponent), lit(float(sizes**exponent @ counts)))
    quota = F.round(weight * budget).cast("long")
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    ).filter("quota > 0")


def _plan_block_visits(blocks: DataFrame, seed: int) -> DataFrame:
    """Return the (block, epoch) pairs that start within their source's quota, with their token offset as ``spent``."""
    epochs = blocks.withColumn(
        "epoch", explode(expr("sequence(0, int((quota - 1) div size))"))
    )
    with_sort_key = epochs.withColumn(
        "draw", xxhash64("origin", "block", "epoch", lit(seed))
    )
    with_totals = running_totals(
        with_sort_key,
        ["epoch", "draw", "block"],
        {"through": col("block_size")},
        by=["origin"],
    )
    visits = with_totals.withColumn("spent", expr("through - block_size")).filter(
        "spent < quota"
    )
    return visits.select(
        "origin", "block", "epoch", "spent", "quota", "weight", "exponent"
    )


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Find the value closest to ``wanted`` that satisfies a monotonic predicate, starting from ``safe``."""
    if predicate(wanted):
        return wanted
    for _ in range(BISECTION_STEPS):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe
