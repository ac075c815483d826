"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. It processes the full output of the previous stage and, except
for the last stage, returns the ``documents`` schema. All stages process texts without truncation, pass through nulls in
``lang``, ``source`` and ``n_chars``, drop extra columns, and return empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillbook.llm.corpus import deduplicate_by_id, read_corpus_table
from tillbook.llm.jaccard_join import ChosenPathJoin
from tillbook.llm.jobs import packed_pieces, training_encoding
from tillbook.llm.line_dedup import dedup_lines
from tillbook.llm.mixing import mix_sources
from tillbook.llm.tokens import count_tokens
from tillbook.llm.toxicity import TrainingConfig
from tillbook.sources.workspace import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on ``labels`` and keep the rows that score below 0.5.

    Each row is scored on its own text, even if its id is null or duplicated. Null text is treated as empty.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    docs = docs.select(COLUMNS)
    return TrainingConfig().fit(docs, labels).keep_clean(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines within and across documents, keeping the first occurrence in id order.

    Documents emptied by deduplication are dropped, but texts that were already null or empty are kept. Rows with a
    null id are dropped, and duplicate ids resolve to the row with the maximum text value.
    """
    deduplicated = dedup_lines(docs.select(COLUMNS)).filter("NOT emptied")
    n_chars = when(col("lines_removed") > 0, length("text")).otherwise(col("n_chars"))
    return deduplicated.withColumn("n_chars", n_chars).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    All null and empty texts are kept. Rows with a null id are dropped, and duplicate ids resolve to the row with the
    maximum text value.
    """
    docs = deduplicate_by_id(docs.select(COLUMNS), "doc_id", "text")
    near_duplicate_ids = (
        ChosenPathJoin().classes(docs).filter("doc_id != class_id").select("doc_id")
    )
    return docs.join(near_duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti")


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row each time a document is sampled.

    A null source forms its own group, and a null or empty text counts as one token. Before sampling, rows with a null
    id are dropped, and duplicate ids resolve to the row with the maximum text value.
    """
    docs = deduplicate_by_id(docs.select(COLUMNS), "doc_id", "text")
    sampled_ids = mix_sources(count_tokens(docs, training_encoding(), "source")).select(
        "doc_id"
    )
    return docs.join(sampled_ids.hint("shuffle_hash"), "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the pieces of 2,048-token sequences, with their ids, for ``packing.assemble_sequences`` to combine.

    Every row is packed, even if its id is null or duplicated. A null or empty text yields only the end-of-text token.
    """
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
