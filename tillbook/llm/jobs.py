"""Jobs that run each operator on its full input table with production settings."""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, rint, transform

from tillbook.llm.context_mixing import ContextMixingModel
from tillbook.llm.corpus import deduplicate_by_id, read_corpus_table
from tillbook.llm.graph_search import GraphIndex
from tillbook.llm.jaccard_join import ChosenPathJoin
from tillbook.llm.kd_search import exact_top_k
from tillbook.llm.line_dedup import dedup_lines
from tillbook.llm.mixing import mix_sources
from tillbook.llm.packing import pack
from tillbook.llm.token_files import read_tokens, write_tokens
from tillbook.llm.tokens import Encoding, count_tokens, with_checksums
from tillbook.llm.toxicity import TrainingConfig
from tillbook.llm.vectors import Vectors, recall
from tillbook.llm.word_baseline import compute_baseline_scores
from tillbook.sources.workspace import resolve_output_dir, generate_run_path

GRAPH_QUERIES, GRAPH_K = "vec_id % 20 = 0", 20


def training_encoding(tokenizer_dir: str | None = None) -> Encoding:
    """Return the encoding used for sequence packing and for token counts in source mixing."""
    return Encoding(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=1,
    )


def archive_encoding(tokenizer_dir: str | None = None) -> Encoding:
    """Return the lossless byte-level encoding used to store the corpus."""
    return Encoding(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        end_id=0,
    )


def packed_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position, token ids and checksum."""
    encoding = training_encoding(tokenizer_dir)
    chunks = with_checksums(pack(documents, encoding, capacity=2048), encoding)
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packed_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def archive_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Huffman-coded token ids, then read it back to get each document's location and checksum."""
    encoding = archive_encoding(tokenizer_dir)
    output_path = generate_run_path(resolve_output_dir(spark, "tokens", out_dir))
    write_tokens(read_corpus_table(spark, data_dir, "documents"), encoding, output_path)
    return with_checksums(read_tokens(spark, encoding, output_path), encoding).drop(
        "ids"
    )


def mix_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Resample the corpus at its original size so no source dominates. Return one row per document occurrence."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(
        count_tokens(documents, training_encoding(tokenizer_dir), "source")
    )


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of lines in an earlier document."""
    return dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, using five-word shingles and Jaccard >= 0.8."""
    return ChosenPathJoin().classes(read_corpus_table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out one fifth of the labels for evaluation."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(5) == 0
    model = TrainingConfig().fit(
        documents, labels.filter(~held_out).selectExpr("doc_id", "toxic AS label")
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability with context-mixing and word-count models, holding out one seventh."""
    documents = deduplicate_by_id(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        "doc_id",
        "text",
    )
    held_out = _assign_fold(7) == 2
    train_df = documents.filter(~held_out)
    scores = compute_baseline_scores(documents, train_df).join(
        ContextMixingModel.fit(train_df).score(documents), "doc_id"
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score"),
        (-math.log10(2) * col("bits")).alias("score"),
        "bits_per_byte",
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every 50th vector, after quantizing to steps of 1/256."""

    def quantize(component: Column) -> Column:
        """Return ``floor(256 * component)`` as a double to preserve non-finite values."""
        rounded = rint(256 * component)
        return rounded - (rounded > 256 * component).cast("int")

    vectors = read_corpus_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", transform("embedding", quantize))
    return exact_top_k(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5, whole_numbers=True
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th vector, using graph search."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return GraphIndex.build(vectors).search(vectors.filter(GRAPH_QUERIES), GRAPH_K)


def neighbour_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recall of ``approximate_neighbours`` against an exact search."""
    vectors = Vectors.usable(
        read_corpus_table(spark, data_dir, "embeddings"), allow_zero=False
    ).rows
    return recall(
        approximate_neighbours(spark, data_dir),
        exact_top_k(vectors, vectors.filter(GRAPH_QUERIES), GRAPH_K),
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
