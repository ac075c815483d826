"""Corpus table schemas and preprocessing steps shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from tillbook.operators.joins import estimated_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

REPARTITION_BYTES_PER_CORE = 2 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(df: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``order_column`` value for each id.

    Ids are usually unique, so the id column is checked first to avoid shuffling full rows when there are no duplicates.
    """
    valid_df = df.filter(isnotnull(id_column))
    if (
        not valid_df.groupBy(id_column)
        .agg(count("*").alias("n"))
        .filter("n > 1")
        .count()
    ):
        return valid_df
    row = struct("*")
    struct_df = valid_df.select(
        id_column, row.alias("row"), struct(order_column, to_json(row)).alias("order")
    )
    return (
        struct_df.groupBy(id_column)
        .agg(max_by("row", "order").alias("row"))
        .select("row.*")
    )


def sanitize_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def prepare_texts(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and ``extra_columns``, repartitioning small tables to use all cores."""
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text(), *extra_columns
    )
    cores = documents.sparkSession.sparkContext.defaultParallelism
    return (
        texts.repartition(cores)
        if estimated_bytes(documents) < cores * REPARTITION_BYTES_PER_CORE
        else texts
    )
