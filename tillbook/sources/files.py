"""Readers and writers for CSV and JSON array files that round-trip any string losslessly."""

import uuid
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

# RFC 4180 quoting, with whitespace preserved. Null is written as an empty field and the empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads any field equal to nullValue as null, including "" by default. This sentinel never matches real data.
_SENTINEL_STRING = uuid.uuid4().hex

# Spark writes timestamps with only millisecond precision by default.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Multiline files are not splittable (one task reads each), so cap their size.
CSV_ROWS_PER_FILE = 2_000_000
JSON_ROWS_PER_FILE = 100_000


def write_csv(frame: DataFrame, path: str) -> None:
    """Write CSV files with a header to ``path``, which must not already exist."""
    writer = frame.write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat=_TIMESTAMP_FORMAT,
        timestampFormat=f"{_TIMESTAMP_FORMAT}XXX",
    )
    writer.option("maxRecordsPerFile", CSV_ROWS_PER_FILE).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str, splittable: bool = False
) -> DataFrame:
    """Read CSV files, failing on a header or value that does not match the schema.

    Values may contain line breaks, so each file is read by a single task. Set ``splittable`` only if none do; it lets
    multiple tasks read a large file in parallel.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path,
        multiLine=not splittable,
        nullValue=_SENTINEL_STRING,
        enforceSchema=False,
        mode="FAILFAST",
    )


def write_json_arrays(
    frame: DataFrame, path: str, rows_per_file: int = JSON_ROWS_PER_FILE
) -> None:
    """Write one multiline JSON array per file to ``path``, which must not already exist.

    Spark only writes JSON Lines natively. Rows are serialized with ``to_json``, then each task wraps its own rows
    in arrays, which avoids a shuffle.
    """

    def wrap_in_json_arrays(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        json_rows = (
            json_row for batch in batches for json_row in batch.column(0).to_pylist()
        )
        for chunk in batched(json_rows, rows_per_file):
            yield pa.record_batch({"document": ["[\n" + ",\n".join(chunk) + "\n]"]})

    json_df = frame.select(
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("object")
    )
    documents_df = json_df.mapInArrow(wrap_in_json_arrays, "document string")
    documents_df.write.option("maxRecordsPerFile", 1).text(path)


def read_json_arrays(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files that each contain one JSON array of objects, failing on malformed input."""
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")
