"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

import csv
import io
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def normalize_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    """Return sorted rows with naive UTC timestamps. Float columns sort last so rounding error does not affect order."""

    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    is_float = [pa.types.is_floating(table.schema.field(name).type) for name in columns]
    sort_key_indices = sorted(range(len(columns)), key=is_float.__getitem__)
    rows = [
        tuple(map(to_naive_utc, row))
        for row in zip(*(table[name].to_pylist() for name in columns))
    ]
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_key_indices]
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, unstated: tuple[str, ...] = ()
) -> None:
    """Assert that columns, numeric types and rows match. ``unstated`` lists columns the query cannot produce."""
    actual = df.drop(*unstated).toArrow()
    expected = run_sql(query, data_dir)
    assert set(unstated) <= set(df.columns)
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert left.type == right.type or pa.types.is_timestamp(
            left.type
        ), f"{left} is not {right}"
    assert actual.num_rows == expected.num_rows
    for left, right in zip(
        normalize_rows(actual, actual.column_names),
        normalize_rows(expected, actual.column_names),
    ):
        assert all(
            map(_values_match, left, right)
        ), f"{actual.column_names}:\n{left} is not\n{right}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame, or the given columns, as sorted tuples with nulls first."""
    table = df.select(*columns or ["*"]).toArrow()
    return normalize_rows(table, table.column_names)


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every part file under a directory, to detect rewrites."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def find_report_dir(out_dir: Path) -> Path:
    """Return the directory of the single report run under ``out_dir``."""
    (report_dir,) = out_dir.glob("*/*")
    return report_dir


def read_csv_export(csv_dir: Path) -> list[dict[str, str]]:
    """Read a CSV export without Spark, preserving row order."""
    return [
        row
        for part in sorted(get_file_mtimes(csv_dir))
        for row in csv.DictReader(io.StringIO(part.read_text()))
    ]


class RowReadCounter:
    """Counts the rows Spark reads from instrumented DataFrames, to measure how often a table is scanned."""

    def __init__(self, spark: SparkSession) -> None:
        self._rows = spark.sparkContext.accumulator(0)

    @property
    def rows(self) -> int:
        return self._rows.value

    def on(self, df: DataFrame) -> DataFrame:
        accumulator = self._rows

        def count_rows(batches):
            for batch in batches:
                accumulator.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema)
