"""Report job output: a directory of CSV tables and a short text summary of findings."""

import logging
from collections.abc import Iterable
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import run_concurrently
from tillbook.sources.files import read_csv, write_csv
from tillbook.sources.filesystem import FileSystem
from tillbook.sources.workspace import resolve_output_dir, generate_run_path

log = logging.getLogger(__name__)


class ReportFolder:
    """A per-run output directory under ``<out_dir>/<name>``, or in the shared workspace if ``out_dir`` is omitted."""

    def __init__(
        self, spark: SparkSession, name: str, out_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.path = generate_run_path(resolve_output_dir(spark, name, out_dir))

    def write_tables(self, **tables: DataFrame) -> None:
        """Write the tables concurrently, each to its own CSV directory."""
        run_concurrently(
            self.spark,
            [
                partial(write_csv, df, f"{self.path}/{name}")
                for name, df in tables.items()
            ],
        )
        log.info("wrote %s to %s", ", ".join(tables), self.path)

    def read_table(self, name: str, schema: str) -> DataFrame:
        return read_csv(self.spark, f"{self.path}/{name}", schema)

    def write_findings(self, title: str, lines: Iterable[str]) -> None:
        """Write the lines to ``findings.txt`` and to the log."""
        text = "\n".join([title, "=" * len(title), *lines, ""])
        FileSystem(self.spark, self.path).write_text(f"{self.path}/findings.txt", text)
        log.info("%s", text)


def format_value(
    value: str | float | Decimal | None, format_spec: str = "", unit: str = ""
) -> str:
    """Format a value for the findings summary, or return 'n/a' if it is None."""
    return "n/a" if value is None else f"{value:{format_spec}}{unit}"


def format_pct_change(change_pct: float | None) -> str:
    """Format a percentage change with an up or down arrow."""
    return (
        "n/a"
        if change_pct is None
        else f"{'▲' if change_pct > 0 else '▼'} {abs(change_pct):.1f}%"
    )
