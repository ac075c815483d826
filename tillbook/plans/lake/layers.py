"""Data lake storage layers and the daily batch pipeline that populates them."""

import logging
from collections.abc import Collection
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    replace,
    substring_index,
    when,
)

from tillbook.functions.arithmetic import cast_money, zero_if_null
from tillbook.operators.joins import estimated_bytes
from tillbook.operators.summaries import roll_up, row_counts, union_all
from tillbook.plans.lake import events, marts
from tillbook.session import run_concurrently
from tillbook.sources.daily import DatePartitionedDataset
from tillbook.sources.filesystem import FileSystem
from tillbook.sources.stored import VersionedTable
from tillbook.sources.workspace import cached

log = logging.getLogger(__name__)

# A raw file has one "<line_id><tab><line>" per row, so tabs and line breaks inside a line are percent-encoded.
_ESCAPES = (("%", "%25"), ("\t", "%09"), ("\n", "%0A"), ("\r", "%0D"))

# Small-file threshold: the minimum raw input size per curated file.
RAW_BYTES_PER_FILE = 64 << 20


def _replace_all(text: Column, replacements: Collection[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), replacements, text
    )


def _would_write_small_files(lines: DataFrame, days: Collection[date]) -> bool:
    """Check whether the output files (one per task per day) would be small enough to justify a shuffle by date."""
    file_count = len(days) * int(
        lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return len(days) > 1 and estimated_bytes(lines) < file_count * RAW_BYTES_PER_FILE


def batch_dates(lines: DataFrame) -> list[date]:
    """Return the distinct batch dates in ascending order."""
    return sorted(
        row.batch_date for row in lines.select("batch_date").distinct().collect()
    )


class Lake:
    """Date-partitioned ``raw``, ``rejected`` and ``curated`` layers, aggregated ``totals`` and ``serving`` marts.

    Marts are built from the totals, so a daily run reads only that day's events.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.raw = DatePartitionedDataset(
            spark, f"{root}/raw/orders", "value string", "text"
        )
        self.rejected = DatePartitionedDataset(
            spark, f"{root}/rejected/orders", events.REJECTED_SCHEMA
        )
        self.curated = DatePartitionedDataset(
            spark, f"{root}/curated/orders", events.CURATED_SCHEMA
        )
        self.totals = VersionedTable(
            spark, f"{root}/totals/orders", marts.TOTALS_SCHEMA
        )

    def land(self, lines: DataFrame, days: Collection[date] = ()) -> None:
        """Write incoming lines as raw text, overwriting their partitions and clearing any ``days`` without data."""
        encoded = concat_ws(
            "\t", col("line_id").cast("string"), _replace_all(col("raw_line"), _ESCAPES)
        )
        self.raw.replace(lines.withColumn("value", encoded), days)

    def raw_lines(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the raw layer and decode each line to its original text."""
        encoded = substring_index("value", "\t", -1)
        decoded = _replace_all(
            encoded, [(escape, character) for character, escape in reversed(_ESCAPES)]
        )
        return self.raw.read(days).select(
            substring_index("value", "\t", 1).cast("bigint").alias("line_id"),
            "batch_date",
            when(col("value").contains("%"), decoded)
            .otherwise(encoded)
            .alias("raw_line"),
        )

    def curate(self, lines: DataFrame, days: Collection[date]) -> None:
        """Parse ``lines`` once and overwrite the curated and rejected partitions for ``days``."""
        with cached(events.parse_events(lines)) as parsed:
            curated, rejected = events.curated(parsed), events.rejected(parsed).hint(
                "rebalance", "batch_date"
            )
            curated = (
                curated.hint("rebalance", "batch_date")
                if _would_write_small_files(lines, days)
                else curated
            )
            input_count = parsed.count()
            writes = [
                partial(self.curated.replace, curated, days),
                partial(self.rejected.replace, rejected, days),
            ]
            run_concurrently(self.spark, writes)
        log.info(
            "order events: %d lines before curating, %d after",
            input_count,
            self.curated.read(days).count(),
        )

    def update_totals(self, days: Collection[date]) -> None:
        """Recompute the totals for ``days`` from the curated layer."""
        unchanged_totals = self.totals.read().filter(
            ~col("batch_date").isin(list(days))
        )
        self.totals.replace(
            unchanged_totals.unionByName(marts.event_totals(self.curated.read(days)))
        )

    def publish(self, name: str, totals: DataFrame) -> DataFrame:
        """Rebuild and overwrite one of ``marts.MARTS``, then read it back."""
        mart = marts.MARTS[name](totals)
        mart.write.parquet(self._mart_path(name), mode="overwrite")
        return self.spark.read.schema(mart.schema).parquet(self._mart_path(name))

    def mart(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._mart_path(name))

    def all_marts(self) -> DataFrame:
        """Union the three stored marts, filling missing columns with null."""
        renames = {
            "category": "label",
            "warehouse": "label",
            "source": "label",
            "total_orders": "orders",
        }
        tagged_marts = [
            self.mart(name).select(lit(name).alias("mart"), "*") for name in marts.MARTS
        ]
        return union_all([df.withColumnsRenamed(renames) for df in tagged_marts])

    def batch_summary(self, days: Collection[date] | None = None) -> DataFrame:
        """Return raw, rejected, duplicate and curated counts and revenue per batch, read from the stored layers."""
        marker = lit(1)
        layers = [
            self.raw.read(days).select("batch_date", marker.alias("raw")),
            self.rejected.read(days).select("batch_date", marker.alias("rejected")),
            self.curated.read(days).select(
                "batch_date", marker.alias("curated"), "gross_revenue"
            ),
        ]
        return (
            union_all(layers)
            .groupBy("batch_date")
            .agg(
                count("raw").alias("raw_lines"),
                count("rejected").alias("rejected_lines"),
                (count("raw") - count("rejected") - count("curated")).alias(
                    "duplicate_lines"
                ),
                count("curated").alias("curated_rows"),
                cast_money(zero_if_null(F.sum("gross_revenue"))).alias("revenue"),
            )
        )

    def file_sizes(self) -> DataFrame:
        """Return each layer's data file count and total bytes, using only the file listing."""
        fs = FileSystem(self.spark, self.root)
        layer_stats = []
        for layer in ("raw", "curated", "serving"):
            paths = list(filter(fs.exists, [f"{self.root}/{layer}"]))
            listing = self.spark.read.load(
                paths, "binaryFile", recursiveFileLookup=True
            )
            size_aggs = [
                count("*").alias("file_count"),
                zero_if_null(F.sum("length")).alias("total_bytes"),
            ]
            layer_stats.append(listing.agg(lit(layer).alias("layer"), *size_aggs))
        return union_all(layer_stats)

    def layer_sizes(self) -> DataFrame:
        """Return ``file_sizes`` with each layer's row count, which requires a scan of the raw text."""
        serving = self.spark.read.schema("revenue decimal(22,2)").parquet(
            *map(self._mart_path, marts.MARTS)
        )
        layers = {
            "raw": self.raw.read(),
            "curated": self.curated.read(),
            "serving": serving,
        }
        sizes = union_all([row_counts(layers, "layer"), self.file_sizes()])
        return roll_up(sizes, ["layer"], ["row_count", "file_count", "total_bytes"])

    def _mart_path(self, name: str) -> str:
        return f"{self.root}/serving/orders/{name}"


def run_lake(
    spark: SparkSession,
    root: str,
    days: Collection[date],
    arriving: DataFrame | None = None,
) -> Lake:
    """Run the pipeline for one or more days and republish the marts. The run is idempotent.

    If ``arriving`` is given, its lines for those days are ingested first. Otherwise, existing raw data is reprocessed.
    """
    lake = Lake(spark, root)
    if arriving is not None:
        lake.land(arriving.filter(col("batch_date").isin(list(days))), days)
    lake.curate(lake.raw_lines(days), days)
    lake.update_totals(days)
    run_concurrently(
        spark, [partial(lake.publish, name, lake.totals.read()) for name in marts.MARTS]
    )
    return lake


def run_day(
    spark: SparkSession, root: str, day: date, arriving: DataFrame | None = None
) -> Lake:
    """Add, backfill or overwrite one day. Only that day's events are read, but the marts cover all stored days."""
    return run_lake(spark, root, [day], arriving)
