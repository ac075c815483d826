"""Data lake jobs for the ``order_events`` table."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillbook.plans.lake import events, marts
from tillbook.plans.lake.layers import Lake, batch_dates, run_lake
from tillbook.sources.tables import read_table
from tillbook.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)


def _load_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def _publish(
    mart_name: str, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    totals = marts.event_totals(
        events.curated(events.parse_events(_load_raw_lines(spark, data_dir)))
    )
    return Lake(spark, resolve_output_dir(spark, "lake", out_dir)).publish(
        mart_name, totals
    )


def curate_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw lines into flat events, deduplicate per batch, and return them as stored in the curated layer."""
    lines = _load_raw_lines(spark, data_dir)
    lake = Lake(spark, resolve_output_dir(spark, "lake", out_dir))
    lake.curate(lines, batch_dates(lines))
    return lake.curated.read().drop("line_id")


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines per batch and reason, with the first line ID as an example."""
    rejected = events.rejected(events.parse_events(_load_raw_lines(spark, data_dir)))
    return rejected.groupBy("batch_date", "reject_reason").agg(
        count("*").alias("lines"), F.min("line_id").alias("first_line_id")
    )


def daily_category_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish sales, delivery and return metrics per batch date and category."""
    return _publish("daily_category", spark, data_dir, out_dir)


def warehouse_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish order volume, revenue and completion rate per fulfilment warehouse."""
    return _publish("warehouse_perf", spark, data_dir, out_dir)


def source_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each order source's share of revenue."""
    return _publish("channel_attr", spark, data_dir, out_dir)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Ingest, curate and publish the given days (all by default), and return the batch summary for each."""
    lines = _load_raw_lines(spark, data_dir)
    days = days or batch_dates(lines)
    lake = run_lake(spark, resolve_output_dir(spark, "lake", out_dir), days, lines)
    for stats in lake.file_sizes().collect():
        log.info(
            "%s layer: %d files, %d bytes",
            stats.layer,
            stats.file_count,
            stats.total_bytes,
        )
    return lake.batch_summary(days)


def layer_sizes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the lake from all batches and return each layer's row count, file count and size in bytes."""
    lines = _load_raw_lines(spark, data_dir)
    return run_lake(
        spark, resolve_output_dir(spark, "lake", out_dir), batch_dates(lines), lines
    ).layer_sizes()
