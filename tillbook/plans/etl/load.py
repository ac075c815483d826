"""Load feeds into a target directory, with an audit log that allows interrupted runs to resume."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    lit,
    when,
)

from tillbook.functions.arithmetic import cast_money
from tillbook.plans.etl import feeds
from tillbook.session import run_concurrently
from tillbook.sources import views
from tillbook.sources.files import write_csv
from tillbook.sources.filesystem import FileSystem
from tillbook.sources.stored import VersionedTable

log = logging.getLogger(__name__)

AUDIT_SCHEMA = "run_id string, table_name string, rows bigint, loaded_at timestamp"


class EtlTarget:
    """Manages the three target tables, their CSV exports under ``processed``, and the ``etl_audit`` log."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._audit_path = f"{root}/etl_audit"

    def table(self, feed: feeds.Feed) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.root}/{feed.table}", feed.clean_schema
        )

    def audit_log(self) -> DataFrame:
        """Read the audit log, which has one row per run and loaded table."""
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(*self._audit_folders())

    def publish_views(self, database: str | None = None) -> None:
        """Register SQL views for the audit log and the current versions of the three tables."""
        queries = {
            feed.table: views.build_table_query(self.table(feed))
            for feed in feeds.all_feeds()
        }
        queries["etl_audit"] = views.build_parquet_query(
            self.spark, self._audit_folders(), self.audit_log().schema
        )
        views.publish(self.spark, self.root, queries, database)

    def _audit_folders(self) -> list[str]:
        return [
            f"{self._audit_path}/{name}"
            for name in FileSystem(self.spark, self.root).names_in(self._audit_path)
        ]

    def load(self, feed: feeds.Feed, source_dir: str, run_id: str) -> None:
        """Overwrite a feed's target table, unless it has already been loaded for this ``run_id``.

        The audit row is written last. A run interrupted before then reloads the table on retry, which is safe
        because the overwrite is idempotent.
        """
        if (
            not self.audit_log()
            .filter((col("run_id") == run_id) & (col("table_name") == feed.table))
            .isEmpty()
        ):
            log.info("run %s has already loaded %s", run_id, feed.table)
            return
        table = self.table(feed)
        feed.clean_into(feed.read(self.spark, source_dir), table.replace)
        loaded_df = table.read()
        write_csv(loaded_df, feed.export_folder(self.root))
        audit_entry = loaded_df.agg(
            lit(run_id).alias("run_id"),
            lit(feed.table).alias("table_name"),
            count("*").alias("rows"),
            current_timestamp().alias("loaded_at"),
        )
        # Concurrent Spark jobs cannot safely append to the same directory, so each table has its own.
        audit_entry.write.parquet(f"{self._audit_path}/{feed.table}", mode="append")

    def validation(self) -> DataFrame:
        """Return one row of validation metrics: table row counts, completed revenue and the null price count."""
        return (
            self.table(feeds.orders())
            .read()
            .agg(
                count("*").alias("orders"),
                cast_money(
                    F.sum(when(col("is_completed") == 1, col("net_revenue")))
                ).alias("completed_revenue"),
                count_if(isnull("unit_price")).alias("null_prices"),
            )
            .select(
                self.table(feeds.customers())
                .read()
                .agg(count("*"))
                .scalar()
                .alias("customers"),
                self.table(feeds.products())
                .read()
                .agg(count("*"))
                .scalar()
                .alias("products"),
                "*",
            )
        )


def run_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    run_id: str,
    selected: Sequence[feeds.Feed] | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the ``selected`` feeds (all by default) from their files, publish views and return the validation row.

    All tables remain readable during the load. To resume an interrupted run, call again with the same ``run_id``.
    """
    target = EtlTarget(spark, target_dir)
    run_concurrently(
        spark,
        [
            partial(target.load, feed, source_dir, run_id)
            for feed in selected or feeds.all_feeds()
        ],
    )
    target.publish_views(database)
    return target.validation()
