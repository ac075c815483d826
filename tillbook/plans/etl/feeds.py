"""Customer, order and product feed definitions: file formats, cleaning functions and export paths."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillbook.functions.dates import DEFAULT_AS_OF
from tillbook.plans.etl import cleaning
from tillbook.session import run_concurrently
from tillbook.sources.files import (
    read_csv,
    read_json_arrays,
    write_csv,
    write_json_arrays,
)
from tillbook.sources.tables import SCHEMAS, read_table
from tillbook.sources.workspace import generate_run_path

log = logging.getLogger(__name__)

CSV_FEEDS = ("customers", "orders")


@dataclass(frozen=True)
class Feed:
    """A file extract of ``input_table``, staged in directory ``name`` and loaded into ``table``."""

    name: str
    input_table: str
    table: str
    clean_schema: str
    clean: Callable[[DataFrame], DataFrame]
    write_files: Callable[[DataFrame, str], None] = write_csv
    read_files: Callable[[SparkSession, str, str], DataFrame] = read_csv

    def extract(self, spark: SparkSession, data_dir: str, source_dir: str) -> None:
        """Extract the input table to ``source_dir`` in this feed's file format."""
        self.write_files(
            read_table(spark, data_dir, self.input_table), f"{source_dir}/{self.name}"
        )

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        return self.read_files(
            spark, f"{source_dir}/{self.name}", SCHEMAS[self.input_table]
        )

    def export_folder(self, root: str) -> str:
        """Return a new directory path for a CSV export of the cleaned rows."""
        return generate_run_path(f"{root}/processed/{self.name}")

    def clean_into(self, raw_df: DataFrame, write: Callable[[DataFrame], None]) -> None:
        """Clean and write the rows, then log the input and output row counts observed during the write."""
        input_metrics = Observation()
        output_metrics = Observation()
        row_count = count("*").alias("rows")
        write(
            self.clean(raw_df.observe(input_metrics, row_count)).observe(
                output_metrics, row_count
            )
        )
        try:
            input_count = input_metrics.get["rows"]
        except Py4JJavaError:
            # Spark prunes the plan upstream of an empty shuffle, which also removes the input observation.
            input_count = raw_df.count()
        log.info(
            "%s: %d rows before cleaning, %d after",
            self.name,
            input_count,
            output_metrics.get["rows"],
        )


def customers(as_of: date = DEFAULT_AS_OF) -> Feed:
    clean = partial(cleaning.clean_customers, as_of=as_of)
    return Feed(
        "customers",
        "customer_records",
        "dim_customers",
        cleaning.CUSTOMERS_SCHEMA,
        clean,
    )


def products() -> Feed:
    schema = cleaning.PRODUCTS_SCHEMA
    clean = cleaning.clean_products
    return Feed(
        "products",
        "product_records",
        "dim_products",
        schema,
        clean,
        write_json_arrays,
        read_json_arrays,
    )


def orders() -> Feed:
    return Feed(
        "orders",
        "shop_orders",
        "fact_orders",
        cleaning.ORDERS_SCHEMA,
        cleaning.clean_orders,
    )


def all_feeds(
    as_of: date = DEFAULT_AS_OF, splittable: Collection[str] = ()
) -> list[Feed]:
    """Return all feed definitions.

    ``splittable`` names the CSV feeds with no multiline values, whose files can therefore be split across tasks.
    """
    if unsupported_feeds := set(splittable) - set(CSV_FEEDS):
        raise ValueError(
            f"only CSV feeds can be split, not {', '.join(sorted(unsupported_feeds))}"
        )
    read_splittable_csv = partial(read_csv, splittable=True)
    feeds = [customers(as_of), products(), orders()]
    return [
        (
            replace(feed, read_files=read_splittable_csv)
            if feed.name in splittable
            else feed
        )
        for feed in feeds
    ]


def extract_all(spark: SparkSession, data_dir: str, source_dir: str) -> None:
    """Extract all input tables to files in a new ``source_dir`` for the load step to read."""
    run_concurrently(
        spark,
        [partial(feed.extract, spark, data_dir, source_dir) for feed in all_feeds()],
    )
