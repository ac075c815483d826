"""Jobs that clean and load ``customer_records``, ``shop_orders`` and ``product_records``."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tillbook.functions.dates import DEFAULT_AS_OF
from tillbook.plans.etl import cleaning, feeds
from tillbook.plans.etl.load import run_load
from tillbook.sources.files import read_csv, write_csv
from tillbook.sources.tables import read_table
from tillbook.sources.workspace import resolve_output_dir, generate_run_path


def _export_cleaned(feed: feeds.Feed, raw_df: DataFrame, root: str) -> DataFrame:
    path = feed.export_folder(root)
    feed.clean_into(raw_df, lambda cleaned_df: write_csv(cleaned_df, path))
    return read_csv(raw_df.sparkSession, path, feed.clean_schema)


def clean_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Deduplicate and clean customers, export them as CSV, and return the exported rows."""
    raw_df = read_table(spark, data_dir, "customer_records")
    return _export_cleaned(
        feeds.customers(as_of), raw_df, resolve_output_dir(spark, "etl", out_dir)
    )


def clean_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export deduplicated orders with revenue and imputed prices as CSV, and return the exported rows."""
    raw_df = read_table(spark, data_dir, "shop_orders")
    return _export_cleaned(
        feeds.orders(), raw_df, resolve_output_dir(spark, "etl", out_dir)
    )


def clean_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert products from JSON array files to CSV with margins and price tiers, and return the exported rows."""
    feed = feeds.products()
    root = resolve_output_dir(spark, "etl", out_dir)
    source_dir = generate_run_path(f"{root}/raw")
    feed.extract(spark, data_dir, source_dir)
    return _export_cleaned(feed, feed.read(spark, source_dir), root)


def approx_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's unit price, imputing missing values with the approximate median."""
    orders = (
        read_table(spark, data_dir, "shop_orders")
        .select("order_id", "unit_price")
        .dropDuplicates(["order_id"])
    )
    return cleaning.with_filled_price(
        orders.withColumn("was_filled", isnull("unit_price")), approximate=True
    )


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    database: str | None = None,
) -> DataFrame:
    """Extract the three feeds to files, clean and load them with an audit trail; return the validation row."""
    root = resolve_output_dir(spark, "etl", out_dir)
    source_dir = generate_run_path(f"{root}/raw")
    feeds.extract_all(spark, data_dir, source_dir)
    return run_load(
        spark,
        source_dir,
        root,
        run_id or uuid.uuid4().hex,
        feeds.all_feeds(as_of),
        database,
    )
