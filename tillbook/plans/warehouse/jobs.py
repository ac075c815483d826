"""Warehouse load, validation and analytics jobs over ``order_lines``, ``customer_records`` and ``product_records``."""

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tillbook.functions.dates import DEFAULT_AS_OF
from tillbook.operators.joins import with_unknown_key
from tillbook.operators.keys import (
    check_foreign_key,
    require_checks_passed,
    check_unique_key,
)
from tillbook.operators.summaries import union_all
from tillbook.plans.etl.cleaning import clean_products
from tillbook.plans.warehouse import analytics, customer_value
from tillbook.plans.warehouse.dimensions import (
    DIM_CUSTOMER_SCD2_SPEC,
    parse_signup_date,
)
from tillbook.plans.warehouse.sales import build_sales_lines
from tillbook.plans.warehouse.snapshot import (
    NATURAL_GRAIN,
    MonthlySnapshot,
    filter_by_months,
)
from tillbook.plans.warehouse.star import ORDER_DETAIL_COLUMNS, StarSchema
from tillbook.sources import views
from tillbook.sources.stored import VersionedTable
from tillbook.sources.tables import read_table, read_tables
from tillbook.sources.workspace import resolve_output_dir

SOURCE_TABLES = ("order_lines", "customer_records", "product_records")

# Expected source constraints: a unique key per table, and foreign keys as (child, column, parent).
SOURCE_KEYS = {
    "shop_orders": "order_id",
    "order_lines": "order_line_id",
    "customer_records": "customer_id",
    "product_records": "product_id",
}
SOURCE_FOREIGN_KEYS = (
    ("order_lines", "order_id", "shop_orders"),
    ("order_lines", "customer_id", "customer_records"),
    ("order_lines", "product_id", "product_records"),
    ("shop_orders", "customer_id", "customer_records"),
)


def _resolve_warehouse_root(spark: SparkSession, out_dir: str | None) -> str:
    return resolve_output_dir(spark, "warehouse", out_dir)


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_sales_lines(read_table(spark, data_dir, "order_lines"))


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_products(read_table(spark, data_dir, "product_records"))


def _compute_lifetime_values(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    customers = read_table(spark, data_dir, "customer_records")
    return customer_value.compute_lifetime_values(
        _read_sales(spark, data_dir), customers, as_of
    )


def _write_and_publish(
    view_name: str, df: DataFrame, out_dir: str | None, database: str | None
) -> DataFrame:
    """Write an analysis of the source data to its own directory, publish it as a view and return the stored table."""
    spark = df.sparkSession
    table = VersionedTable(
        spark,
        resolve_output_dir(spark, view_name, out_dir),
        df.schema.toNullable().toDDL(),
    )
    table.replace(df)
    views.publish(
        spark, table.path, {view_name: views.build_table_query(table)}, database
    )
    return table.read()


def check_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-load check: count duplicates of each source table's expected unique key."""
    tables = {name: read_table(spark, data_dir, name) for name in SOURCE_KEYS}
    return union_all(
        [
            check_unique_key(tables[name], name, [key])
            for name, key in SOURCE_KEYS.items()
        ]
    )


def check_feed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-load check: count orphan rows that reference a missing order, customer or product."""
    tables = {name: read_table(spark, data_dir, name) for name in SOURCE_KEYS}
    checks = [
        check_foreign_key(tables[child], child, key, tables[parent], parent)
        for child, key, parent in SOURCE_FOREIGN_KEYS
    ]
    return union_all(checks)


def build_date_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fiscal_start_month: int = 1,
) -> DataFrame:
    """Write and return a date dimension that covers all sales and spans at least five full years."""
    star = StarSchema(
        spark, _resolve_warehouse_root(spark, out_dir), fiscal_start_month
    )
    star.dimensions.extend_calendar(read_table(spark, data_dir, "order_lines"))
    star.publish_views()
    return star.dimensions.date.read()


def build_customer_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 customer dimension, used for point-in-time joins with sales."""
    star = StarSchema(spark, _resolve_warehouse_root(spark, out_dir))
    star.load_customers(read_table(spark, data_dir, "customer_records"))
    star.publish_views()
    return star.dimensions.customer.read().drop("signup_date")


def load_sales_fact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
    fiscal_start_month: int = 1,
) -> DataFrame:
    """Load the dimensions and the sales fact; return each accepted line with its keys and measures."""
    star = StarSchema(
        spark, _resolve_warehouse_root(spark, out_dir), fiscal_start_month
    )
    lines, customers, products = read_tables(spark, data_dir, *SOURCE_TABLES)
    star.load_dimensions(lines, customers, products)
    star.load_sales(lines, run_id or uuid.uuid4().hex)
    star.publish_views()
    excluded_columns = [
        "sales_sk",
        "unit_price",
        "discount_pct",
        "etl_batch_id",
        "inserted_at",
        *ORDER_DETAIL_COLUMNS,
        "order_found",
    ]
    facts = star.fact.read().drop(*excluded_columns)
    return facts.withColumn(
        "profit_margin_pct", col("profit_margin_pct").cast("double")
    )


def backfill_order_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the sales fact with details from the order export, loading the fact first if it does not exist."""
    star = StarSchema(spark, _resolve_warehouse_root(spark, out_dir))
    if not star.fact.exists():
        lines, customers, products = read_tables(spark, data_dir, *SOURCE_TABLES)
        star.load_dimensions(lines, customers, products)
        star.load_sales(lines, uuid.uuid4().hex)
    star.backfill_orders(read_table(spark, data_dir, "shop_orders"))
    star.publish_views()
    line_columns = ["net_revenue", "is_returned", "is_cancelled"]
    return star.fact.read().select(
        "order_line_id",
        "order_id",
        "date_key",
        *ORDER_DETAIL_COLUMNS,
        "order_found",
        *line_columns
    )


def refresh_monthly_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Refresh and validate the monthly sales snapshot for ``months`` (default: all); return the full table."""
    lines, customers, products = read_tables(spark, data_dir, *SOURCE_TABLES)
    flagged_lines = with_unknown_key(
        filter_by_months(lines, months),
        {"customer_id": customers, "product_id": products},
    )
    snapshot = MonthlySnapshot(
        spark, resolve_output_dir(spark, "snapshot", out_dir), NATURAL_GRAIN
    )
    previous_version = snapshot.table.latest().version
    snapshot.refresh(
        build_sales_lines(flagged_lines.filter(isnull("unknown_key"))), months
    )
    require_checks_passed(
        snapshot.grain_check(snapshot.table.changes_since(previous_version).touched)
    )
    return snapshot.table.read().drop("agg_sk", "refreshed_at")


def load_star_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
    fiscal_start_month: int = 1,
    database: str | None = None,
) -> DataFrame:
    """Run an initial or incremental star schema load, validate and publish it; return each table's row count."""
    star = StarSchema(
        spark, _resolve_warehouse_root(spark, out_dir), fiscal_start_month
    )
    star.load(
        *read_tables(spark, data_dir, *SOURCE_TABLES),
        batch_id=run_id or uuid.uuid4().hex,
        database=database
    )
    return star.row_counts()


def monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish monthly and YTD revenue, excluding returns and cancellations, as view ``vw_feed_monthly_revenue``."""
    return _write_and_publish(
        "vw_feed_monthly_revenue",
        analytics.monthly_revenue(_read_sales(spark, data_dir)),
        out_dir,
        database,
    )


def product_performance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """What each product of the feed sells and earns, ranked; published as view ``vw_feed_product_performance``."""
    ranked = analytics.product_performance(
        _read_sales(spark, data_dir), _read_products(spark, data_dir)
    )
    return _write_and_publish("vw_feed_product_performance", ranked, out_dir, database)


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue, with revenue share and running total."""
    return analytics.rank_categories(
        _read_sales(spark, data_dir), _read_products(spark, data_dir)
    )


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year revenue growth per category."""
    return analytics.compute_category_growth(
        _read_sales(spark, data_dir), _read_products(spark, data_dir)
    )


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue with a three-month rolling average and month-over-month growth."""
    return analytics.compute_rolling_revenue(_read_sales(spark, data_dir))


def geo_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by revenue within each region."""
    return analytics.compute_geo_revenue(_read_sales(spark, data_dir))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per month and region without shuffling IDs."""
    return analytics.estimate_monthly_customers(
        read_table(spark, data_dir, "order_lines")
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize customer count and spend per RFM segment (Champion, Loyal, Potential, New, At Risk)."""
    return customer_value.summarize_segments(
        _compute_lifetime_values(spark, data_dir, as_of)
    )


def customer_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from first to last purchase and the average line value per customer and location."""
    versions = DIM_CUSTOMER_SCD2_SPEC.versions(
        parse_signup_date(read_table(spark, data_dir, "customer_records"))
    )
    return customer_value.compute_lifespans(_read_sales(spark, data_dir), versions)


def spend_quartiles(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute lifetime value per customer and location, with exact spend quartile and RFM segment."""
    return customer_value.assign_spend_quartiles(
        _compute_lifetime_values(spark, data_dir, as_of)
    )


def approx_spend_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend and quartile, using approximate percentiles to avoid a global sort."""
    return customer_value.assign_approx_spend_quartiles(_read_sales(spark, data_dir))
