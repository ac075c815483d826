"""Cleaning rules for the customer, order and product feeds."""

from datetime import date
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, percentile_approx
from pyspark.sql.types import StructType

from tillbook.functions.arithmetic import HALF_EVEN, cast_money, flag, rounded_percent
from tillbook.functions.bands import Bands
from tillbook.functions.dates import (
    DEFAULT_AS_OF,
    days_before,
    month_label,
    quarter_label,
    parse_strict_date,
)
from tillbook.functions.money import apply_discount
from tillbook.functions.text import strip, title_case
from tillbook.operators.dedup import first_per_key
from tillbook.operators.distribution import exact_quantile
from tillbook.sources.workspace import materialize

# Warehouse placeholders for missing email addresses and unknown cities.
MISSING_EMAIL = "no-email@unknown.com"
CITY_REPLACEMENTS = {"Unknown": "Not Specified"}

# Price tiers by list price, and the quantity below which a product is flagged as low stock.
PRICE_TIERS = Bands(
    (0, 100, 500, 1000, inf), ("Budget", "Mid-range", "Premium", "Luxury")
)
LOW_STOCK_THRESHOLD = 20

CUSTOMERS_SCHEMA = """
    customer_id bigint, name string, email string, city string, segment string, signup_date date,
    is_active boolean, credit_limit decimal(12,2), tenure_days int"""
ORDERS_SCHEMA = """
    order_id bigint, customer_id bigint, order_date date, category string, quantity int, unit_price decimal(13,3),
    discount_pct decimal(5,2), status string, warehouse_id string, gross_revenue decimal(22,2),
    net_revenue decimal(22,2), order_month string, order_quarter string, is_completed int, is_returned int"""
PRODUCTS_SCHEMA = """
    product_id bigint, name string, category string, brand string, cost_price decimal(12,2),
    list_price decimal(12,2), stock_qty int, is_active boolean, margin_pct double, price_tier string,
    is_low_stock int"""


def clean_customers(records: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Keep the first record per customer, fill in placeholders, normalize the segment and add tenure in days."""
    return (
        first_per_key(records, ["customer_id"], "record_id")
        .fillna({"email": MISSING_EMAIL})
        .replace(CITY_REPLACEMENTS, subset=["city"])
        .select(
            "customer_id",
            "name",
            "email",
            "city",
            title_case(strip("segment")).alias("segment"),
            parse_strict_date("signup_date").alias("signup_date"),
            "is_active",
            "credit_limit",
        )
        .withColumn("tenure_days", days_before(as_of, "signup_date"))
    )


def with_filled_price(orders: DataFrame, approximate: bool = False) -> DataFrame:
    """Add ``filled_price``: the unit price, with nulls imputed using the median of the non-null prices.

    The exact median requires a shuffle of the distinct prices. The approximate median uses a fixed-size sketch
    with a relative rank error of at most 1/10,000.
    """
    if approximate:
        median = orders.agg(percentile_approx("unit_price", 0.5, 10_000)).scalar()
    else:
        median = lit(exact_quantile(orders, "unit_price", 0.5))
    return orders.withColumn(
        "filled_price", coalesce("unit_price", median).cast("decimal(13,3)")
    )


def clean_orders(orders: DataFrame, approximate_median: bool = False) -> DataFrame:
    """Deduplicate orders, impute missing prices, and add revenue, period and status flag columns.

    Rows with the same ``order_id`` are assumed to be identical. The deduplicated orders are materialized so the
    source is parsed only once for both the median and the result.
    """
    input_cols = [
        name
        for name in StructType.fromDDL(ORDERS_SCHEMA).names
        if name in orders.columns
    ]
    deduped_orders = materialize(
        orders.select(*input_cols).dropDuplicates(["order_id"])
    )
    gross_revenue = cast_money(HALF_EVEN(col("quantity") * col("filled_price"), 2))
    status = col("status")
    return with_filled_price(deduped_orders, approximate_median).select(
        "order_id",
        "customer_id",
        "order_date",
        "category",
        "quantity",
        col("filled_price").alias("unit_price"),
        "discount_pct",
        "status",
        "warehouse_id",
        gross_revenue.alias("gross_revenue"),
        apply_discount(gross_revenue, "discount_pct", HALF_EVEN).alias("net_revenue"),
        month_label("order_date").alias("order_month"),
        quarter_label("order_date").alias("order_quarter"),
        flag(status == "Completed").alias("is_completed"),
        flag(status == "Returned").alias("is_returned"),
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Deduplicate products and add the margin, price tier and low-stock flag.

    Rows with the same ``product_id`` are assumed to be identical.
    """
    return products.dropDuplicates(["product_id"]).withColumns(
        {
            "margin_pct": rounded_percent(
                col("list_price") - col("cost_price"), "list_price", HALF_EVEN
            ),
            "price_tier": PRICE_TIERS.label("list_price"),
            "is_low_stock": flag(col("stock_qty") < LOW_STOCK_THRESHOLD),
        }
    )
