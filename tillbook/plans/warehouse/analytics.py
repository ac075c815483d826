"""Analytics on sales lines, from ``StarSchema.sales`` or from ``build_sales_lines`` applied to the raw feed.

``products`` has one row per product. Each analysis documents its status filter; lines with a null in a filtered
flag are excluded. Sums and averages ignore nulls, and ``avg_order_value`` is averaged per line, not per order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    month,
    when,
    year,
)

from tillbook.functions.arithmetic import (
    HALF_UP,
    cast_money,
    growth_percent,
    rounded_mean,
    rounded_percent,
    rounded_ratio,
)
from tillbook.functions.dates import month_name, month_start
from tillbook.functions.windows import (
    previous,
    rank_descending,
    cumulative_window,
    trailing_window,
    partition_window,
)
from tillbook.operators.joins import lookup
from tillbook.operators.ordering import with_ranks

NOT_RETURNED = "is_returned = 0"
NOT_CANCELLED = "is_cancelled = 0"
NOT_RETURNED_OR_CANCELLED = f"{NOT_RETURNED} AND {NOT_CANCELLED}"

PRODUCT_PERFORMANCE_SCHEMA = """
    category string, product_name string, brand string, price_tier string, units_sold bigint,
    total_revenue decimal(22,2), total_profit decimal(22,2), avg_margin_pct double, revenue_rank bigint,
    rank_in_category bigint"""


def _total(column: str, alias: str) -> Column:
    return cast_money(F.sum(column)).alias(alias)


def _revenue_share_pct(revenue_column: str, *partition_by: str) -> Column:
    return rounded_percent(
        revenue_column,
        F.sum(revenue_column).over(partition_window(*partition_by)),
        HALF_UP,
    )


def _order_month() -> Column:
    return month_start("order_date").alias("month")


def _month_columns() -> list[Column]:
    extractors = {"year": year, "month_number": month, "month_name": month_name}
    return [extract("month").alias(name) for name, extract in extractors.items()]


def _add_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    return lookup(sales, products.select("product_id", "category"), ["product_id"])


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Return monthly revenue, profit, orders, customers and YTD revenue, excluding returned and cancelled lines."""
    return sales.sparkSession.sql(build_monthly_revenue_query("{sales}"), sales=sales)


def build_monthly_revenue_query(sales: str) -> str:
    """Build the Spark SQL query for ``monthly_revenue`` over a relation. It can also be published as a view."""
    return f"""
        SELECT year(month) AS year, month(month) AS month_number, date_format(month, 'MMMM') AS month_name,
               concat('Q', string(quarter(month))) AS quarter_name, net_revenue, gross_profit, total_orders,
               unique_customers, round(try_divide(net_revenue, priced), 2)::decimal(22,2) AS avg_order_value,
               (sum(net_revenue) OVER (PARTITION BY year(month) ORDER BY month))::decimal(22,2) AS ytd_revenue
        FROM (SELECT trunc(order_date, 'month') AS month, sum(net_revenue)::decimal(22,2) AS net_revenue,
                     sum(gross_profit)::decimal(22,2) AS gross_profit, count(DISTINCT order_id) AS total_orders,
                     count(DISTINCT customer_id) AS unique_customers, count(net_revenue)::decimal(22,2) AS priced
              FROM {sales} WHERE {NOT_RETURNED_OR_CANCELLED} GROUP BY trunc(order_date, 'month'))"""


def compute_rolling_revenue(sales: DataFrame, months: int = 3) -> DataFrame:
    """Return monthly revenue with its moving average and growth over the previous row, excluding cancelled lines."""
    window = trailing_window(months, "month")
    prev_revenue = previous("monthly_revenue", "month")
    rolling_avg = rounded_ratio(
        F.sum("monthly_revenue").over(window),
        count("monthly_revenue").over(window),
        HALF_UP,
    )
    return (
        sales.filter(NOT_CANCELLED)
        .groupBy(_order_month())
        .agg(_total("net_revenue", "monthly_revenue"))
        .select(
            *_month_columns(),
            "monthly_revenue",
            rolling_avg.alias(f"rolling_{months}m_avg"),
            prev_revenue.alias("prev_month_revenue"),
            growth_percent("monthly_revenue", prev_revenue, HALF_UP).alias(
                "mom_growth_pct"
            ),
        )
    )


def product_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return units, revenue, profit and average margin per product, ranked by revenue overall and within category.

    Returned lines are excluded. Products with the same category, name, brand and price tier are grouped together.
    """
    product_totals = (
        sales.filter(NOT_RETURNED)
        .groupBy("product_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (
                    "quantity",
                    "net_revenue",
                    "gross_profit",
                    "profit_margin_pct",
                )
            ),
            count("profit_margin_pct").alias("margins"),
        )
    )
    listing_totals = (
        product_totals.join(products, "product_id")
        .groupBy("category", col("name").alias("product_name"), "brand", "price_tier")
        .agg(
            F.sum("quantity").alias("units_sold"),
            _total("net_revenue", "total_revenue"),
            _total("gross_profit", "total_profit"),
            rounded_ratio(F.sum("profit_margin_pct"), F.sum("margins"), HALF_UP)
            .cast("double")
            .alias("avg_margin_pct"),
        )
    )
    return with_ranks(
        listing_totals,
        "total_revenue",
        {"revenue_rank": [], "rank_in_category": ["category"]},
    )


def rank_categories(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rank categories by revenue, with revenue share and running total, excluding returned and cancelled lines."""
    running_total_window = cumulative_window(
        desc_nulls_last("category_revenue"), asc_nulls_last("category")
    )
    return (
        _add_category(sales.filter(NOT_RETURNED_OR_CANCELLED), products)
        .groupBy("category")
        .agg(
            _total("net_revenue", "category_revenue"),
            count_distinct("order_id").alias("order_count"),
            count_distinct("customer_id").alias("unique_customers"),
            rounded_mean("profit_margin_pct", HALF_UP)
            .cast("double")
            .alias("avg_margin"),
        )
        .select(
            "*",
            rank_descending("category_revenue").alias("revenue_rank"),
            _revenue_share_pct("category_revenue").alias("revenue_share_pct"),
            cast_money(F.sum("category_revenue").over(running_total_window)).alias(
                "running_total"
            ),
        )
    )


def compute_category_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue and year-over-year growth per category and calendar year, excluding returned lines.

    Uncategorized products do not form a real category, so their prior-year revenue and growth are null.
    """
    prev_year_window = (
        Window.partitionBy("category").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        _add_category(sales.filter(NOT_RETURNED), products)
        .groupBy(year("order_date").alias("year"), "category")
        .agg(
            _total("net_revenue", "current_revenue"),
            count_distinct("order_id").alias("current_orders"),
        )
        .withColumn(
            "prev_revenue",
            when(
                isnotnull("category"), first("current_revenue").over(prev_year_window)
            ),
        )
        .select(
            "year",
            "category",
            "current_revenue",
            "prev_revenue",
            growth_percent("current_revenue", "prev_revenue", HALF_UP).alias(
                "yoy_growth_pct"
            ),
            "current_orders",
            rounded_ratio("current_revenue", "current_orders", HALF_UP).alias(
                "revenue_per_order"
            ),
        )
    )


def compute_geo_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue and profit per city, with rank and share within the region, excluding cancelled lines."""
    return (
        sales.filter(NOT_CANCELLED)
        .dropna(subset=["city"])
        .groupBy("region", "state", "city")
        .agg(
            count_distinct("order_id").alias("total_orders"),
            count_distinct("customer_id").alias("unique_customers"),
            _total("net_revenue", "total_revenue"),
            rounded_mean("net_revenue", HALF_UP).alias("avg_order_value"),
            _total("gross_profit", "total_profit"),
        )
        .select(
            "*",
            rank_descending("total_revenue", by=["region"]).alias("rank_in_region"),
            _revenue_share_pct("total_revenue", "region").alias(
                "pct_of_region_revenue"
            ),
        )
    )


def estimate_monthly_customers(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate distinct orders and customers per month and region, excluding returned and cancelled lines.

    Only HyperLogLog sketches are shuffled. Year-to-date customer counts come from the union of the monthly sketches.
    """
    ytd_window = cumulative_window("month", by=["region", year("month")])
    return (
        sales.filter(NOT_RETURNED_OR_CANCELLED)
        .groupBy(_order_month(), "region")
        .agg(
            count("*").alias("lines"),
            hll_sketch_estimate(hll_sketch_agg("order_id", lg_config_k)).alias(
                "approx_orders"
            ),
            hll_sketch_agg("customer_id", lg_config_k).alias("customers"),
        )
        .select(
            "*",
            hll_sketch_estimate("customers").alias("approx_customers"),
            hll_sketch_estimate(hll_union_agg("customers").over(ytd_window)).alias(
                "approx_ytd_customers"
            ),
        )
        .drop("customers")
    )
