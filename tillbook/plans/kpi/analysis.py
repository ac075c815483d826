"""Revenue growth, customer acquisition and churn, product ranking and net promoter score (NPS)."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    isnotnull,
    lit,
    nullifzero,
    size,
    struct,
    when,
    year,
)

from tillbook.functions.arithmetic import (
    HALF_UP,
    cast_money,
    growth_percent,
    zero_if_null,
    decimal_ratio,
    ratio,
    rounded_percent,
)
from tillbook.functions.dates import DEFAULT_AS_OF, month_start
from tillbook.functions.money import line_total
from tillbook.functions.windows import previous, cumulative_window, trailing_window
from tillbook.operators.joins import lookup
from tillbook.operators.ordering import with_ranks
from tillbook.plans.cohorts.analysis import customer_months
from tillbook.sources.workspace import materialize

COMPLETED = "Completed"

# NPS categories: promoters score 9 or more and passives 7-8. Any other response, including null, is a detractor.
PROMOTER_MIN_SCORE = 9
PASSIVE_MIN_SCORE = 7


def lag_calendar_months(column: str, months: int) -> Column:
    """Lag ``column`` by ``months`` calendar months, returning null if that month has no row."""
    month_window = Window.orderBy(year("month") * 12 + F.month("month"))
    return first(column).over(month_window.rangeBetween(-months, -months))


def revenue_growth(orders: DataFrame, calendar: bool = False) -> DataFrame:
    """Compute monthly completed revenue, its running total, and month-over-month and year-over-year growth.

    By default, growth uses lags of 1 and 12 rows, which shifts the comparison if a month has no sales.
    With ``calendar``, the lags are calendar months and growth against a missing month is null.
    """

    def lag_revenue(months: int) -> Column:
        return (
            lag_calendar_months("revenue", months)
            if calendar
            else previous("revenue", "month", months)
        )

    return (
        orders.filter(col("status") == COMPLETED)
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            cast_money(F.sum("order_value")).alias("revenue"),
            ratio(F.sum("order_value"), count("order_value")).alias("avg_order_value"),
            count_distinct("order_id").alias("total_orders"),
            count_distinct("customer_id").alias("unique_customers"),
        )
        .select(
            "*",
            cast_money(F.sum("revenue").over(cumulative_window("month"))).alias(
                "cumulative_revenue"
            ),
            lag_revenue(1).alias("prev_month_revenue"),
            growth_percent("revenue", lag_revenue(1), HALF_UP).alias("mom_growth_pct"),
            growth_percent("revenue", lag_revenue(12), HALF_UP).alias("yoy_growth_pct"),
        )
    )


def monthly_activity(orders: DataFrame) -> DataFrame:
    """Aggregate completed ``revenue``, its ``valued_orders`` count and customer counts for each month with orders.

    ``active`` customers ordered in the month, ``new`` customers ordered for the first time, and ``lost``
    customers placed their final order in the previous calendar month.
    """
    completed_value = when(col("status") == COMPLETED, col("order_value"))
    has_customer_id = isnotnull("customer_id")
    month = col("month")
    sales_aggs = [
        F.sum(completed_value).alias("revenue"),
        count(completed_value).alias("valued_orders"),
    ]
    return (
        customer_months(orders, *sales_aggs)
        .groupBy("month")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("valued_orders").alias("valued_orders"),
            count("customer_id").alias("active"),
            count_if(has_customer_id & (month == col("first_month"))).alias("new"),
            count_if(has_customer_id & (month == col("last_month"))).alias("final"),
        )
        .withColumn("lost", zero_if_null(lag_calendar_months("final", 1)))
        .drop("final")
    )


def acquisition_and_churn(
    orders: DataFrame, as_of: date = DEFAULT_AS_OF, grace_months: int = 2
) -> DataFrame:
    """Count active, new and churned customers per month, with rates relative to the previous row's active count.

    A customer counts as churned in the month after their final order, unless that order falls within
    ``grace_months`` of the as-of month. The acquisition rate is null for a month without new customers.
    """
    cutoff = add_months(lit(as_of.replace(day=1)), -grace_months)
    churned = when(add_months("month", -1) < cutoff, col("lost")).otherwise(0)
    prev_active = previous("active", "month")
    return monthly_activity(orders).select(
        "month",
        col("active").alias("active_count"),
        col("new").alias("new_customers"),
        churned.alias("churned_customers"),
        rounded_percent(churned, prev_active, HALF_UP).alias("churn_rate_pct"),
        rounded_percent(nullifzero("new"), prev_active, HALF_UP).alias(
            "new_customer_rate_pct"
        ),
    )


def product_sales(
    order_lines: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate completed orders per catalogue product: line count (``units_sold``), pre-discount revenue, profit."""
    completed = orders.filter(col("status") == COMPLETED).select("order_id").distinct()
    sales = (
        lookup(
            order_lines.select("order_id", "product_id", "quantity", "unit_price"),
            completed,
            ["order_id"],
            "left_semi",
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("units_sold"),
            F.sum("quantity").alias("quantity"),
            cast_money(F.sum(line_total("quantity", "unit_price"))).alias(
                "gross_revenue"
            ),
        )
    )
    return sales.join(products.dropDuplicates(["product_id"]), "product_id").select(
        "product_id",
        col("name").alias("product_name"),
        "category",
        "units_sold",
        "gross_revenue",
        cast_money(col("gross_revenue") - line_total("quantity", "cost_price")).alias(
            "gross_profit"
        ),
    )


def top_products(sales: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` rows of ``product_sales`` by revenue, including ties, with margin and category ranks."""
    sales = materialize(
        sales.withColumn("margin", decimal_ratio("gross_profit", "gross_revenue"))
    )

    # Any product that outranks a top-n product is also in the top n, so those n rows determine both revenue ranks.
    top_n = (
        sales.dropna(subset=["gross_revenue"]).orderBy(desc("gross_revenue")).limit(n)
    )
    top_n_array = top_n.agg(collect_list(struct("category", "gross_revenue"))).scalar()
    revenue = col("gross_revenue")
    higher_in_category = F.filter(
        "ahead", lambda other: other["category"].eqNullSafe(col("category"))
    )
    top_n_with_ties = (
        sales.withColumn("leaders", top_n_array)
        .withColumn(
            "ahead",
            F.filter(
                "leaders",
                lambda other: revenue.isNull() | (other["gross_revenue"] > revenue),
            ),
        )
        .filter(size("ahead") < n)
    )
    return with_ranks(
        top_n_with_ties, "margin", {"margin_rank": []}, among=sales
    ).select(
        *sales.drop("margin").columns,
        rounded_percent("gross_profit", "gross_revenue", HALF_UP).alias("margin_pct"),
        (size("ahead") + 1).cast("bigint").alias("revenue_rank"),
        "margin_rank",
        (size(higher_in_category) + 1).cast("bigint").alias("rank_in_category"),
    )


def nps_counts(responses: DataFrame) -> DataFrame:
    """Count responses, promoters and detractors per ``survey_month``."""
    score = col("score")
    return responses.groupBy("survey_month").agg(
        count("*").alias("total_responses"),
        count_if(score >= PROMOTER_MIN_SCORE).alias("promoters"),
        count_if(score.isNull() | (score < PASSIVE_MIN_SCORE)).alias("detractors"),
    )


def nps_monthly(responses: DataFrame) -> DataFrame:
    """Compute monthly NPS and a three-row rolling average of the rounded scores."""
    net_promoters = col("promoters") - col("detractors")
    return (
        nps_counts(responses)
        .withColumn(
            "nps_score",
            rounded_percent(net_promoters, "total_responses", HALF_UP, places=1),
        )
        .withColumn(
            "rolling_3m_nps", avg("nps_score").over(trailing_window(3, "survey_month"))
        )
    )
