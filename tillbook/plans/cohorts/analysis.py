"""Cohort retention and revenue aggregations. Orders of any status count as activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit, sequence, when

from tillbook.functions.arithmetic import (
    HALF_EVEN,
    HALF_UP,
    cast_money,
    rounded_percent,
)
from tillbook.functions.dates import month_start, calendar_months_between
from tillbook.functions.windows import cumulative_window, partition_window
from tillbook.operators.summaries import pivot_summary


def customer_months(orders: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate orders by customer and ``month``, adding each customer's ``first_month`` and ``last_month``.

    Aggregating by month before partitioning by customer limits skew: even the busiest account has only a few
    dozen rows. Guest orders are grouped under a null ``customer_id``.
    """
    customer_window = partition_window("customer_id")
    return (
        orders.groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(count("*").alias("order_rows"), *aggregates)
        .withColumns(
            {
                "first_month": F.min("month").over(customer_window),
                "last_month": F.max("month").over(customer_window),
            }
        )
    )


def _first_order_cohort_keys() -> list[Column]:
    cohort_age = calendar_months_between("month", "first_month")
    return [
        col("first_month").alias("cohort_month"),
        cohort_age.alias("months_since_signup"),
    ]


def _at_month_zero(value_col: str, age_col: str, cohort_col: str) -> Column:
    return F.max(when(col(age_col) == 0, col(value_col))).over(
        partition_window(cohort_col)
    )


def first_order_retention(orders: DataFrame) -> DataFrame:
    """Compute active customers and retention rate by first-order month and months since the first order."""
    return (
        customer_months(orders.dropna(subset=["customer_id"]))
        .groupBy(*_first_order_cohort_keys())
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            _at_month_zero("active_users", "months_since_signup", "cohort_month"),
        )
        .withColumn(
            "retention_rate_pct",
            rounded_percent("active_users", "cohort_users", HALF_UP),
        )
    )


def approx_first_order_retention(orders: DataFrame) -> DataFrame:
    """Compute ``first_order_retention`` using bitmaps, for tables too large to shuffle by customer and month.

    Each customer's active months are packed into 64-bit bitmaps, so only about one row per customer is shuffled.
    Any date range is supported, and no customer sets or sketches are needed. Exact cohort sizes require these
    shuffles anyway, after which summing the bits is cheaper than a sketch and has no approximation error.
    """
    month_index_sql = "(year(order_date) * 12 + month(order_date) - 1)"
    bitmaps = (
        orders.dropna(subset=["customer_id"])
        .groupBy("customer_id", expr(f"{month_index_sql} & -64 AS base"))
        .agg(expr(f"bit_or(shiftleft(1L, {month_index_sql} & 63)) AS bits"))
        .withColumn("lowest", expr("nvl(bit_count(~bits & try_subtract(bits, 1)), 63)"))
        .withColumn(
            "first",
            F.min(col("base") + col("lowest")).over(partition_window("customer_id")),
        )
    )
    bitmap_counts = bitmaps.groupBy("first", "base", "lowest", "bits").agg(
        count("*").alias("customers")
    )
    cohort_month = expr("add_months(DATE '0001-01-01', first - 12) AS cohort_month")
    return (
        bitmap_counts.withColumn("bit", explode(sequence("lowest", lit(63))))
        .filter("getbit(bits, bit) = 1")
        .groupBy(cohort_month, expr("base + bit - first AS months_since_signup"))
        .agg(F.sum("customers").alias("approx_active_users"))
        .withColumn(
            "cohort_users",
            _at_month_zero(
                "approx_active_users", "months_since_signup", "cohort_month"
            ),
        )
        .select(
            "cohort_month", "months_since_signup", "cohort_users", "approx_active_users"
        )
        .withColumn(
            "retention_rate_pct",
            rounded_percent("approx_active_users", "cohort_users", HALF_UP),
        )
    )


def first_order_revenue(orders: DataFrame) -> DataFrame:
    """Compute monthly and cumulative billed revenue by first-order month and months since the first order."""
    running_window = cumulative_window("months_since_signup", by=["cohort_month"])
    return (
        customer_months(
            orders.dropna(subset=["customer_id"]), F.sum("order_value").alias("billed")
        )
        .groupBy(*_first_order_cohort_keys())
        .agg(cast_money(F.sum("billed")).alias("cohort_revenue"))
        .withColumn(
            "cumulative_revenue",
            cast_money(F.sum("cohort_revenue").over(running_window)),
        )
    )


def signup_retention(subscribers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute subscriber retention by signup month and months since signup, plus the mean across cohorts.

    Orders before signup are excluded. Cohort size is the number of subscribers who ordered in their signup month,
    so retention can exceed 100% and is null for cohorts with no orders in that month.
    """
    # A month is active if its last order is on or after the signup date, so the join needs only one row per
    # customer and month.
    last_order = F.max("order_date").alias("last_order")
    active_months = orders.groupBy("customer_id", month_start("order_date")).agg(
        last_order
    )
    cohort_age = calendar_months_between("last_order", "signup_date")
    return (
        active_months.join(subscribers, "customer_id")
        .filter(col("last_order") >= col("signup_date"))
        .groupBy(
            month_start("signup_date").alias("cohort"), cohort_age.alias("months_since")
        )
        .agg(count("*").alias("users"))
        .withColumn("cohort_size", _at_month_zero("users", "months_since", "cohort"))
        .withColumn(
            "retention_pct",
            rounded_percent("users", "cohort_size", HALF_EVEN, places=1),
        )
        .withColumn(
            "avg_retention_pct",
            avg("retention_pct").over(partition_window("months_since")),
        )
    )


def retention_matrix(retention: DataFrame) -> DataFrame:
    """Pivot the output of ``signup_retention`` to one row per cohort and one column per month since signup."""
    return pivot_summary(retention, "cohort", "months_since", "retention_pct")


def cohort_sizes(retention: DataFrame) -> DataFrame:
    return retention.select("cohort", "cohort_size").distinct()


def mean_retention_curve(retention: DataFrame) -> DataFrame:
    """Compute mean retention and the number of contributing cohorts for each month since signup."""
    return retention.groupBy("months_since").agg(
        count("retention_pct").alias("cohorts"),
        avg("retention_pct").alias("avg_retention_pct"),
    )
