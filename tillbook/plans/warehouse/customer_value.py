"""Customer lifetime value and RFM segmentation, excluding returned and cancelled sales lines."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc_nulls_last,
    flatten,
    percentile_approx,
    when,
)

from tillbook.functions.arithmetic import (
    HALF_UP,
    cast_money,
    flag,
    rounded_mean,
    rounded_ratio,
)
from tillbook.functions.dates import DEFAULT_AS_OF, month_start
from tillbook.operators.layout import (
    TASK_COLUMN,
    repartition_by_keys,
    estimate_task_count,
)
from tillbook.operators.ordering import with_ntile
from tillbook.plans.warehouse.analytics import NOT_RETURNED_OR_CANCELLED
from tillbook.sources.workspace import materialize

# Minimum order count and spend for each segment, highest tier first. Other customers are 'New' if they
# ordered within RECENCY_THRESHOLD_DAYS, otherwise 'At Risk'.
SEGMENT_THRESHOLDS = {
    "Champion": (10, 50_000),
    "Loyal": (5, 20_000),
    "Potential": (3, 5_000),
}
RECENCY_THRESHOLD_DAYS = 90


def compute_lifetime_values(
    sales: DataFrame, customers: DataFrame, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return order count, spend and RFM segment per known customer, city and region.

    Aggregation runs in two stages, with the task count scaled to the table sizes. The first stage partitions by
    customer and order, which mitigates skew from frequent customers and keeps distinct order counts additive.
    """
    segment_cases = [
        when(
            (col("total_orders") >= min_orders) & (col("total_spent") >= min_spend),
            segment,
        )
        for segment, (min_orders, min_spend) in SEGMENT_THRESHOLDS.items()
    ]
    recency_segment = when(
        col("last_order") >= as_of - timedelta(RECENCY_THRESHOLD_DAYS), "New"
    ).otherwise("At Risk")
    group_keys = ["customer_id", "city", "region"]
    default_parallelism = sales.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        estimate_task_count(sales), estimate_task_count(customers), default_parallelism
    )
    partial_aggregates = (
        repartition_by_keys(
            sales.filter(NOT_RETURNED_OR_CANCELLED),
            ["customer_id", "order_id"],
            num_tasks,
        )
        .groupBy(TASK_COLUMN, *group_keys)
        .agg(
            count_distinct("order_id").alias("orders"),
            F.sum("net_revenue").alias("spent"),
            collect_set(month_start("order_date")).alias("months"),
            F.max("order_date").alias("last_order"),
        )
    )
    return (
        partial_aggregates.repartition(num_tasks, "customer_id")
        .groupBy(*group_keys)
        .agg(
            F.sum("orders").alias("total_orders"),
            cast_money(F.sum("spent")).alias("total_spent"),
            array_size(array_distinct(flatten(collect_set("months"))))
            .cast("long")
            .alias("active_months"),
            F.max("last_order").alias("last_order"),
        )
        .join(
            customers.select("customer_id")
            .distinct()
            .repartition(num_tasks, "customer_id"),
            "customer_id",
            "left_semi",
        )
        .select(
            "*",
            rounded_ratio("total_spent", "active_months", HALF_UP).alias(
                "avg_monthly_spend"
            ),
            coalesce(*segment_cases, recency_segment).alias("rfm_segment"),
        )
        .drop("last_order")
    )


def compute_lifespans(sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Return first and last purchase dates, lifespan and average line value per known customer, city and region.

    Name, segment and signup date come from the customer's current version in ``dim_customer``.
    """
    purchases = (
        sales.filter(NOT_RETURNED_OR_CANCELLED)
        .groupBy("customer_id", "city", "region")
        .agg(
            F.min("order_date").alias("first_purchase"),
            F.max("order_date").alias("last_purchase"),
            datediff(F.max("order_date"), F.min("order_date")).alias(
                "customer_lifespan_days"
            ),
            rounded_mean("net_revenue", HALF_UP).alias("avg_order_value"),
        )
    )
    customers = dim_customer.filter("is_current").selectExpr(
        "customer_id", "name AS customer_name", "segment", "signup_date"
    )
    group_keys = purchases.columns[:3]
    metrics = purchases.columns[3:]
    return purchases.join(customers, "customer_id").select(
        *group_keys, "customer_name", "segment", "signup_date", *metrics
    )


def summarize_segments(lifetime_values: DataFrame) -> DataFrame:
    """Return customer count, average spend, average orders and revenue per ``compute_lifetime_values`` segment."""
    return lifetime_values.groupBy("rfm_segment").agg(
        count("*").alias("customer_count"),
        rounded_mean("total_spent", HALF_UP).alias("avg_cltv"),
        rounded_mean("total_orders", HALF_UP, places=1)
        .cast("double")
        .alias("avg_orders"),
        cast_money(F.sum("total_spent")).alias("segment_revenue"),
    )


def assign_spend_quartiles(lifetime_values: DataFrame) -> DataFrame:
    """Split the output of ``compute_lifetime_values`` into equal-sized quartiles; quartile 1 has the highest spend."""
    sort_keys = [
        desc_nulls_last("total_spent"),
        "customer_id",
        asc_nulls_last("city"),
        asc_nulls_last("region"),
    ]
    with_quartiles = with_ntile(lifetime_values, sort_keys, 4, "spend_quartile")
    return with_quartiles.select(
        *lifetime_values.drop("rfm_segment").columns, "spend_quartile", "rfm_segment"
    )


def assign_approx_spend_quartiles(
    sales: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Return each customer's exact spend and a quartile based on approximate percentiles, avoiding a global sort.

    Equal totals share a quartile, and each cutoff has a relative rank error of at most ``1 / accuracy``.
    """
    spend = cast_money(F.sum("net_revenue")).alias("total_spent")
    totals = materialize(
        sales.filter(NOT_RETURNED_OR_CANCELLED)
        .dropna(subset=["unit_price"])
        .groupBy("customer_id")
        .agg(spend)
    )
    total_spent = col("total_spent").cast("double")
    cutoffs = totals.agg(
        percentile_approx(total_spent, [0.25, 0.5, 0.75], accuracy)
    ).scalar()
    quartile = 1 + sum(flag(total_spent <= col("cuts")[i]) for i in range(3))
    return totals.withColumn("cuts", cutoffs).select(
        *totals.columns, quartile.alias("spend_quartile")
    )
