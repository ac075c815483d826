"""Inactivity-based churn: a subscriber has churned when their last order is older than the inactivity threshold."""

from collections.abc import Mapping
from datetime import date
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, rint

from tillbook.functions.arithmetic import (
    HALF_UP,
    cast_money,
    to_exact_decimal,
    flag,
    percent,
    ratio,
    round_denoised,
    rounded_mean,
    rounded_percent,
    rounded_ratio,
)
from tillbook.functions.bands import Bands
from tillbook.functions.dates import DEFAULT_AS_OF, days_before, month_start
from tillbook.functions.windows import trailing_window
from tillbook.operators.ordering import with_ranks

DAYS_PER_MONTH = 30

# Tenure in months.
TENURE_BUCKETS = Bands(
    (-inf, 6, 12, 24, 36, inf),
    ("0-6 months", "7-12 months", "13-24 months", "25-36 months", "36+ months"),
)

# SQL predicates mapped to their weights in a customer's risk score, followed by the tiers for that score.
RISK_RULES = {
    "tenure_months < 12": 0.30,
    "support_calls > 7": 0.25,
    "late_payments > 3": 0.25,
    "plan = 'Basic'": 0.10,
    "complaints_6m > 2": 0.10,
}
RISK_TIERS = Bands((0.3, 0.6, inf), ("Medium Risk", "High Risk"), closed="lower")

SUPPORT_COLUMNS = ("support_calls", "late_payments", "complaints_6m")


def tenure_months(as_of: date) -> Column:
    """Return the unrounded number of 30-day months from ``signup_date`` to ``as_of``."""
    return days_before(as_of, "signup_date") / DAYS_PER_MONTH


def _with_order_history(
    subscribers: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    order_history = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        count_distinct("order_id").alias("total_orders"),
        cast_money(F.sum("order_value")).alias("total_spent"),
        ratio(F.sum("order_value"), count("order_value")).alias("avg_order_value"),
        days_before(as_of, F.max("order_date")).alias("days_since_last_order"),
    )
    return order_history.join(subscribers, "customer_id").withColumn(
        "tenure_months", tenure_months(as_of)
    )


def flag_churned_customers(
    orders: DataFrame,
    subscribers: DataFrame,
    as_of: date = DEFAULT_AS_OF,
    max_inactive_days: int = 90,
) -> DataFrame:
    """Return order history, tenure and a churn flag (inactive over ``max_inactive_days``) per subscriber with orders."""
    profiles = subscribers.select("customer_id", "plan", "region", "signup_date")
    is_inactive = col("days_since_last_order") > max_inactive_days
    return _with_order_history(profiles, orders, as_of).withColumn(
        "is_churned", flag(is_inactive)
    )


def _churn_aggregates(total_alias: str, churned_alias: str) -> list[Column]:
    return [
        count("*").alias(total_alias),
        F.sum("is_churned").alias(churned_alias),
        rounded_percent(F.sum("is_churned"), count("*"), HALF_UP).alias(
            "churn_rate_pct"
        ),
    ]


def churn_by_segment(churn_flags: DataFrame) -> DataFrame:
    """Compute the churn rate, mean lifetime spend and mean tenure per plan and region."""
    tenure_days = rint(col("tenure_months") * DAYS_PER_MONTH).cast("bigint")
    mean_tenure = rounded_ratio(
        F.sum(tenure_days), count("*") * DAYS_PER_MONTH, HALF_UP, places=1
    )
    return churn_flags.groupBy("plan", "region").agg(
        *_churn_aggregates("total_customers", "churned"),
        rounded_mean("total_spent", HALF_UP).alias("avg_cltv"),
        mean_tenure.cast("double").alias("avg_tenure_months"),
    )


def by_tenure(churn_flags: DataFrame, buckets: Bands = TENURE_BUCKETS) -> DataFrame:
    """Compute the churn rate per tenure bucket."""
    return (
        churn_flags.groupBy(buckets.position("tenure_months").alias("bucket_order"))
        .agg(*_churn_aggregates("customers", "churned"))
        .select(buckets.label_at("bucket_order").alias("tenure_bucket"), "*")
    )


def monthly_trend(churn_flags: DataFrame) -> DataFrame:
    """Compute churn by month of last order, with an unweighted three-month rolling average of the unrounded rates."""
    rolling_avg = avg(percent("churned_count", "customers_at_risk")).over(
        trailing_window(3, "month")
    )
    return (
        churn_flags.groupBy(month_start("last_order_date").alias("month"))
        .agg(*_churn_aggregates("customers_at_risk", "churned_count"))
        .withColumn(
            "rolling_3m_churn", round_denoised(rolling_avg, HALF_UP).cast("double")
        )
    )


def rank_at_risk_customers(
    orders: DataFrame,
    subscribers: DataFrame,
    as_of: date = DEFAULT_AS_OF,
    rules: Mapping[str, float] = RISK_RULES,
    tiers: Bands = RISK_TIERS,
) -> DataFrame:
    """Rank customers by rule-based risk score, keeping those with support data whose score falls in a risk tier.

    A rule that evaluates to null contributes 0.
    """
    score = sum(
        flag(expr(condition)) * to_exact_decimal(weight)
        for condition, weight in rules.items()
    )
    scored = _with_order_history(
        subscribers.dropna("all", subset=SUPPORT_COLUMNS), orders, as_of
    ).select(
        "customer_id",
        "plan",
        "region",
        "tenure_months",
        "days_since_last_order",
        "support_calls",
        "late_payments",
        score.cast("decimal(3,2)").alias("churn_score"),
    )
    at_risk = scored.withColumn("risk_segment", tiers.label("churn_score")).dropna(
        subset=["risk_segment"]
    )
    return with_ranks(at_risk, "churn_score", {"risk_rank": []})
