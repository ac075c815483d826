"""Descriptive statistics comparing subscribers who cancelled their plan with those who were retained."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillbook.functions.arithmetic import flag, zero_if_null, percent
from tillbook.functions.bands import Bands
from tillbook.functions.dates import DEFAULT_AS_OF
from tillbook.operators.distribution import box_plot_statistics, histogram, value_counts
from tillbook.operators.summaries import arg_max, roll_up_by_dimensions
from tillbook.plans.churn.inactivity import tenure_months

# Tenure in months; subscribers outside these ranges are excluded from the tenure breakdown.
TENURE_GROUPS = Bands(
    (0, 6, 12, 24, 36, 60), ("0-6m", "7-12m", "13-24m", "25-36m", "37-60m")
)


def cancelled() -> Column:
    return col("churned") == 1


def _outcome() -> Column:
    return when(cancelled(), "Churned").otherwise("Stayed").alias("outcome")


def rates_by_factor(subscribers: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Compute the cancellation rate overall and by plan, region, number of late payments and tenure."""
    tenure_bucket = TENURE_GROUPS.position(tenure_months(as_of)).alias("tenure")
    group_counts = subscribers.groupBy(
        "plan", "region", "late_payments", tenure_bucket
    ).agg(count("*").alias("customers"), F.sum(flag(cancelled())).alias("churned"))
    dimensions = {
        "overall": lit("all"),
        "plan": "plan",
        "region": "region",
        "late_payments": col("late_payments").cast("string"),
        "tenure": TENURE_GROUPS.label_at("tenure"),
    }
    return (
        roll_up_by_dimensions(group_counts, dimensions, ["customers", "churned"])
        .dropna(subset=["label"])
        .withColumnRenamed("dimension", "driver")
        .withColumn("churn_rate_pct", percent("churned", "customers"))
    )


def findings(rates: DataFrame) -> DataFrame:
    """Summarize ``rates_by_factor`` in one row: overall, Basic and Premium churn, and the highest-churn region."""

    def get_metric(factor: str, label: str, metric: str) -> Column:
        return F.max(
            when((col("driver") == factor) & (col("label") == label), col(metric))
        )

    regional_rate = when(col("driver") == "region", col("churn_rate_pct"))
    return rates.agg(
        zero_if_null(get_metric("overall", "all", "customers")).alias(
            "total_customers"
        ),
        zero_if_null(get_metric("overall", "all", "churned")).alias("churned"),
        get_metric("overall", "all", "churn_rate_pct").alias("churn_rate_pct"),
        get_metric("plan", "Basic", "churn_rate_pct").alias("basic_rate_pct"),
        get_metric("plan", "Premium", "churn_rate_pct").alias("premium_rate_pct"),
        arg_max("label", regional_rate).alias("riskiest_region"),
        F.max(regional_rate).alias("riskiest_region_rate_pct"),
    )


def support_call_distribution(subscribers: DataFrame) -> DataFrame:
    """Compute box plot statistics of support calls for each churn outcome."""
    return box_plot_statistics(
        value_counts(subscribers, "support_calls", [_outcome()]), "outcome"
    ).selectExpr(
        "outcome",
        "n AS customers",
        "double(lowest) AS min_calls",
        "double(q1)",
        "double(median)",
        "double(q3)",
        "double(highest) AS max_calls",
        "outliers",
    )


def charges_histogram(subscribers: DataFrame, num_bins: int = 30) -> DataFrame:
    """Compute a histogram of monthly charges for each churn outcome, with bins spanning that outcome's range."""
    counts = value_counts(subscribers, "monthly_charges", [_outcome()])
    return histogram(counts, "outcome", num_bins).withColumnRenamed("n", "customers")
