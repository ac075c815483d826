"""The monthly KPI table, its threshold bands and summary cards."""

from collections.abc import Collection, Sequence
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, when

from tillbook.functions.arithmetic import (
    HALF_EVEN,
    cast_money,
    zero_if_null,
    percent,
    decimal_ratio,
    ratio,
    round_denoised,
)
from tillbook.functions.bands import Bands
from tillbook.functions.dates import month_start
from tillbook.functions.windows import previous, cumulative_window
from tillbook.operators.summaries import stack_variants
from tillbook.plans.kpi.analysis import COMPLETED, monthly_activity, nps_counts

# Thresholds for monthly churn (percent), the ratio of lifetime value to acquisition cost (CLTV/CAC), and NPS.
CHURN_BANDS = Bands((-inf, 3, 5, inf), ("green", "amber", "red"))
CLTV_CAC_BANDS = Bands((-inf, 2, 3, inf), ("red", "amber", "green"), closed="lower")
GOOD_NPS = 50

CARDS = ("revenue", "new_customers", "aov", "churn_rate", "nps", "cltv_cac")


def monthly_kpis(
    orders: DataFrame, responses: DataFrame, operations: DataFrame
) -> DataFrame:
    """Build the KPI table, with one row for each month that has orders.

    ``churn_rate`` is the percentage of all prior customers whose final order was in the previous month. ``cltv``
    is completed revenue per active customer, a proxy for lifetime value. ``cac`` is ad spend per conversion.
    """
    nps = nps_counts(
        responses.withColumn("survey_month", month_start("survey_month"))
    ).select(
        col("survey_month").alias("month"),
        percent(col("promoters") - col("detractors"), "total_responses").alias("nps"),
    )
    prior_customers = F.sum("new").over(cumulative_window("month")) - col("new")
    sales = monthly_activity(orders).select(
        "month",
        cast_money("revenue").alias("revenue"),
        col("new").alias("new_customers"),
        col("active").alias("active_customers"),
        percent("lost", prior_customers).alias("churn_rate"),
        decimal_ratio("revenue", "valued_orders").cast("double").alias("aov"),
        decimal_ratio("revenue", "active").cast("double").alias("cltv"),
    )
    joined = sales.join(_monthly_operations(operations), "month", "left").join(
        nps, "month", "left"
    )
    return joined.withColumn("cltv_cac", ratio("cltv", "cac"))


def support_tickets(orders: DataFrame, operations: DataFrame) -> DataFrame:
    """Compute only the ``aov`` and ``tickets`` columns of ``monthly_kpis``, avoiding its shuffle by customer."""
    completed_value = when(col("status") == COMPLETED, col("order_value"))
    aov = (
        decimal_ratio(F.sum(completed_value), count(completed_value))
        .cast("double")
        .alias("aov")
    )
    monthly_aov = orders.groupBy(month_start("order_date").alias("month")).agg(aov)
    return monthly_aov.join(
        _monthly_operations(operations).drop("cac"), "month", "left"
    )


def _monthly_operations(operations: DataFrame) -> DataFrame:
    return operations.groupBy(month_start("ops_date").alias("month")).agg(
        ratio(F.sum("ad_spend"), F.sum("conversions")).alias("cac"),
        F.sum("tickets_opened").alias("tickets"),
    )


def bands(monthly: DataFrame) -> DataFrame:
    """Classify each month's churn rate, CLTV/CAC ratio and NPS against their thresholds."""
    return monthly.withColumn(
        "cltv_cac", round_denoised(col("cltv_cac"), HALF_EVEN).cast("double")
    ).select(
        "month",
        "churn_rate",
        CHURN_BANDS.label("churn_rate").alias("churn_band"),
        "cltv",
        "cac",
        "cltv_cac",
        CLTV_CAC_BANDS.label("cltv_cac").alias("cltv_cac_band"),
        "nps",
        (col("nps") >= GOOD_NPS).alias("nps_good"),
    )


def cards(
    monthly: DataFrame,
    kpis: Sequence[str] = CARDS,
    lower_is_better: Collection[str] = ("churn_rate",),
) -> DataFrame:
    """Build one card per KPI, comparing the latest month with the previous row. A change from 0 is reported as 0%."""
    metrics = struct(*(col(kpi).cast("double").alias(kpi) for kpi in kpis))
    with_previous = monthly.select(
        "month", metrics.alias("now"), previous(metrics, "month").alias("before")
    )
    columns_by_kpi = {
        kpi: {"month": "month", "value": f"now.{kpi}", "previous": f"before.{kpi}"}
        for kpi in kpis
    }
    difference = col("value") - col("previous")
    return (
        with_previous.orderBy(desc("month"))
        .limit(1)
        .select(stack_variants("kpi", columns_by_kpi))
        .withColumn(
            "change_pct",
            when(difference.isNotNull(), zero_if_null(percent(difference, "previous"))),
        )
        .withColumn(
            "is_good", (col("change_pct") > 0) != col("kpi").isin(list(lower_is_better))
        )
    )
