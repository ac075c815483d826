"""Summary metrics for the anomaly report. ``sales`` holds daily totals by category and region."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    lit,
    when,
)

from tillbook.functions.arithmetic import cast_money, zero_if_null, percent, ratio
from tillbook.functions.dates import month_label
from tillbook.operators.summaries import (
    roll_up_by_dimensions,
    stack_variants,
    union_all,
)
from tillbook.plans.anomalies.findings import SEVERITY_BANDS


def cards(sales: DataFrame, operations: DataFrame) -> DataFrame:
    """Build five KPI cards for the seven days up to the latest sale; sales cards compare with the prior seven days."""
    latest_date = sales.agg(F.max("date")).scalar()

    def build_weekly_card(metric: str) -> dict[str, Column]:
        current, prior = (
            zero_if_null(expr(f"sum({metric}) FILTER (WHERE age div 7 = {weeks_ago})"))
            for weeks_ago in (0, 1)
        )
        return {
            "value": current.cast("double"),
            "change_pct": zero_if_null(percent(current - prior, prior)),
        }

    def build_average_card(metric: str) -> dict[str, Column]:
        return {"value": ratio(F.sum(metric), count(metric))}

    sales_cards = {
        "Revenue (7d)": build_weekly_card("revenue"),
        "Orders (7d)": build_weekly_card("orders"),
    }
    operations_cards = {
        "Avg CSAT": build_average_card("csat_score"),
        "Support Tickets (7d)": {
            "value": zero_if_null(F.sum("tickets_opened")).cast("double")
        },
        "Avg ROAS": build_average_card("roas"),
    }
    return union_all(
        [
            sales.withColumn("age", datediff(latest_date, "date")).select(
                stack_variants("card", sales_cards)
            ),
            operations.filter(datediff(latest_date, "ops_date") < 7).select(
                stack_variants("card", operations_cards)
            ),
        ]
    ).withColumn("is_good", col("change_pct") > 0)


def sales_totals(sales: DataFrame, findings: DataFrame) -> DataFrame:
    """Sum revenue and orders per day, month, category and region, flagging days with a critical finding."""
    day = col("date").cast("string")
    datasets = {
        "daily": day,
        "month": month_label("date"),
        "category": "category",
        "region": "region",
    }
    critical_days = (
        findings.filter("severity = 'critical'").groupBy(day.alias("label")).count()
    )
    return (
        roll_up_by_dimensions(sales, datasets, ["revenue", "orders"])
        .dropna(subset=["label"])
        .join(critical_days, "label", "left")
        .select(
            col("dimension").alias("dataset"),
            "label",
            cast_money("revenue").alias("revenue"),
            "orders",
            when(col("dimension") == "daily", isnotnull("count")).alias("is_critical"),
        )
    )


def severity_counts(findings: DataFrame) -> DataFrame:
    """Count findings per severity, most severe first, including zero counts."""
    counts = {
        level: {"anomalies": count_if(col("severity") == level)}
        for level in reversed(SEVERITY_BANDS.labels)
    }
    return findings.select(stack_variants("label", counts))


def chart_data(sales: DataFrame, findings: DataFrame) -> DataFrame:
    """Union ``sales_totals`` and ``severity_counts`` into one table."""
    counts = severity_counts(findings).withColumn("dataset", lit("severity"))
    datasets = union_all([sales_totals(sales, findings), counts])
    return datasets.select(
        "dataset", "label", "revenue", "orders", "anomalies", "is_critical"
    )
