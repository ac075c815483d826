"""Sales metrics. All rows in the order export are included, regardless of status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tillbook.functions.arithmetic import (
    HALF_EVEN,
    cast_money,
    decimal_percent,
    zero_if_null,
    percent,
    ratio,
)
from tillbook.functions.dates import month_label, month_start, quarter_label
from tillbook.functions.money import apply_discount, line_total
from tillbook.functions.windows import position, partition_window
from tillbook.operators.summaries import arg_max, roll_up_by_dimensions


def add_sales_metrics(orders: DataFrame) -> DataFrame:
    """Add revenue after discount, cost, profit, margin percentage, month and quarter to each order."""
    return (
        orders.select(
            "*",
            apply_discount(
                line_total("quantity", "unit_price"), "discount_pct", HALF_EVEN
            ).alias("revenue"),
            line_total("quantity", "cost_per_unit").alias("cost"),
        )
        .withColumn("profit", cast_money(col("revenue") - col("cost")))
        .select(
            "*",
            decimal_percent("profit", "revenue", HALF_EVEN).alias("margin"),
            month_label("order_date").alias("month"),
            quarter_label("order_date").alias("quarter"),
        )
    )


def build_sales_cube(sales: DataFrame) -> DataFrame:
    """Pre-aggregate sales by month, category, region and channel so all breakdowns can share one scan."""
    return sales.groupBy(
        month_start("order_date").alias("month_start"), "category", "region", "channel"
    ).agg(
        zero_if_null(F.sum("revenue")).alias("revenue"),
        zero_if_null(F.sum("profit")).alias("profit"),
        F.sum("quantity").alias("units"),
        F.sum("margin").alias("margin_sum"),
        count("margin").alias("margins"),
    )


def revenue_breakdowns(cube: DataFrame) -> DataFrame:
    """Return revenue, profit and revenue share for each non-null month, quarter, category, region and channel."""
    dimensions = {
        "month": month_label("month_start"),
        "quarter": quarter_label("month_start"),
        "category": "category",
        "region": "region",
        "channel": "channel",
    }
    return (
        roll_up_by_dimensions(cube, dimensions, ["revenue", "profit"])
        .dropna(subset=["label"])
        .select(
            "dimension",
            "label",
            cast_money("revenue").alias("revenue"),
            cast_money("profit").alias("profit"),
            percent(
                "revenue", F.sum("revenue").over(partition_window("dimension"))
            ).alias("share_pct"),
        )
    )


def top_reps(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` sales reps by revenue, with their average order margin."""
    sort_keys = [desc("total"), "sales_rep"]
    return (
        sales.dropna(subset=["sales_rep"])
        .groupBy("sales_rep")
        .agg(
            cast_money(zero_if_null(F.sum("revenue"))).alias("total"),
            ratio(F.sum("margin"), count("margin")).alias("margin"),
        )
        .orderBy(*sort_keys)
        .limit(n)
        .select("sales_rep", position(*sort_keys).alias("rank"), "total", "margin")
    )


def compute_kpi_summary(cube: DataFrame) -> DataFrame:
    """Return one row with totals, the average order margin, and the top region and category by revenue."""

    def get_top_by_revenue(dimension: str) -> Column:
        return (
            cube.groupBy(dimension)
            .agg(F.sum("revenue").alias("revenue"))
            .agg(arg_max(dimension, "revenue"))
            .scalar()
        )

    return cube.agg(
        cast_money(zero_if_null(F.sum("revenue"))).alias("total_revenue"),
        cast_money(zero_if_null(F.sum("profit"))).alias("total_profit"),
        zero_if_null(F.sum("units")).alias("units_sold"),
        ratio(F.sum("margin_sum"), F.sum("margins")).alias("avg_margin"),
    ).withColumns(
        {
            "top_region": get_top_by_revenue("region"),
            "top_category": get_top_by_revenue("category"),
        }
    )
