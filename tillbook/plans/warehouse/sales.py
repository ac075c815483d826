"""Sales lines: order lines enriched with the sales fact measures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from tillbook.functions.arithmetic import HALF_UP, cast_money, decimal_percent
from tillbook.functions.money import apply_discount, line_total

GEO_COLUMNS = ("city", "state", "region")


def add_sales_metrics(lines: DataFrame) -> DataFrame:
    """Add revenue, discount, cost, profit and margin to two decimal places. A null discount is treated as zero."""
    gross = col("gross_revenue")
    net = col("net_revenue")
    cost = col("cost_of_goods")
    return (
        lines.withColumn("gross_revenue", line_total("quantity", "unit_price"))
        .withColumn("cost_of_goods", line_total("quantity", "unit_cost"))
        .withColumn(
            "net_revenue",
            coalesce(apply_discount(gross, "discount_pct", HALF_UP), gross),
        )
        .withColumns(
            {
                "discount_amount": cast_money(gross - net),
                "gross_profit": cast_money(net - cost),
            }
        )
        .withColumn("profit_margin_pct", decimal_percent("gross_profit", net, HALF_UP))
    )


def build_sales_lines(lines: DataFrame) -> DataFrame:
    """Shape raw order lines like ``StarSchema.sales``, for analysis without a warehouse load.

    If any of city, state or region is null, all three are set to null.
    """
    has_full_location = expr(
        " AND ".join(f"{column} IS NOT NULL" for column in GEO_COLUMNS)
    )
    return add_sales_metrics(lines).withColumns(
        {column: when(has_full_location, col(column)) for column in GEO_COLUMNS}
    )
