"""The monthly snapshot fact: sales aggregated by month, customer, product and location."""

from collections.abc import Collection
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    expr,
    lit,
    trunc,
)
from pyspark.sql.types import StructType

from tillbook.functions.arithmetic import (
    HALF_UP,
    cast_money,
    rounded_mean,
    rounded_percent,
)
from tillbook.operators.keys import check_unique_key
from tillbook.operators.layout import (
    TASK_COLUMN,
    repartition_by_keys,
    estimate_task_count,
)
from tillbook.sources.stored import Partitioning, VersionedTable

TABLE_NAME = "fact_monthly_sales_agg"

# A snapshot in the star schema references its dimensions; a standalone snapshot uses natural keys.
STAR_GRAIN = "customer_id bigint, product_sk bigint, geo_sk bigint"
NATURAL_GRAIN = (
    "customer_id bigint, product_id bigint, city string, state string, region string"
)

_MEASURES = """
    total_orders bigint, total_units bigint, gross_revenue decimal(22,2), net_revenue decimal(22,2),
    total_profit decimal(22,2), avg_order_value decimal(22,2), return_count bigint, return_rate_pct double"""


def filter_by_months(lines: DataFrame, months: Collection[date] | None) -> DataFrame:
    """Filter lines to the given dates' months (all if None). Plain date ranges allow Parquet predicate pushdown."""
    if months is None:
        return lines
    order_date = col("order_date")
    month_starts = {month.replace(day=1) for month in months}
    predicates = [
        (order_date >= start) & (order_date < (start + timedelta(31)).replace(day=1))
        for start in sorted(month_starts)
    ]
    return lines.filter(reduce(or_, predicates, lit(False)))


class MonthlySnapshot:
    """Snapshot table under a warehouse directory, with monthly partitions that can be overwritten individually."""

    def __init__(self, spark: SparkSession, root: str, grain_ddl: str) -> None:
        schema = f"agg_sk bigint, year int, month int, quarter int, {grain_ddl}, {_MEASURES}, refreshed_at timestamp"
        by_month = Partitioning("year_month", "year * 100 + month")
        self.table = VersionedTable(spark, f"{root}/{TABLE_NAME}", schema, by_month)
        self.grain = StructType.fromDDL(grain_ddl).names

    def summarize(self, sales: DataFrame, month_count: int | None = None) -> DataFrame:
        """Aggregate sales lines to the snapshot grain, including returned and cancelled lines.

        Uses a single shuffle, which also clusters the rows by month. Pass an approximate ``month_count`` to skip
        counting the distinct months.
        """
        if month_count is None:
            month_count = sales.select(trunc("order_date", "month")).distinct().count()
        month_index = expr("year(order_date) * 12 + month(order_date)")
        sales = repartition_by_keys(
            sales, self.grain, estimate_task_count(sales), month_index, month_count
        )
        period_columns = [
            expr(f"{part}(order_date) AS {part}")
            for part in ("year", "month", "quarter")
        ]
        return_count = count_if(col("is_returned") == 1)
        aggregated = sales.groupBy(TASK_COLUMN, *period_columns, *self.grain).agg(
            # Each line belongs to exactly one group, so the minimum line ID is a key that is stable across refreshes.
            F.min("order_line_id").alias("agg_sk"),
            count_distinct("order_id").alias("total_orders"),
            F.sum("quantity").alias("total_units"),
            cast_money(F.sum("gross_revenue")).alias("gross_revenue"),
            cast_money(F.sum("net_revenue")).alias("net_revenue"),
            cast_money(F.sum("gross_profit")).alias("total_profit"),
            rounded_mean("net_revenue", HALF_UP).alias("avg_order_value"),
            return_count.alias("return_count"),
            rounded_percent(return_count, count("*"), HALF_UP).alias("return_rate_pct"),
            current_timestamp().alias("refreshed_at"),
        )
        return aggregated.drop(TASK_COLUMN)

    def refresh(self, sales: DataFrame, months: Collection[date] | None = None) -> None:
        """Recompute the whole table from sales lines, or only the months of the given dates."""
        if months is None:
            self.table.replace(self.summarize(sales), gathered=True)
            return
        partitions = {str(month.year * 100 + month.month) for month in months}
        self.table.append(
            self.summarize(filter_by_months(sales, months), len(partitions)),
            replacing=partitions,
            gathered=True,
        )

    def grain_check(self, months: Collection[str] | None = None) -> DataFrame:
        """Check that (month, customer, product, location) is unique in ``months`` (yyyyMM; default: all)."""
        return check_unique_key(
            self.table.read(months), TABLE_NAME, ["year", "month", *self.grain]
        )
