"""Sales dashboard jobs for the ``shop_orders`` table."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.sales import analysis
from tillbook.sources.reports import ReportFolder
from tillbook.sources.tables import read_table
from tillbook.sources.workspace import materialize


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.add_sales_metrics(read_table(spark, data_dir, "shop_orders"))


def revenue_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down revenue and profit by month, quarter, category, region and channel."""
    return analysis.revenue_breakdowns(
        analysis.build_sales_cube(_read_sales(spark, data_dir))
    )


def top_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sales reps by revenue, with their average order margin."""
    return analysis.top_reps(_read_sales(spark, data_dir))


def dashboard_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the enriched orders and dashboard tables, and return the KPI summary."""
    sales = _read_sales(spark, data_dir)
    cube = materialize(analysis.build_sales_cube(sales))
    ReportFolder(spark, "sales", out_dir).write_tables(
        orders=sales,
        revenue_breakdowns=analysis.revenue_breakdowns(cube).orderBy(
            "dimension", "label"
        ),
        top_reps=analysis.top_reps(sales),
    )
    return analysis.compute_kpi_summary(cube)
