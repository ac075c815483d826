"""KPI reporting over orders, order lines, products, NPS responses and daily operations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import DEFAULT_AS_OF
from tillbook.plans.kpi import analysis, scorecard
from tillbook.sources.reports import ReportFolder, format_value, format_pct_change
from tillbook.sources.tables import read_table, read_tables
from tillbook.sources.workspace import materialize


def _load_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.monthly_kpis(
        *read_tables(spark, data_dir, "shop_orders", "nps_surveys", "daily_ops")
    )


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly completed revenue and its growth, using lags of 1 and 12 rows."""
    return analysis.revenue_growth(read_table(spark, data_dir, "shop_orders"))


def calendar_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue growth using calendar-month lags, which stay correct when a month has no sales."""
    return analysis.revenue_growth(
        read_table(spark, data_dir, "shop_orders"), calendar=True
    )


def acquisition_and_churn(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count new, active and churned customers per month."""
    return analysis.acquisition_and_churn(
        read_table(spark, data_dir, "shop_orders"), as_of
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by completed revenue, with their margin rank among all products."""
    inputs = read_tables(
        spark, data_dir, "order_lines", "product_records", "shop_orders"
    )
    return analysis.top_products(analysis.product_sales(*inputs))


def nps_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly NPS and its rolling average over three survey months."""
    return analysis.nps_monthly(read_table(spark, data_dir, "nps_surveys"))


def support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of support tickets opened and the average order value for each month with orders."""
    return scorecard.support_tickets(
        *read_tables(spark, data_dir, "shop_orders", "daily_ops")
    )


def monthly_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each month's churn rate, NPS and CLTV/CAC ratio against their thresholds."""
    return scorecard.bands(_load_monthly_kpis(spark, data_dir))


def monthly_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the monthly KPI table and KPI cards, and return the six cards for the latest month."""
    monthly = materialize(_load_monthly_kpis(spark, data_dir))
    cards = scorecard.cards(monthly)
    report = ReportFolder(spark, "kpi", out_dir)
    report.write_tables(monthly_kpis=monthly.orderBy("month"), cards=cards)
    findings = [
        f"{card.month:%b %Y} {card.kpi}: {format_value(card.value, ',.2f')} ({format_pct_change(card.change_pct)})"
        for card in cards.collect()
    ]
    report.write_findings("Key figures", findings)
    return cards
