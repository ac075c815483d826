"""Returns analysis jobs for the ``shop_orders`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillbook.operators.summaries import roll_up
from tillbook.plans.returns import analysis
from tillbook.sources.reports import ReportFolder, format_value
from tillbook.sources.tables import read_table
from tillbook.sources.workspace import materialize, materialize_all


def _load_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.order_facts(read_table(spark, data_dir, "shop_orders"))


def by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rate, lost revenue and red/amber/green status per category."""
    return analysis.by_category(_load_order_facts(spark, data_dir))


def by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rate and lost revenue per sales channel."""
    return analysis.by_channel(_load_order_facts(spark, data_dir))


def delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rate and mean order value per delivery bucket."""
    return analysis.by_delivery_speed(_load_order_facts(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly return rate and its three-month moving average."""
    return analysis.monthly_trend(_load_order_facts(spark, data_dir))


def high_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (category, channel, delivery bucket) segments whose return rate exceeds 30%."""
    return analysis.high_risk_segments(_load_order_facts(spark, data_dir))


def combined_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine category and channel return rates into one table, labelled by ``analysis_type``."""
    return analysis.combined_summary(_load_order_facts(spark, data_dir))


def rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by return rate within each region."""
    return analysis.rank_in_region(_load_order_facts(spark, data_dir))


def reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns by reason and category."""
    return analysis.reason_breakdown(read_table(spark, data_dir, "shop_orders"))


def root_cause_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the returns report, and return its findings: overall rate, worst category and channel, top reason."""
    orders = read_table(spark, data_dir, "shop_orders")
    grain = ["category", "channel", "delivery_bucket", "bucket_order", "order_month"]
    facts, reasons = materialize_all(
        roll_up(analysis.order_facts(orders), grain, analysis.MEASURES),
        analysis.reason_counts(orders),
    )
    report = ReportFolder(spark, "returns", out_dir)
    report.write_tables(
        by_category=analysis.by_category(facts).orderBy(
            desc("return_rate_pct"), "category"
        ),
        by_channel=analysis.by_channel(facts).orderBy(
            desc("return_rate_pct"), "channel"
        ),
        by_delivery_bucket=analysis.by_delivery_speed(facts).orderBy("bucket_order"),
        by_month=analysis.monthly_trend(facts).orderBy("order_month"),
        reasons=reasons.orderBy(desc("return_count"), "return_reason"),
    )

    findings = materialize(analysis.findings(facts, reasons))
    row = findings.first()
    report.write_findings(
        "Returns",
        [
            f"Orders: {row.total_orders:,}",
            f"Returned: {row.total_returns:,} ({format_value(row.return_rate_pct, '.1f', '%')})",
            f"Worst category: {format_value(row.top_category)} ({format_value(row.top_category_rate_pct, '.1f', '%')})",
            f"Worst channel: {format_value(row.worst_channel)} ({format_value(row.worst_channel_rate_pct, '.1f', '%')})",
            f"Most frequent reason: {format_value(row.top_reason)} ({format_value(row.top_reason_count, ',', ' returns')})",
        ],
    )
    return findings
