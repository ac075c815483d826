"""Funnel analysis jobs for ``funnel_visits``."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import month_start
from tillbook.operators.summaries import pivot_summary
from tillbook.plans.funnel import analysis
from tillbook.sources.reports import ReportFolder, format_value
from tillbook.sources.tables import read_table
from tillbook.sources.workspace import materialize

# Schema contract for dashboards that read the exported report tables.
EXPORT_SCHEMAS = {
    "summary": """
        stage string, stage_order int, users bigint, pct_of_visits double, step_conversion double,
        drop_off_users bigint, step_band string, is_biggest_loss boolean""",
    "by_channel": """
        channel string, visits bigint, purchases bigint, cart_adds bigint, overall_conv_pct double,
        cart_conv_pct double, rank int""",
    "by_device": """
        device string, visits bigint, purchases bigint, cart_adds bigint, checkouts bigint,
        overall_conv_pct double, checkout_to_purchase double, is_best boolean""",
    "by_month": "month string, visits bigint, purchases bigint, conv_pct double, avg_conv_pct double",
}


def _load_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.normalize_stage_flags(read_table(spark, data_dir, "funnel_visits"))


def by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank traffic channels by visit-to-purchase conversion rate, highest first."""
    return analysis.by_channel(_load_visits(spark, data_dir))


def by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall and checkout conversion rates per device."""
    return analysis.by_device(_load_visits(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly conversion rate and its mean across all months."""
    return analysis.monthly_trend(_load_visits(spark, data_dir))


def stage_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of visits that reach each stage, per channel and per device."""
    return analysis.stage_retention(_load_visits(spark, data_dir))


def channel_device_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return conversion rates by channel and device, and write them as a pivot table."""
    conversion_rates = materialize(
        analysis.conversion_by_dimensions(_load_visits(spark, data_dir))
    )
    pivoted_df = pivot_summary(conversion_rates, "channel", "device", "conv_pct")
    ReportFolder(spark, "funnel", out_dir).write_tables(channel_by_device=pivoted_df)
    return conversion_rates


def findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step with the largest drop-off, the best and worst channels, and the best device."""
    counts = materialize(
        analysis.stage_counts(_load_visits(spark, data_dir), "channel", "device")
    )
    return analysis.findings(
        analysis.summary(counts),
        analysis.by_channel(counts),
        analysis.by_device(counts),
    )


def report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the normalized visits, funnel summary and breakdowns; return the summary read back from the export."""
    visits = _load_visits(spark, data_dir)
    month = month_start("visit_date").alias("visit_date")
    counts = materialize(analysis.stage_counts(visits, "channel", "device", month))
    folder = ReportFolder(spark, "funnel", out_dir)
    folder.write_tables(
        visits=visits,
        summary=analysis.summary(counts).orderBy("stage_order"),
        by_channel=analysis.by_channel(counts).orderBy("rank"),
        by_device=analysis.by_device(counts).orderBy("device"),
        by_month=analysis.monthly_trend(counts).orderBy("month"),
    )

    stages, channels, devices, months = (
        folder.read_table(name, schema) for name, schema in EXPORT_SCHEMAS.items()
    )
    findings_row = analysis.findings(stages, channels, devices).first()
    avg_monthly_conversion = months.agg({"avg_conv_pct": "max"}).first()[0]
    folder.write_findings(
        "Funnel",
        [
            f"Biggest loss: {findings_row.biggest_loss_step} ({findings_row.users_lost:,} visits)",
            f"Best channel: {format_value(findings_row.best_channel)}",
            f"Worst channel: {format_value(findings_row.worst_channel)}",
            f"Best device: {format_value(findings_row.best_device)}",
            f"Mean monthly conversion: {format_value(avg_monthly_conversion, '.2f', '%')}",
        ],
    )
    return stages
