"""Platform scoring jobs for the ``social_posts`` table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.summaries import pivot_summary
from tillbook.plans.platforms import analysis
from tillbook.sources.reports import ReportFolder
from tillbook.sources.tables import read_table
from tillbook.sources.workspace import materialize


def _load_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.monthly_metrics(read_table(spark, data_dir, "social_posts"))


def monthly_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return monthly totals and ad efficiency per platform, and write engagement and reach pivot tables."""
    monthly_df = materialize(_load_monthly_metrics(spark, data_dir))
    ReportFolder(spark, "platforms", out_dir).write_tables(
        engagement_by_month=pivot_summary(
            monthly_df, "month", "platform", "engagement_rate"
        ),
        reach_by_month=pivot_summary(monthly_df, "month", "platform", "reach"),
    )
    return monthly_df


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the performance and cost metrics for each platform's scorecard."""
    return analysis.summary(_load_monthly_metrics(spark, data_dir))


def content_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the mean engagement rate by platform and post type, and write it as a pivot table."""
    engagement_df = materialize(
        analysis.content_engagement(read_table(spark, data_dir, "social_posts"))
    )
    pivot_df = pivot_summary(
        engagement_df, "platform", "post_type", "avg_engagement_rate"
    )
    ReportFolder(spark, "platforms", out_dir).write_tables(content_matrix=pivot_df)
    return engagement_df


def radar_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six min-max scaled metrics per platform, flagging the top platform for each metric."""
    return analysis.radar_chart_data(analysis.build_scorecard(summary(spark, data_dir)))


def budget_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weights: Mapping[str, float] = analysis.SCORE_WEIGHTS,
    budget: float = analysis.MONTHLY_BUDGET,
) -> DataFrame:
    """Write the platform report; return each platform's score, rank and recommended budget allocation."""
    posts = read_table(spark, data_dir, "social_posts")
    monthly_df = materialize(analysis.monthly_metrics(posts))
    scores = materialize(
        analysis.build_scorecard(analysis.summary(monthly_df), weights)
    )
    recommendation = analysis.with_budget(scores, budget)
    report = ReportFolder(spark, "platforms", out_dir)
    report.write_tables(
        platform_months=monthly_df.orderBy("platform", "month"),
        scorecard=scores.orderBy("rank"),
        content_engagement=analysis.content_engagement(posts).orderBy(
            "platform", "post_type"
        ),
        budget_recommendation=recommendation.orderBy("rank"),
    )

    top_platforms = scores.orderBy("rank").take(3)
    top_by_metric = (
        analysis.radar_chart_data(scores, [*weights, *analysis.RADAR_METRICS])
        .filter("is_winner")
        .collect()
    )
    report.write_findings(
        "Platforms",
        [
            f"{row.rank}. {row.platform} (score {row.platform_score:.2f})"
            for row in top_platforms
        ]
        + sorted(
            f"Best {row.metric}: {row.platform} ({row.value:,.2f})"
            for row in top_by_metric
        ),
    )
    return recommendation.select(
        "platform",
        "platform_score",
        "rank",
        "budget_allocation_pct",
        "recommended_budget",
    )
