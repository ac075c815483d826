"""Engagement analysis jobs for the ``social_posts`` table."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.summaries import roll_up
from tillbook.plans.social import analysis
from tillbook.sources.reports import ReportFolder
from tillbook.sources.tables import read_table
from tillbook.sources.workspace import materialize


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "social_posts")


def group_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average engagement rate and reach for each platform and each post type."""
    return analysis.group_engagement(
        analysis.build_post_facts(_read_posts(spark, data_dir))
    )


def day_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average engagement rate by weekday and hour."""
    return analysis.build_day_hour_matrix(
        analysis.build_post_facts(_read_posts(spark, data_dir))
    )


def correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise Pearson correlations between post metrics."""
    return analysis.correlations(
        analysis.add_engagement_rate(_read_posts(spark, data_dir))
    )


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of likes, shares and comments per post."""
    return analysis.compute_histograms(_read_posts(spark, data_dir))


def engagement_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the enriched posts and summary tables, and return the top platform, post type, weekday and hour."""
    posts = analysis.add_engagement_rate(_read_posts(spark, data_dir))
    facts = materialize(
        roll_up(analysis.build_post_facts(posts), analysis.GRAIN, analysis.MEASURES)
    )
    ReportFolder(spark, "social", out_dir).write_tables(
        posts=posts,
        group_engagement=analysis.group_engagement(facts).orderBy("dimension", "label"),
        day_by_hour=analysis.build_day_hour_matrix(facts).orderBy("day_number"),
        correlations=analysis.correlations(posts),
        histograms=analysis.compute_histograms(posts).orderBy("metric", "bin"),
    )
    return analysis.find_top_performers(facts)
