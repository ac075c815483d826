"""Daily time series in long format: key columns, ``date`` and a decimal ``value``. Missing dates are not filled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from tillbook.functions.arithmetic import zero_if_null
from tillbook.operators.summaries import roll_up, stack_variants, union_all

SERIES_KEYS = ("source", "segment", "metric")
STORE_KEYS = ("store_id", "category", "metric")

# The metrics monitored for each source.
METRICS = {
    "category": ("revenue", "orders", "returns"),
    "region": ("revenue", "orders"),
    "support": ("tickets_opened", "csat_score", "escalations"),
    "marketing": ("conversions", "roas", "cpc"),
}
SALES_METRICS = METRICS["category"]


def unpivot_metrics(metrics: Sequence[str], places: int = 2) -> Column:
    """Return a generator column that unpivots the metric columns into (``metric``, ``value``) rows."""
    return stack_variants(
        "metric",
        {
            metric: {"value": col(metric).cast(f"decimal(26,{places})")}
            for metric in metrics
        },
    )


def daily_totals(store_days: DataFrame, *keys: str) -> DataFrame:
    """Sum the sales metrics by ``keys`` and ``date``. Duplicate rows are included, and nulls count as 0."""
    totals = (zero_if_null(F.sum(metric)).alias(metric) for metric in SALES_METRICS)
    return store_days.groupBy(*keys, col("sale_date").alias("date")).agg(*totals)


def sales_series(sales: DataFrame) -> DataFrame:
    """Build the per-category and per-region series from ``daily_totals`` grouped by category and region."""
    segments = {
        "category": {"segment": "category"},
        "region": {"segment": concat(lit("Region: "), "region")},
    }
    segment_sales = sales.select(
        stack_variants("source", segments), "date", *SALES_METRICS
    ).dropna(subset=["segment"])
    return (
        roll_up(segment_sales, ["source", "segment", "date"], SALES_METRICS)
        .select("*", unpivot_metrics(SALES_METRICS))
        .filter((col("source") == "category") | col("metric").isin(*METRICS["region"]))
        .select(*SERIES_KEYS, "date", "value")
    )


def operations_series(operations: DataFrame, source: str) -> DataFrame:
    """Build the 'support' or 'marketing' series, dropping null values."""
    return operations.select(
        lit(source).alias("source"),
        lit(source.title()).alias("segment"),
        col("ops_date").alias("date"),
        unpivot_metrics(METRICS[source], places=4),
    ).dropna(subset=["value"])


def company_series(sales: DataFrame, operations: DataFrame) -> DataFrame:
    """Union the company-wide sales, support and marketing series."""
    ops_series = [
        operations_series(operations, source) for source in ("support", "marketing")
    ]
    return union_all([sales_series(sales), *ops_series])


def store_series(store_days: DataFrame) -> DataFrame:
    """Build one series per store, category and sales metric."""
    totals = daily_totals(
        store_days.dropna(subset=["category"]), "store_id", "category"
    )
    # Repartition before unpivoting to shuffle a third as many rows. All detectors reuse this partitioning.
    return totals.repartition("store_id", "category").select(
        "store_id", "category", "date", unpivot_metrics(SALES_METRICS)
    )
