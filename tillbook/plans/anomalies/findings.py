"""Detect anomalies in time series, producing one finding with a severity and narrative per anomalous point."""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillbook.functions.bands import Bands
from tillbook.functions.text import any_contains
from tillbook.operators.dedup import first_per_key
from tillbook.operators.summaries import union_all
from tillbook.plans.anomalies.detectors import (
    Detector,
    IqrFence,
    TrendDeviation,
    WeekOverWeek,
    ZScore,
)
from tillbook.plans.anomalies.narratives import narrative
from tillbook.plans.anomalies.series import SERIES_KEYS

# The sources that each detector runs on. Order matters: severity ties go to the detector listed first.
DETECTOR_SOURCES: Mapping[Detector, Sequence[str]] = {
    ZScore(): ("category", "region", "support", "marketing"),
    WeekOverWeek(): ("category", "marketing"),
    TrendDeviation(): ("category",),
    IqrFence(): ("support",),
}

# Severity by absolute percentage deviation. The percentage is null when the expected value is 0, which is critical.
SEVERITY_BANDS = Bands(
    (-inf, 20, 40, inf),
    ("info", "warning", "critical"),
    closed="lower",
    null_label="critical",
)

SEARCHED_COLUMNS = ("date", "metric", "segment", "severity", "method", "narrative")


def severity() -> Column:
    return SEVERITY_BANDS.label(F.abs("deviation_pct"))


def severity_sort_key() -> Column:
    """Return a sort key that orders findings from most to least severe."""
    return -SEVERITY_BANDS.position(F.abs("deviation_pct"))


def direction() -> Column:
    """Return 'spike' for a positive deviation, else 'drop'. Uses ``actual - expected`` if the percentage is null."""
    deviation = coalesce("deviation_pct", col("actual") - col("expected"))
    return when(deviation > 0, "spike").otherwise("drop")


def detect_anomalies(
    series: DataFrame,
    detector_sources: Mapping[Detector, Sequence[str]] = DETECTOR_SOURCES,
) -> DataFrame:
    """Return the most severe finding per data point. Materialize ``series`` first, as every detector scans it."""
    flagged = union_all(
        [
            detector.flag(series.filter(col("source").isin(*sources))).withColumn(
                "turn", lit(priority)
            )
            for priority, (detector, sources) in enumerate(detector_sources.items())
        ]
    )
    deduplicated = first_per_key(
        flagged.withColumn("urgency", severity_sort_key()),
        [*SERIES_KEYS, "date"],
        "urgency",
        "turn",
    )
    classified = deduplicated.drop("urgency", "turn").withColumns(
        {"severity": severity(), "direction": direction()}
    )
    return classified.withColumn("narrative", narrative())


def search(
    findings: DataFrame, severity_level: str | None = None, text: str | None = None
) -> DataFrame:
    """Filter findings by severity and by a case-insensitive match on ``text``. Both filters are optional."""
    if severity_level is not None:
        findings = findings.filter(col("severity") == severity_level)
    return (
        findings
        if text is None
        else findings.filter(any_contains(SEARCHED_COLUMNS, text))
    )
