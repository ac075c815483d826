import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import datediff, lit

from tests.comparing import collect_sorted_rows
from tests.datasets import frame
from tillbook.plans.anomalies import findings
from tillbook.plans.anomalies.detectors import (
    IqrFence,
    TrendDeviation,
    WeekOverWeek,
    ZScore,
    apply_detectors,
)
from tillbook.plans.anomalies.narratives import RECOMMENDATIONS, DEFAULT_RECOMMENDATIONS
from tillbook.plans.anomalies.series import SERIES_KEYS

MONDAY = date(2023, 1, 2)


def make_daily_series(spark, source="category", metric="revenue", **values_by_segment):
    """Build one daily series per segment, starting on MONDAY and omitting days whose value is None."""
    rows = [
        (source, segment, metric, MONDAY + timedelta(day), Decimal(str(value)))
        for segment, values in values_by_segment.items()
        for day, value in enumerate(values)
        if value is not None
    ]
    return frame(
        spark,
        "source string, segment string, metric string, date date, value decimal(26,4)",
        rows,
    )


def collect_anomalies(anomalies_df, *columns):
    return collect_sorted_rows(
        anomalies_df.withColumn("day", datediff("date", lit(MONDAY))),
        "segment",
        "day",
        *columns,
    )


def test_z_score_requires_full_non_constant_window_and_has_inclusive_threshold(spark):
    # These thirty values have a mean of exactly 1 and a standard deviation of exactly 0.1.
    window = [1.35, 0.65, 1.15, 0.85] + [1] * 26
    series_df = make_daily_series(
        spark,
        on=[*window, None, 1.32],
        under=[*window, 1.3199],
        short=[*window[:29], 9],
        flat=[0.1] * 30 + [9],
    )
    assert collect_anomalies(
        ZScore().flag(series_df), "actual", "expected", "deviation_pct"
    ) == [("on", 31, 1.32, 1.0, 32.0)]


def test_iqr_fence_does_not_flag_boundary_values(spark):
    inliers = [4.1, 4.1, 4.1, 4.2, 4.2, 4.2, 4.2]
    series_df = make_daily_series(
        spark, on=[3.8, *inliers, 4.5], beyond=[3.79, *inliers, 4.51]
    )
    assert collect_anomalies(IqrFence().flag(series_df), "expected") == [
        ("beyond", 0, 4.2),
        ("beyond", 8, 4.2),
    ]


def test_trend_deviation_skips_zero_forecast_and_divides_by_absolute_forecast(spark):
    series_df = make_daily_series(
        spark,
        rising=[*range(40, 100), 150],
        to_zero=[*range(60, 0, -1), 5],
        falling=[*range(0, -60, -1), -30],
    )
    anomalies_df = TrendDeviation().flag(series_df)
    assert collect_anomalies(anomalies_df, "expected", "deviation_pct") == [
        ("falling", 60, -60, 50),
        ("rising", 60, 100, 50),
    ]


def test_rolling_detectors_applied_together_match_numpy(spread_out):
    rng = random.Random(5)
    values = [round(rng.lognormvariate(25, 0.4), 2) for _ in range(300)]
    expected = {}
    for day, value in enumerate(values):
        window = values[max(day - 30, 0) : day]
        if day >= 30 and abs(value - np.mean(window)) >= 3.2 * np.std(window, ddof=1):
            expected[day, "Z-Score"] = np.mean(window)
        if (
            day >= 60
            and abs(
                value
                / (forecast := np.polyfit(range(-60, 0), values[day - 60 : day], 1)[1])
                - 1
            )
            >= 0.5
        ):
            expected[day, "Trend Deviation"] = forecast
    anomalies_df = apply_detectors(
        make_daily_series(spread_out, large=values),
        SERIES_KEYS,
        [ZScore(), TrendDeviation()],
    )
    assert {
        row[1:3]: row[3]
        for row in collect_anomalies(anomalies_df, "method", "expected")
    } == pytest.approx(expected)
    assert {method for _, method in expected} == {"Z-Score", "Trend Deviation"}


def test_empty_week_is_flagged_as_drop_and_not_used_as_baseline(spark):
    series_df = make_daily_series(
        spark, gap=[10] * 7 + [14] * 7 + [None] * 14 + [99] * 7
    )
    anomalies_df = WeekOverWeek().flag(series_df)
    assert collect_anomalies(anomalies_df, "actual", "deviation_pct") == [
        ("gap", 13, 98, 40),
        ("gap", 20, 0, -100),
    ]


def test_partial_weeks_cause_false_positives_unless_dropped(spark):
    series_df = make_daily_series(spark, steady=[None] * 5 + [10] * 18)
    assert collect_anomalies(WeekOverWeek().flag(series_df)) == [
        ("steady", 13),
        ("steady", 27),
    ]
    assert collect_anomalies(WeekOverWeek(drop_partial=True).flag(series_df)) == []


@pytest.fixture(scope="module")
def planted(spark):
    """Findings for injected anomalies: a sharp drop, a spike with conflicting severities, and a spike from a zero mean."""
    baseline = [990, 1010] * 35
    drop_df = make_daily_series(spark, Toys=[*baseline[:65], 250.5, *baseline[:4]])
    drift_df = make_daily_series(
        spark,
        "support",
        "tickets_opened",
        Support=[*baseline, *baseline, *[1290, 1310] * 15, 1500],
    )
    spike_df = make_daily_series(spark, "region", "orders", East=[*[-1, 1] * 15, 50])
    return findings.detect_anomalies(drop_df.union(drift_df).union(spike_df)).cache()


def test_findings_are_deduplicated_by_severity_then_method_order(planted):
    anomalies = collect_anomalies(planted, "method", "severity", "direction")
    assert ("Toys", 65, "Z-Score", "critical", "drop") in anomalies
    assert ("Support", 170, "IQR Fence", "critical", "spike") in anomalies
    assert ("East", 30, "Z-Score", "critical", "spike") in anomalies
    assert len({finding[:2] for finding in anomalies}) == len(anomalies)


def test_narratives_include_metrics_and_matching_recommendation(planted):
    narratives = {
        (segment, day): text
        for segment, day, text in collect_anomalies(planted, "narrative")
    }
    assert narratives["Toys", 65] == (
        "Revenue (Toys) fell by 75.0% on 2023-03-08, to 250.5 against a recent daily mean of 1,000. "
        + RECOMMENDATIONS["revenue", "drop", "critical"]
    )
    assert narratives["East", 30].startswith(
        "The order count (East) rose on 2023-02-01, to 50 against a recent daily mean"
    )
    assert narratives["Support", 150].endswith(DEFAULT_RECOMMENDATIONS["warning"])


def test_search_applies_optional_severity_and_text_filters(planted):
    assert findings.search(planted).count() == planted.count()
    assert collect_anomalies(findings.search(planted, text="EMPTY SHELVES")) == [
        ("Toys", 65)
    ]
    assert collect_anomalies(findings.search(planted, text="2023-02-01")) == [
        ("East", 30)
    ]
    assert collect_anomalies(findings.search(planted, "critical", "iqr")) == [
        ("Support", 170)
    ]
    assert collect_anomalies(findings.search(planted, text=".*")) == []
