"""Four anomaly detectors for daily time series.

A detector takes any number of series in long format, with at most one point per day, and returns the flagged
points with ``method``, ``actual``, ``expected`` and ``deviation_pct``. Each series is one window partition, so its
size is bounded by the number of days regardless of the input volume.

Values are converted to fixed-point ``units``: integer multiples of their smallest decimal place, stored as doubles.
Expected values are kept as fractions. Sums and cross-products are then exact up to 2 ** 53, so a point exactly on
a threshold is classified correctly, and larger values lose precision rather than overflow.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    datediff,
    greatest,
    inline,
    lag,
    lead,
    lit,
    percentile,
    row_number,
    stddev_samp,
    struct,
    when,
)

from tillbook.functions.arithmetic import percent
from tillbook.functions.dates import week_ending
from tillbook.plans.anomalies.series import SERIES_KEYS

# A standard deviation is a square root and has rounding error. This tolerance keeps a point on the threshold flagged.
_SQRT_TOLERANCE_FACTOR = 1 - 1e-13


def _to_fixed_point(series: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the series with ``value`` converted to fixed-point ``units``, and the scale factor used."""
    scale_factor = 10 ** getattr(series.schema["value"].dataType, "scale", 0)
    return (
        series.select(
            *keys, "date", (col("value") * scale_factor).cast("double").alias("units")
        ),
        scale_factor,
    )


def _finding_struct(
    method: str,
    scale_factor: int,
    numerator: Column,
    denominator: int = 1,
    signed: bool = True,
) -> Column:
    """Build the finding struct for a point with an expected value of ``numerator / denominator`` units."""
    units = col("units")
    return struct(
        lit(method).alias("method"),
        (units / scale_factor).alias("actual"),
        (numerator / (denominator * scale_factor)).alias("expected"),
        percent(
            units * denominator - numerator, numerator if signed else F.abs(numerator)
        ).alias("deviation_pct"),
    )


class Detector(ABC):
    """Base class for an anomaly detection method and its parameters."""

    @abstractmethod
    def flag(self, series: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
        """Return the anomalous points of each series identified by ``keys``."""


class PointDetector(Detector):
    """Evaluates each point against window statistics of its own series."""

    @abstractmethod
    def statistics(self, series_window: WindowSpec) -> dict[str, Column]:
        """Return window expressions over ``units`` and ``place``, the point's zero-based index in its series."""

    @abstractmethod
    def verdict(self, scale_factor: int) -> Column:
        """Return the finding struct if the statistics indicate an anomaly, otherwise null."""

    def flag(self, series: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
        return apply_detectors(series, keys, [self])


def apply_detectors(
    series: DataFrame, keys: Sequence[str], detectors: Sequence[PointDetector]
) -> DataFrame:
    """Apply several detectors with a single sort of the series; a point appears once per detector that flags it."""
    series_window = Window.partitionBy(*keys).orderBy("date")
    points, scale_factor = _to_fixed_point(series, keys)
    points = points.withColumn("place", row_number().over(series_window) - 1)
    finding_columns = [f"verdict_{i}" for i in range(len(detectors))]
    for name, detector in zip(finding_columns, detectors):
        points = points.withColumns(detector.statistics(series_window)).withColumn(
            name, detector.verdict(scale_factor)
        )
    flagged = points.filter(coalesce(*finding_columns).isNotNull())
    return flagged.select(*keys, "date", inline(array(*finding_columns))).dropna(
        subset=["method"]
    )


@dataclass(frozen=True)
class ZScore(PointDetector):
    """Flags points at least ``threshold`` sample standard deviations from the mean of the prior ``window`` points."""

    window: int = 30
    threshold: float = 3.2

    def statistics(self, series_window: WindowSpec) -> dict[str, Column]:
        trailing_window = series_window.rowsBetween(-self.window, -1)
        return {
            "total": F.sum("units").over(trailing_window),
            "spread": stddev_samp("units").over(trailing_window),
        }

    def verdict(self, scale_factor: int) -> Column:
        total, stddev = col("total"), col("spread")
        is_outlier = F.abs(col("units") * self.window - total) >= stddev * (
            self.window * self.threshold * _SQRT_TOLERANCE_FACTOR
        )
        has_baseline = (col("place") >= self.window) & (stddev > 0)
        return when(
            has_baseline & is_outlier,
            _finding_struct("Z-Score", scale_factor, total, self.window),
        )


@dataclass(frozen=True)
class IqrFence(PointDetector):
    """Flags points more than ``ranges`` interquartile ranges below Q1 or above Q3 of their whole series."""

    ranges: float = 3.0

    def statistics(self, series_window: WindowSpec) -> dict[str, Column]:
        unbounded_window = series_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            "quartiles": percentile("units", [0.25, 0.5, 0.75]).over(unbounded_window)
        }

    def verdict(self, scale_factor: int) -> Column:
        q1, median, q3 = (col("quartiles")[i] for i in range(3))
        distance_outside_iqr = greatest(q1 - col("units"), col("units") - q3)
        return when(
            distance_outside_iqr > (q3 - q1) * self.ranges,
            _finding_struct("IQR Fence", scale_factor, median),
        )


@dataclass(frozen=True)
class TrendDeviation(PointDetector):
    """Flags points at least ``threshold_pct`` from the least-squares trend line of the prior ``window`` points."""

    window: int = 60
    threshold_pct: float = 50

    def statistics(self, series_window: WindowSpec) -> dict[str, Column]:
        trailing_window = series_window.rowsBetween(-self.window, -1)
        return {
            "total": F.sum("units").over(trailing_window),
            "moment": F.sum(col("place") * col("units")).over(trailing_window),
        }

    def verdict(self, scale_factor: int) -> Column:
        n = self.window
        row_index = col("place")
        total = col("total")
        # A line fitted to y at j = 0..n-1 predicts (6 * sum(j * y) - 2 * (n - 1) * sum(y)) / (n * (n - 1)) at j = n.
        forecast_numerator = (col("moment") - (row_index - n) * total) * 6 - total * (
            2 * (n - 1)
        )
        finding = _finding_struct(
            "Trend Deviation",
            scale_factor,
            forecast_numerator,
            n * (n - 1),
            signed=False,
        )
        return when(
            (row_index >= n) & (F.abs(finding["deviation_pct"]) >= self.threshold_pct),
            finding,
        )


@dataclass(frozen=True)
class WeekOverWeek(Detector):
    """Flags weeks, dated by their ending Sunday, whose total changes by at least ``threshold_pct`` week over week.

    Missing weeks within a series count as 0. A series that starts or ends midweek produces false positives
    there; ``drop_partial`` excludes those partial weeks.
    """

    threshold_pct: float = 40
    drop_partial: bool = False

    def flag(self, series: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
        series_window = Window.partitionBy(*keys).orderBy("date")
        points, scale_factor = _to_fixed_point(series, keys)
        weekly_totals = points.groupBy(*keys, week_ending("date").alias("date")).agg(
            F.sum("units").alias("units"),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
        )
        if self.drop_partial:
            starts_midweek = lag("date").over(series_window).isNull() & (
                datediff("date", "first_day") < 6
            )
            ends_midweek = lead("date").over(series_window).isNull() & (
                datediff("date", "last_day") > 0
            )
            weekly_totals = weekly_totals.withColumn(
                "units", when(~starts_midweek & ~ends_midweek, col("units"))
            )

        # Fill gaps by generating a zero row for each missing week before the next observed one.
        fill_until = coalesce(date_sub(lead("date").over(series_window), 7), "date")
        gap_filled = (
            weekly_totals.withColumn("until", fill_until)
            .selectExpr(
                "*", "explode(sequence(0, datediff(until, date), 7)) AS days_on"
            )
            .selectExpr(
                *keys,
                "date_add(date, days_on) AS date",
                "if(days_on = 0, units, 0) AS units",
            )
        )
        return (
            gap_filled.withColumn("base", lag("units").over(series_window))
            .withColumn(
                "finding", _finding_struct("WoW Change", scale_factor, col("base"))
            )
            .select(*keys, "date", "finding.*")
            .filter(F.abs("deviation_pct") >= self.threshold_pct)
        )
