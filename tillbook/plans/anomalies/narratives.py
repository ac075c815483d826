"""Generate a plain-language description and recommendation for each finding."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    expr,
    format_number,
    format_string,
    lit,
    try_element_at,
    when,
)

METRIC_LABELS = {
    "revenue": "Revenue",
    "orders": "The order count",
    "returns": "The number of returns",
    "tickets_opened": "The number of new tickets",
    "csat_score": "Customer satisfaction",
    "escalations": "The number of escalations",
    "conversions": "The number of ad conversions",
    "roas": "Return on ad spend",
    "cpc": "Cost per click",
}

# The baseline that each detection method compares the actual value against.
BASELINE_LABELS = {
    "Z-Score": "a recent daily mean",
    "WoW Change": "a previous week's total",
    "Trend Deviation": "a trend forecast",
    "IQR Fence": "a long-run median",
}

# Keyed by (metric, direction, severity); other findings fall back to the default for their severity.
RECOMMENDATIONS = {
    (
        "revenue",
        "drop",
        "critical",
    ): "Look today for empty shelves, a wrong price list or a rival's campaign.",
    (
        "revenue",
        "drop",
        "warning",
    ): "One weak reading may be chance; act if the next ones stay low.",
    (
        "revenue",
        "spike",
        "critical",
    ): "Find the offer or large buyer behind it before forecasts build on it.",
    (
        "revenue",
        "spike",
        "warning",
    ): "Compare with the campaign calendar to see whether demand itself has grown.",
    (
        "orders",
        "drop",
        "critical",
    ): "Place a trial order to rule out broken tills or payments.",
    (
        "orders",
        "spike",
        "critical",
    ): "Make sure that stock and packing staff can keep up.",
    (
        "returns",
        "spike",
        "critical",
    ): "Have operations inspect the returned goods and their descriptions.",
    (
        "returns",
        "spike",
        "warning",
    ): "See whether the returns trace back to one delivery.",
    (
        "tickets_opened",
        "spike",
        "critical",
    ): "Group the tickets by topic to find the fault, and add staff meanwhile.",
    (
        "csat_score",
        "drop",
        "critical",
    ): "Read the lowest-rated conversations and contact those customers.",
    (
        "conversions",
        "drop",
        "critical",
    ): "Confirm that budgets were not cut and that the advertised pages load.",
    ("roas", "drop", "warning"): "Move bids away from the campaigns that earn least.",
}
DEFAULT_RECOMMENDATIONS = {
    "critical": "Confirm that the data is complete, then raise it with the figure's owner.",
    "warning": "Keep an eye on this figure over the coming days.",
    "info": "No action is needed unless it happens again.",
}


def _lookup_phrase(phrases: Mapping[str, str], key: Column, default: Column) -> Column:
    phrase_map = create_map(*map(lit, chain.from_iterable(phrases.items())))
    return coalesce(try_element_at(phrase_map, key), default) if phrases else default


def _format_number(column: str) -> Column:
    return expr(f"format_number({column}, '#,##0.##')")


def narrative(
    recommendations: Mapping[tuple[str, str, str], str] = RECOMMENDATIONS,
) -> Column:
    """Build the narrative text for a finding. Requires the ``severity`` and ``direction`` columns."""
    metric, method = col("metric"), col("method")
    lookup_key = concat_ws("/", metric, "direction", "severity")
    deviation_text = concat(
        lit(" by "), format_number(F.abs("deviation_pct"), 1), lit("%")
    )
    default_recommendation = _lookup_phrase(
        DEFAULT_RECOMMENDATIONS, col("severity"), lit("")
    )
    return format_string(
        "%s (%s) %s%s %s %s, to %s against %s of %s. %s",
        _lookup_phrase(METRIC_LABELS, metric, metric),
        "segment",
        when(col("direction") == "spike", "rose").otherwise("fell"),
        coalesce(deviation_text, lit("")),
        when(method == "WoW Change", "in the week to").otherwise("on"),
        col("date").cast("string"),
        _format_number("actual"),
        _lookup_phrase(BASELINE_LABELS, method, lit("an expectation")),
        _format_number("expected"),
        _lookup_phrase(
            {"/".join(key): text for key, text in recommendations.items()},
            lookup_key,
            default_recommendation,
        ),
    )
