"""Parse, validate and deduplicate order events from raw JSON lines."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    rint,
    when,
)

from tillbook.functions.arithmetic import flag
from tillbook.functions.dates import parse_strict_utc_timestamp
from tillbook.functions.money import line_total
from tillbook.operators.dedup import first_per_key

PAYLOAD_TYPES = {
    "order_id": "string",
    "customer_id": "string",
    "category": "string",
    "quantity": "int",
    "unit_price": "decimal(12,2)",
    "status": "string",
    "warehouse": "string",
    "source": "string",
}

# Parse numbers as doubles, which preserve their digits. A decimal would accept the string "12.5"; an int rejects 1e2.
_PAYLOAD = ", ".join(
    f"{name}: {'string' if dtype == 'string' else 'double'}"
    for name, dtype in PAYLOAD_TYPES.items()
)
EVENT_SCHEMA = f"struct<event_id: string, ts: string, payload: struct<{_PAYLOAD}>>"

CURATED_SCHEMA = """
    batch_date date, event_id string, event_ts timestamp, order_id string, customer_id string, category string,
    quantity int, unit_price decimal(12,2), status string, warehouse string, source string,
    gross_revenue decimal(22,2), is_completed int, is_cancelled int, is_returned int, line_id bigint"""
REJECTED_SCHEMA = "line_id bigint, reject_reason string, raw_line string"

# Maps each flag column to the payload status that sets it.
STATUS_FLAGS = {
    "is_completed": "delivered",
    "is_cancelled": "cancelled",
    "is_returned": "returned",
}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Spark ignores content after the first JSON value, so each line is wrapped in an array that ends with a sentinel.
# The sentinel is random, so a crafted line can neither close the array early nor inject a replacement.
_WRAPPER_KEY = f"m{uuid.uuid4().hex}"


def _parse_wrapped_json(item_schema: str) -> Column:
    wrapped_json = concat(
        lit(f'{{"{_WRAPPER_KEY}":['),
        "raw_line",
        lit(f',{{"event_id":"{_WRAPPER_KEY}"}}]}}'),
    )
    return from_json(
        wrapped_json,
        f"{_WRAPPER_KEY} array<{item_schema}>, corrupt string",
        _STRICT_JSON,
    )


def _extract_event(wrapper: Column) -> Column:
    """Extract the event from the parsed wrapper, or return null if the line is not a single JSON object.

    Spark parses a type mismatch, such as "n/a" for a price, as null but marks the record corrupt, as it does for
    a syntax error. Only corrupt records are reparsed, checking syntax alone, to distinguish the two cases.
    """
    items = wrapper[_WRAPPER_KEY]
    is_single_value = (array_size(items) == 2) & (
        get(items, 1)["event_id"] == _WRAPPER_KEY
    )
    is_valid_json = isnull(wrapper["corrupt"]) | isnull(
        _parse_wrapped_json("struct<event_id: string>")["corrupt"]
    )
    return when(is_single_value & is_valid_json, get(items, 0))


def _payload_field(name: str, dtype: str) -> Column:
    field = col("event.payload")[name]
    validated = when(field == rint(field), field) if dtype == "int" else field
    return validated.try_cast(dtype).alias(name)


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so Spark does not inline it into every downstream filter."""
    return explode(array(expr))


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse and flatten each line. Invalid lines get a ``reject_reason`` and retain their ``raw_line``.

    A valid line is a single JSON object with an ``event_id``, a ``payload`` object and a valid UTC ``ts``.
    """
    reject_reason = (
        when(isnull("event"), "malformed")
        .when(isnull("event.event_id"), "no event id")
        .when(isnull("event.payload"), "no payload")
        .when(isnull("event_ts"), "unreadable time")
    )
    return (
        lines.withColumn("frame", _evaluate_once(_parse_wrapped_json(EVENT_SCHEMA)))
        .withColumn("event", _evaluate_once(_extract_event(col("frame"))))
        .withColumn("event_ts", _evaluate_once(parse_strict_utc_timestamp("event.ts")))
        .select(
            "batch_date",
            "event.event_id",
            "event_ts",
            *(_payload_field(name, dtype) for name, dtype in PAYLOAD_TYPES.items()),
            "line_id",
            reject_reason.alias("reject_reason"),
            when(reject_reason.isNotNull(), col("raw_line")).alias("raw_line"),
        )
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and reject reason."""
    return parsed.filter(isnotnull("reject_reason")).select(
        "batch_date", "line_id", "reject_reason", "raw_line"
    )


def curated(
    parsed: DataFrame, once_per: Sequence[str] = ("batch_date", "event_id")
) -> DataFrame:
    """Deduplicate valid events (per batch by default), keeping the first line, and add revenue and status flags."""
    valid = parsed.filter(isnull("reject_reason")).drop("reject_reason", "raw_line")
    return first_per_key(valid, once_per, "line_id").select(
        *valid.drop("line_id").columns,
        line_total("quantity", "unit_price").alias("gross_revenue"),
        *(
            flag(col("status") == status).alias(name)
            for name, status in STATUS_FLAGS.items()
        ),
        "line_id",
    )
