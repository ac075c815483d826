"""Event curation and serving marts in DuckDB SQL."""

from tillbook.plans.sql import half_even

PARSED_LINES_CTE = r"""
documents AS (SELECT *, if(json_valid(raw_line), raw_line, 'null')::JSON AS j FROM order_events),
timed AS (
    SELECT *, if(regexp_full_match(j ->> 'ts', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ'),
                 try_strptime(j ->> 'ts', '%Y-%m-%dT%H:%M:%SZ'), NULL) AS event_ts
    FROM documents),
parsed AS (
    SELECT batch_date, j ->> 'event_id' AS event_id, event_ts, j ->> '$.payload.order_id' AS order_id,
           j ->> '$.payload.customer_id' AS customer_id, j ->> '$.payload.category' AS category,
           try_cast((j -> '$.payload.quantity')::VARCHAR AS INT) AS quantity,
           try_cast((j -> '$.payload.unit_price')::VARCHAR AS DECIMAL(12,2)) AS unit_price,
           j ->> '$.payload.status' AS status, j ->> '$.payload.warehouse' AS warehouse,
           j ->> '$.payload.source' AS source,
           (quantity * unit_price::DECIMAL(24,2))::DECIMAL(22,2) AS gross_revenue,
           if(status = 'delivered', 1, 0) AS is_completed, if(status = 'cancelled', 1, 0) AS is_cancelled,
           if(status = 'returned', 1, 0) AS is_returned, line_id,
           CASE WHEN json_type(j) <> 'OBJECT' THEN 'malformed' WHEN event_id IS NULL THEN 'no event id'
                WHEN json_type(j, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no payload'
                WHEN event_ts IS NULL THEN 'unreadable time' END AS reject_reason
    FROM timed)"""


def deduplicated_events_sql(dedup_keys: str) -> str:
    """Build a WITH clause whose ``kept`` CTE deduplicates on ``dedup_keys``, keeping the first valid line."""
    return f"""WITH {PARSED_LINES_CTE},
kept AS (
    SELECT * EXCLUDE (line_id, reject_reason) FROM parsed WHERE reject_reason IS NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY {dedup_keys}))"""


_DEDUPLICATED_EVENTS_CTE = deduplicated_events_sql("batch_date, event_id")
REVENUE = "coalesce(sum(gross_revenue), 0)::DECIMAL(22,2)"
CATEGORY_TOTALS = f"""count(order_id) AS total_orders, coalesce(sum(quantity), 0)::BIGINT AS units,
       {REVENUE} AS revenue, sum(is_completed)::BIGINT AS completed, sum(is_returned)::BIGINT AS returned"""


def _rate_sql(flag_column: str) -> str:
    return half_even(f"100 * sum({flag_column})", "count(order_id)") + "::DOUBLE"


CURATED_EVENTS = f"{_DEDUPLICATED_EVENTS_CTE} FROM kept"

REJECT_REASONS = f"""WITH {PARSED_LINES_CTE}
SELECT batch_date, reject_reason, count(*) AS lines, min(line_id) AS first_line_id
FROM parsed WHERE reject_reason IS NOT NULL GROUP BY ALL"""

DAILY_CATEGORY = f"""{_DEDUPLICATED_EVENTS_CTE}
SELECT batch_date, category, {CATEGORY_TOTALS}, {half_even("sum(gross_revenue)", "count(gross_revenue)")} AS aov,
       {_rate_sql("is_completed")} AS completion_rate, {_rate_sql("is_returned")} AS return_rate
FROM kept WHERE category IS NOT NULL GROUP BY batch_date, category"""

WAREHOUSE_PERFORMANCE = f"""{_DEDUPLICATED_EVENTS_CTE}
SELECT warehouse, count(order_id) AS orders, {REVENUE} AS revenue, sum(is_completed)::BIGINT AS completed,
       {_rate_sql("is_completed")} AS completion_rate
FROM kept WHERE warehouse IS NOT NULL GROUP BY warehouse"""

SOURCE_ATTRIBUTION = f"""{_DEDUPLICATED_EVENTS_CTE}
SELECT *, {half_even("100 * revenue", "sum(revenue) OVER ()")}::DOUBLE AS revenue_pct
FROM (SELECT source, count(order_id) AS orders, {REVENUE} AS revenue FROM kept WHERE source IS NOT NULL GROUP BY 1)"""

BATCH_SUMMARY = f"""{_DEDUPLICATED_EVENTS_CTE}
SELECT batch_date, count(*) AS raw_lines, count(reject_reason) AS rejected_lines,
       count(*) - count(reject_reason) - count(DISTINCT event_id) FILTER (reject_reason IS NULL) AS duplicate_lines,
       count(DISTINCT event_id) FILTER (reject_reason IS NULL) AS curated_rows,
       (SELECT {REVENUE} FROM kept WHERE kept.batch_date = parsed.batch_date) AS revenue
FROM parsed GROUP BY batch_date"""

# File counts and sizes depend on the physical layout, so this query returns only row counts.
LAYER_ROWS = f"""{_DEDUPLICATED_EVENTS_CTE}
SELECT unnest(['raw', 'curated', 'serving']) AS layer,
       unnest([(SELECT count(*) FROM order_events), count(*),
               count(DISTINCT (batch_date, category)) FILTER (category IS NOT NULL)
               + count(DISTINCT warehouse) + count(DISTINCT source)]) AS row_count
FROM kept"""
