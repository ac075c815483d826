"""Anomaly detection in DuckDB SQL. Values are scaled by 10,000 to integers so that comparisons are exact.

``FINDINGS`` includes every finding column except ``narrative``, which is free text.
"""


def sales_series_sql(keys: str, metrics: str = 'revenue, orders, "returns"') -> str:
    """Build a query for the scaled total ``u`` by ``keys``, metric and date, excluding rows with a null key."""
    return f"""
SELECT * FROM (
    SELECT {keys}, metric, sale_date AS date, coalesce(sum(10000 * figure::DECIMAL(24,2)), 0)::HUGEINT AS u
    FROM store_days UNPIVOT INCLUDE NULLS (figure FOR metric IN ({metrics})) GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL"""


def _operations_series_sql(source: str, metrics: str) -> str:
    return f"""
SELECT '{source}' AS source, '{source.title()}' AS segment, metric, ops_date AS date,
       (10000 * figure::DECIMAL(24,4))::HUGEINT AS u
FROM daily_ops UNPIVOT (figure FOR metric IN ({metrics}))"""


def _finding_columns_sql(
    method: str, numerator: str, denominator: int, pct_base: str | None = None
) -> str:
    return f"""date, '{method}' AS method, u / 10000 AS actual, {numerator} / {10000 * denominator} AS expected,
       100 * ({denominator} * u - {numerator}) / nullif({pct_base or numerator}, 0) AS deviation_pct"""


def z_scores_sql(series_sql: str, keys: str) -> str:
    return f"""
SELECT {keys}, {_finding_columns_sql("Z-Score", "s", 30)}
FROM (SELECT *, count(*) OVER w AS n, sum(u) OVER w AS s, 30 * sum(u * u) OVER w - s * s AS scatter
      FROM ({series_sql}) WINDOW w AS (PARTITION BY {keys} ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
WHERE n = 30 AND scatter > 0 AND 100 * 29 * (30 * u - s) * (30 * u - s) >= 1024 * 30 * scatter"""


def _iqr_fences_sql(series_sql: str, keys: str) -> str:
    return f"""
SELECT {keys}, {_finding_columns_sql("IQR Fence", "q[2]", 1)}
FROM (SELECT *, quantile_cont(u::DOUBLE, [0.25, 0.5, 0.75]) OVER (PARTITION BY {keys}) AS q FROM ({series_sql}))
WHERE u < q[1] - 3 * (q[3] - q[1]) OR u > q[3] + 3 * (q[3] - q[1])"""


_KEYS = "source, segment, metric"
_CATEGORY_SERIES = sales_series_sql("'category' AS source, category AS segment")
_REGION_SERIES = sales_series_sql(
    "'region' AS source, 'Region: ' || region AS segment", "revenue, orders"
)
_SUPPORT_SERIES = _operations_series_sql(
    "support", "tickets_opened, csat_score, escalations"
)
_MARKETING_SERIES = _operations_series_sql("marketing", "conversions, roas, cpc")
_ALL_SERIES = " UNION ALL".join(
    [_CATEGORY_SERIES, _REGION_SERIES, _SUPPORT_SERIES, _MARKETING_SERIES]
)


def _weekly_changes_sql(first_sunday: str, last_sunday: str) -> str:
    return f"""
WITH points AS ({_CATEGORY_SERIES} UNION ALL {_MARKETING_SERIES}),
sundays AS (
    SELECT {_KEYS}, unnest(generate_series({first_sunday}, {last_sunday}, INTERVAL 7 DAY))::DATE AS sunday
    FROM (SELECT {_KEYS}, min(date) AS opens, max(date) AS closes FROM points GROUP BY ALL)),
weeks AS (
    SELECT {_KEYS}, sunday AS date, coalesce(sum(u), 0) AS u
    FROM sundays LEFT JOIN (SELECT *, date + (7 - isodow(date))::INT AS sunday FROM points) USING ({_KEYS}, sunday)
    GROUP BY {_KEYS}, sunday)
SELECT {_KEYS}, {_finding_columns_sql("WoW Change", "base", 1)}
FROM (SELECT *, lag(u) OVER (PARTITION BY {_KEYS} ORDER BY date) AS base FROM weeks)
WHERE base <> 0 AND 10 * abs(u - base) >= 4 * abs(base)"""


DAILY_SERIES = f"SELECT {_KEYS}, date, u / 10000 AS value FROM ({_ALL_SERIES})"

Z_SCORES = z_scores_sql(_ALL_SERIES, _KEYS)

IQR_FENCES = _iqr_fences_sql(_SUPPORT_SERIES, _KEYS)

WEEKLY_CHANGES = _weekly_changes_sql("opens + (7 - isodow(opens))::INT", "closes + 6")

FULL_WEEK_CHANGES = _weekly_changes_sql(
    "opens + (13 - isodow(opens + 6))::INT", "closes"
)

TREND_DEVIATIONS = f"""
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY {_KEYS} ORDER BY date) AS x FROM ({_CATEGORY_SERIES})),
sums AS (
    SELECT *, sum(x) OVER w AS sx, sum(u) OVER w AS su, sum(x * u) OVER w AS sxu
    FROM numbered WINDOW w AS (PARTITION BY {_KEYS} ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)),
-- For sixty consecutive places, 60 * sum(x * x) - sum(x) ** 2 is 1,079,700.
fitted AS (SELECT *, 1079700 * su + (60 * sxu - sx * su) * (60 * x - sx) AS line FROM sums WHERE x > 60)
SELECT {_KEYS}, {_finding_columns_sql("Trend Deviation", "line", 60 * 1079700, "abs(line)")}
FROM fitted WHERE line <> 0 AND 2 * abs({60 * 1079700} * u - line) >= abs(line)"""

_STORE_SERIES = sales_series_sql("store_id, category")

STORE_FINDINGS = f"""{z_scores_sql(_STORE_SERIES, "store_id, category, metric")}
UNION ALL {_iqr_fences_sql(_STORE_SERIES, "store_id, category, metric")}"""

SEVERITY = "if(abs(deviation_pct) < 20, 'info', if(abs(deviation_pct) < 40, 'warning', 'critical'))"

FINDINGS = f"""
SELECT *, {SEVERITY} AS severity, if(coalesce(deviation_pct, actual - expected) > 0, 'spike', 'drop') AS direction
FROM (({Z_SCORES}) UNION ALL ({WEEKLY_CHANGES}) UNION ALL ({TREND_DEVIATIONS}) UNION ALL ({IQR_FENCES}))
QUALIFY row_number() OVER (
    PARTITION BY {_KEYS}, date
    ORDER BY list_position(['critical', 'warning', 'info'], severity),
             list_position(['Z-Score', 'WoW Change', 'Trend Deviation', 'IQR Fence'], method)) = 1"""

CRITICAL_REGIONAL_FINDINGS = f"FROM ({FINDINGS}) WHERE severity = 'critical' AND contains(lower(segment), 'region:')"

KPI_CARDS = """
WITH aged AS (SELECT *, max(sale_date) OVER () - sale_date AS age FROM store_days),
sales AS (
    SELECT unnest(['Revenue (7d)', 'Orders (7d)']) AS card,
           coalesce(unnest([sum(revenue) FILTER (age <= 6), sum(orders) FILTER (age <= 6)]), 0) AS recent,
           coalesce(unnest([sum(revenue) FILTER (age BETWEEN 7 AND 13),
                            sum(orders) FILTER (age BETWEEN 7 AND 13)]), 0) AS earlier
    FROM aged)
SELECT card, recent::DOUBLE AS value, if(earlier = 0, 0, 100 * (recent - earlier)::DOUBLE / earlier) AS change_pct,
       change_pct > 0 AS is_good
FROM sales
UNION ALL
SELECT unnest(['Avg CSAT', 'Support Tickets (7d)', 'Avg ROAS']),
       unnest([avg(csat_score), coalesce(sum(tickets_opened), 0), avg(roas)]::DOUBLE[]), NULL, NULL
FROM daily_ops WHERE ops_date >= (SELECT max(sale_date) - 6 FROM store_days)"""

CHART_DATA = f"""
WITH found AS MATERIALIZED ({FINDINGS}),
labelled AS (
    SELECT unnest(['daily', 'month', 'category', 'region']) AS dataset,
           unnest([sale_date::VARCHAR, strftime(sale_date, '%Y-%m'), category, region]) AS label, revenue, orders
    FROM store_days)
SELECT dataset, label, coalesce(sum(revenue), 0)::DECIMAL(22,2) AS revenue, coalesce(sum(orders), 0)::BIGINT AS orders,
       NULL::BIGINT AS anomalies,
       if(dataset = 'daily', label IN (SELECT date::VARCHAR FROM found WHERE severity = 'critical'),
          NULL) AS is_critical
FROM labelled WHERE label IS NOT NULL GROUP BY dataset, label
UNION ALL
SELECT 'severity', level, NULL, NULL, (SELECT count(*) FROM found WHERE severity = level), NULL
FROM (SELECT unnest(['critical', 'warning', 'info']) AS level)"""
