"""Returns analysis in DuckDB SQL."""

from tillbook.plans.sql import half_up, build_rolling_avg_rate_sql

_ORDERS_CTE = """
WITH o AS (
    SELECT *, (status IS NOT DISTINCT FROM 'Returned')::INT AS back,
           ['1-3 days', '4-7 days', '8-10 days', '11+ days'][speed] AS delivery_bucket
    FROM (SELECT *, list_position([delivery_days <= 3, delivery_days <= 7, delivery_days <= 10, true], true) AS speed
          FROM shop_orders))"""
_RETURN_RATE = half_up("100 * sum(back)", "count(*)") + "::DOUBLE"
_MEAN_ORDER_VALUE = half_up("sum(order_value)", "count(order_value)")
_LOST_REVENUE = "sum(order_value * back)::DECIMAL(22,2)"

RATES_BY_CATEGORY = f"""{_ORDERS_CTE}
SELECT category, count(*) AS total_orders, sum(back)::BIGINT AS total_returns, {_RETURN_RATE} AS return_rate_pct,
       {_MEAN_ORDER_VALUE} AS avg_order_value, {_LOST_REVENUE} AS lost_revenue,
       CASE WHEN 4 * sum(back) > count(*) THEN 'red' WHEN 5 * sum(back) > count(*) THEN 'amber' ELSE 'green' END AS band
FROM o GROUP BY category"""

RATES_BY_CHANNEL = f"""{_ORDERS_CTE}
SELECT channel, count(*) AS total_orders, sum(back)::BIGINT AS total_returns, {_RETURN_RATE} AS return_rate_pct,
       {_LOST_REVENUE} AS revenue_lost
FROM o GROUP BY channel"""

RATES_BY_DELIVERY_SPEED = f"""{_ORDERS_CTE}
SELECT delivery_bucket, speed AS bucket_order, count(*) AS orders, {_RETURN_RATE} AS return_rate_pct,
       {_MEAN_ORDER_VALUE} AS avg_order_value
FROM o GROUP BY delivery_bucket, speed"""

MONTHLY_RATES = f"""{_ORDERS_CTE}
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS total_orders, sum(back)::BIGINT AS "returns",
       {_RETURN_RATE} AS return_rate_pct, {build_rolling_avg_rate_sql("sum(back)", "count(*)", "order_month")} AS moving_avg_3m
FROM o GROUP BY order_month"""

HIGH_RISK_SEGMENTS = f"""{_ORDERS_CTE}
SELECT category, channel, delivery_bucket, count(*) AS segment_orders, {_RETURN_RATE} AS segment_return_rate,
       sum(order_value)::DECIMAL(22,2) AS segment_revenue
FROM o GROUP BY category, channel, delivery_bucket HAVING 10 * sum(back) > 3 * count(*)"""

COMBINED_SUMMARY = f"""{_ORDERS_CTE}
SELECT if(grouping(channel) = 1, 'Category Return Rates', 'Channel Performance') AS analysis_type,
       coalesce(category, channel) AS dimension, {_RETURN_RATE} AS metric, count(*) AS volume
FROM o GROUP BY GROUPING SETS ((category), (channel))"""

RANKS_IN_REGION = f"""{_ORDERS_CTE}
SELECT region, category, {_RETURN_RATE} AS return_rate_pct,
       rank() OVER (PARTITION BY region ORDER BY sum(back) / count(*) DESC) AS rank_in_region,
       sum(order_value)::DECIMAL(22,2) AS total_revenue, {_LOST_REVENUE} AS revenue_at_risk
FROM o GROUP BY region, category"""

REASON_BREAKDOWN = f"""
WITH explained AS (FROM shop_orders WHERE status = 'Returned' AND return_reason IS NOT NULL)
SELECT return_reason, category, count(*) AS return_count,
       {half_up("100 * count(*)", "SELECT count(*) FROM explained")}::DOUBLE AS pct_of_total_returns,
       {_MEAN_ORDER_VALUE} AS avg_return_value
FROM explained GROUP BY return_reason, category"""

FINDINGS = f"""{_ORDERS_CTE},
worst_category AS (
    SELECT category AS name, 100 * sum(back) / count(*) AS rate FROM o WHERE category IS NOT NULL
    GROUP BY category ORDER BY rate DESC, category LIMIT 1),
worst_channel AS (
    SELECT channel AS name, 100 * sum(back) / count(*) AS rate FROM o WHERE channel IS NOT NULL
    GROUP BY channel ORDER BY rate DESC, channel LIMIT 1),
main_reason AS (
    SELECT return_reason AS name, count(*) AS n FROM o WHERE back = 1 AND return_reason IS NOT NULL
    GROUP BY return_reason ORDER BY n DESC, return_reason LIMIT 1)
SELECT count(*) AS total_orders, coalesce(sum(back), 0)::BIGINT AS total_returns,
       100 * sum(back) / count(*) AS return_rate_pct,
       (SELECT name FROM worst_category) AS top_category, (SELECT rate FROM worst_category) AS top_category_rate_pct,
       (SELECT name FROM main_reason) AS top_reason, (SELECT n FROM main_reason) AS top_reason_count,
       (SELECT name FROM worst_channel) AS worst_channel, (SELECT rate FROM worst_channel) AS worst_channel_rate_pct
FROM o"""
