"""KPI reporting in DuckDB SQL."""

from tillbook.plans.sql import half_even, half_up

_COMPLETED_MONTHS_CTE = """
WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS month, sum(order_value)::DECIMAL(22,2) AS revenue,
           avg(order_value)::DOUBLE AS avg_order_value, count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers
    FROM shop_orders WHERE status = 'Completed' GROUP BY ALL)"""


def _revenue_growth_sql(prev_month_expr: str, prev_year_expr: str) -> str:
    return f"""{_COMPLETED_MONTHS_CTE},
based AS (
    SELECT *, sum(revenue) OVER (ORDER BY month)::DECIMAL(22,2) AS cumulative_revenue,
           {prev_month_expr} AS prev_month_revenue, {prev_year_expr} AS year_base
    FROM months m)
SELECT * EXCLUDE (year_base),
       {half_up("100 * (revenue - prev_month_revenue)", "prev_month_revenue")}::DOUBLE AS mom_growth_pct,
       {half_up("100 * (revenue - year_base)", "year_base")}::DOUBLE AS yoy_growth_pct
FROM based"""


REVENUE_GROWTH = _revenue_growth_sql(
    "lag(revenue) OVER (ORDER BY month)", "lag(revenue, 12) OVER (ORDER BY month)"
)

CALENDAR_REVENUE_GROWTH = _revenue_growth_sql(
    "(SELECT revenue FROM months WHERE month = m.month - INTERVAL 1 MONTH)",
    "(SELECT revenue FROM months WHERE month = m.month - INTERVAL 1 YEAR)",
)

_CUSTOMER_SPANS_CTE = """
WITH o AS (SELECT *, date_trunc('month', order_date)::DATE AS month FROM shop_orders),
spans AS (SELECT min(month) AS came, max(month) AS went FROM o WHERE customer_id IS NOT NULL GROUP BY customer_id)"""

ACQUISITION_AND_CHURN = f"""{_CUSTOMER_SPANS_CTE},
flow AS (
    SELECT month, count(DISTINCT customer_id) AS active_count,
           (SELECT count(*) FROM spans WHERE came = month) AS new_customers,
           (SELECT count(*) FROM spans
            WHERE went = month - INTERVAL 1 MONTH AND went < '2023-11-01') AS churned_customers
    FROM o GROUP BY month),
based AS (SELECT *, lag(active_count) OVER (ORDER BY month) AS base FROM flow)
SELECT * EXCLUDE (base), {half_up("100 * churned_customers", "base")}::DOUBLE AS churn_rate_pct,
       {half_up("100 * nullif(new_customers, 0)", "base")}::DOUBLE AS new_customer_rate_pct
FROM based"""

TOP_PRODUCTS = f"""
WITH sold AS (
    SELECT product_id, name AS product_name, category, count(*) AS units_sold,
           sum(quantity * unit_price::DECIMAL(24,2))::DECIMAL(22,2) AS gross_revenue,
           (gross_revenue - sum(quantity * cost_price::DECIMAL(24,2)))::DECIMAL(22,2) AS gross_profit
    FROM order_lines JOIN (SELECT DISTINCT * FROM product_records) USING (product_id)
    WHERE order_id IN (SELECT order_id FROM shop_orders WHERE status = 'Completed')
    GROUP BY product_id, name, category)
SELECT *, {half_up("100 * gross_profit", "gross_revenue")}::DOUBLE AS margin_pct,
       rank() OVER (ORDER BY gross_revenue DESC NULLS LAST) AS revenue_rank,
       rank() OVER (ORDER BY (100 * gross_profit) / nullif(100 * gross_revenue, 0) DESC NULLS LAST) AS margin_rank,
       rank() OVER (PARTITION BY category ORDER BY gross_revenue DESC NULLS LAST) AS rank_in_category
FROM sold QUALIFY revenue_rank <= 20"""

MONTHLY_NPS = f"""
WITH counted AS (
    SELECT survey_month, count(*) AS total_responses, count(*) FILTER (score >= 9) AS promoters,
           count(*) FILTER (coalesce(score, 0) < 7) AS detractors
    FROM nps_surveys GROUP BY survey_month),
scored AS (
    SELECT *, {half_up("100 * (promoters - detractors)", "total_responses", 1)}::DOUBLE AS nps_score FROM counted)
SELECT *, avg(nps_score) OVER (ORDER BY survey_month ROWS 2 PRECEDING) AS rolling_3m_nps FROM scored"""

_MONTHLY_KPIS_CTE = f"""{_CUSTOMER_SPANS_CTE},
totals AS (
    SELECT month, sum(order_value) FILTER (status = 'Completed') AS revenue,
           avg(order_value) FILTER (status = 'Completed') AS aov, count(DISTINCT customer_id) AS active,
           (SELECT count(*) FROM spans WHERE came = month) AS new_customers,
           (SELECT 100 * sum((went = month - INTERVAL 1 MONTH)::INT) / count(*)
            FROM spans WHERE came < month) AS churn_rate,
           (SELECT 100 * sum(CASE WHEN score >= 9 THEN 1 WHEN score >= 7 THEN 0 ELSE -1 END) / count(*)
            FROM nps_surveys WHERE date_trunc('month', survey_month) = month) AS nps,
           (SELECT sum(ad_spend) FROM daily_ops WHERE date_trunc('month', ops_date) = month) AS spend,
           (SELECT nullif(sum(conversions), 0) FROM daily_ops WHERE date_trunc('month', ops_date) = month) AS won
    FROM o GROUP BY month),
kpis AS (SELECT *, revenue / nullif(active, 0) AS cltv, spend / won AS cac FROM totals)"""

MONTHLY_BANDS = f"""{_MONTHLY_KPIS_CTE}
SELECT month, churn_rate, ['green', 'amber', 'red'][1 + (churn_rate > 3)::INT + (churn_rate > 5)::INT] AS churn_band,
       cltv, cac, {half_even("revenue * won::BIGINT", "active * spend")}::DOUBLE AS cltv_cac,
       ['red', 'amber', 'green'][1 + (cltv_cac >= 2)::INT + (cltv_cac >= 3)::INT] AS cltv_cac_band,
       nps, nps >= 50 AS nps_good
FROM kpis"""

CARDS = f"""{_MONTHLY_KPIS_CTE},
figures AS (
    SELECT unnest(['revenue', 'new_customers', 'aov', 'churn_rate', 'nps', 'cltv_cac']) AS kpi, month,
           unnest([revenue, new_customers, aov, churn_rate, nps, cltv / nullif(cac, 0)]::DOUBLE[]) AS value
    FROM kpis),
latest AS (
    SELECT *, lag(value) OVER (PARTITION BY kpi ORDER BY month) AS previous
    FROM figures QUALIFY month = max(month) OVER ())
SELECT *, if(previous = 0, 0 * value, 100 * (value - previous) / previous) AS change_pct,
       if(kpi = 'churn_rate', change_pct <= 0, change_pct > 0) AS is_good
FROM latest"""

SUPPORT_TICKETS = """
SELECT *, (SELECT sum(tickets_opened) FROM daily_ops WHERE date_trunc('month', ops_date) = month)::BIGINT AS tickets
FROM (SELECT date_trunc('month', order_date)::DATE AS month,
             (avg(order_value) FILTER (status = 'Completed'))::DOUBLE AS aov
      FROM shop_orders GROUP BY 1)"""
