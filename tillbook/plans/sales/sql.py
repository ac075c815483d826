"""DuckDB reference queries for the sales dashboard."""

from tillbook.plans.sql import half_even

_SALES_CTE = f"""
WITH priced AS (
    SELECT *, {half_even("quantity * unit_price::DECIMAL(24,2) * (100 - discount_pct)", "100")} AS earned
    FROM shop_orders),
costed AS (SELECT *, earned - quantity * cost_per_unit::DECIMAL(24,2) AS gained FROM priced),
sales AS (SELECT *, {half_even("100 * gained", "earned")} AS order_margin FROM costed)"""

REVENUE_BREAKDOWNS = f"""{_SALES_CTE},
labelled AS (
    SELECT unnest(['month', 'quarter', 'category', 'region', 'channel']) AS dimension,
           unnest([strftime(order_date, '%Y-%m'), 'Q' || quarter(order_date), category, region, channel]) AS label,
           coalesce(earned, 0) AS earned, coalesce(gained, 0) AS gained
    FROM sales)
SELECT dimension, label, sum(earned)::DECIMAL(22,2) AS revenue, sum(gained)::DECIMAL(22,2) AS profit,
       100 * sum(earned) / nullif(sum(sum(earned)) OVER (PARTITION BY dimension), 0) AS share_pct
FROM labelled WHERE label IS NOT NULL GROUP BY dimension, label"""

TOP_REPS = f"""{_SALES_CTE},
reps AS (
    SELECT sales_rep, coalesce(sum(earned), 0)::DECIMAL(22,2) AS total, avg(order_margin)::DOUBLE AS margin
    FROM sales WHERE sales_rep IS NOT NULL GROUP BY sales_rep)
SELECT sales_rep, row_number() OVER (ORDER BY total DESC, sales_rep)::INT AS rank, total, margin
FROM reps QUALIFY rank <= 10"""

KPI_SUMMARY = f"""{_SALES_CTE}
SELECT coalesce(sum(earned), 0)::DECIMAL(22,2) AS total_revenue,
       coalesce(sum(gained), 0)::DECIMAL(22,2) AS total_profit,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold, avg(order_margin)::DOUBLE AS avg_margin,
       (SELECT region FROM sales WHERE region IS NOT NULL
        GROUP BY region ORDER BY coalesce(sum(earned), 0) DESC, region LIMIT 1) AS top_region,
       (SELECT category FROM sales WHERE category IS NOT NULL
        GROUP BY category ORDER BY coalesce(sum(earned), 0) DESC, category LIMIT 1) AS top_category
FROM sales"""
