"""Cohort analysis in DuckDB SQL."""

from tillbook.plans.sql import half_even, half_up

_COHORT_ORDERS_CTE = """
WITH aged AS (
    SELECT *, date_diff('month', cohort_month, order_date)::INT AS months_since_signup
    FROM (SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
          FROM shop_orders WHERE customer_id IS NOT NULL))"""

FIRST_ORDER_RETENTION = f"""{_COHORT_ORDERS_CTE}
SELECT *, {half_up("100 * active_users", "cohort_users")}::DOUBLE AS retention_rate_pct
FROM (SELECT cohort_month, months_since_signup, count(DISTINCT customer_id) AS active_users,
             (SELECT count(DISTINCT customer_id) FROM aged peers
              WHERE peers.cohort_month = aged.cohort_month) AS cohort_users
      FROM aged GROUP BY cohort_month, months_since_signup)"""

FIRST_ORDER_REVENUE = f"""{_COHORT_ORDERS_CTE}
SELECT DISTINCT cohort_month, months_since_signup,
       sum(order_value) OVER (PARTITION BY cohort_month, months_since_signup)::DECIMAL(22,2) AS cohort_revenue,
       sum(order_value) OVER (PARTITION BY cohort_month ORDER BY months_since_signup)::DECIMAL(22,2)
           AS cumulative_revenue
FROM aged"""

SIGNUP_RETENTION = f"""
WITH cells AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort,
           date_diff('month', signup_date, order_date)::INT AS months_since,
           count(DISTINCT customer_id) AS users
    FROM shop_orders JOIN subscribers USING (customer_id) WHERE order_date >= signup_date GROUP BY ALL),
rated AS (
    SELECT cells.*, opening.users AS cohort_size,
           {half_even("100 * cells.users", "opening.users", 1)}::DOUBLE AS retention_pct
    FROM cells LEFT JOIN cells opening ON opening.cohort = cells.cohort AND opening.months_since = 0)
SELECT *, avg(retention_pct) OVER (PARTITION BY months_since) AS avg_retention_pct FROM rated"""

MEAN_RETENTION_CURVE = f"""
SELECT months_since, count(retention_pct) AS cohorts, avg(retention_pct) AS avg_retention_pct
FROM ({SIGNUP_RETENTION}) GROUP BY months_since"""
