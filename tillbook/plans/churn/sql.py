"""Churn analysis in DuckDB SQL, as of 2024-01-01."""

from tillbook.plans.sql import half_up, build_histogram_sql, build_rolling_avg_rate_sql

FLAGS = """
SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS total_orders,
       sum(order_value)::DECIMAL(22,2) AS total_spent, avg(order_value)::DOUBLE AS avg_order_value,
       (DATE '2024-01-01' - last_order_date)::INT AS days_since_last_order, plan, s.region, signup_date,
       (DATE '2024-01-01' - signup_date) / 30 AS tenure_months, (days_since_last_order > 90)::INT AS is_churned
FROM subscribers s JOIN shop_orders USING (customer_id) GROUP BY customer_id, plan, s.region, signup_date"""

_RATE = half_up("100 * sum(is_churned)", "count(*)") + "::DOUBLE AS churn_rate_pct"
_TENURE_BUCKET_INDEX = "1 + " + " + ".join(
    f"(tenure_months > {months})::INT" for months in (6, 12, 24, 36)
)

CHURN_BY_SEGMENT = f"""
SELECT plan, region, count(*) AS total_customers, sum(is_churned)::BIGINT AS churned, {_RATE},
       {half_up("sum(total_spent)", "count(total_spent)")} AS avg_cltv,
       {half_up("sum(DATE '2024-01-01' - signup_date)", "30 * count(*)", 1)}::DOUBLE AS avg_tenure_months
FROM ({FLAGS}) GROUP BY plan, region"""

CHURN_BY_TENURE = f"""
SELECT ['0-6 months', '7-12 months', '13-24 months', '25-36 months', '36+ months'][bucket_order] AS tenure_bucket,
       bucket_order, count(*) AS customers, sum(is_churned)::BIGINT AS churned, {_RATE}
FROM (SELECT *, {_TENURE_BUCKET_INDEX} AS bucket_order FROM ({FLAGS})) GROUP BY bucket_order"""

MONTHLY_CHURN = f"""
SELECT date_trunc('month', last_order_date)::DATE AS month, count(*) AS customers_at_risk,
       sum(is_churned)::BIGINT AS churned_count, {_RATE},
       {build_rolling_avg_rate_sql("sum(is_churned)", "count(*)", "month")} AS rolling_3m_churn
FROM ({FLAGS}) GROUP BY month"""

RULE_RISK_LIST = f"""
WITH pointed AS (
    SELECT customer_id, f.plan, f.region, tenure_months, days_since_last_order, support_calls, late_payments,
           if(tenure_months < 12, 30, 0) + if(support_calls > 7, 25, 0) + if(late_payments > 3, 25, 0)
           + if(f.plan = 'Basic', 10, 0) + if(complaints_6m > 2, 10, 0) AS points
    FROM ({FLAGS}) f JOIN subscribers USING (customer_id)
    WHERE coalesce(support_calls, late_payments, complaints_6m) IS NOT NULL)
SELECT * EXCLUDE (points), (points * 0.01)::DECIMAL(3,2) AS churn_score,
       if(points >= 60, 'High Risk', 'Medium Risk') AS risk_segment, rank() OVER (ORDER BY points DESC) AS risk_rank
FROM pointed WHERE points >= 30"""

RATES_BY_FACTOR = f"""
WITH labelled AS (
    SELECT unnest(['overall', 'plan', 'region', 'late_payments', 'tenure']) AS driver,
           unnest(['all', plan, region, late_payments::VARCHAR,
                   if(tenure_months > 0 AND tenure_months <= 60,
                      ['0-6m', '7-12m', '13-24m', '25-36m', '37-60m'][{_TENURE_BUCKET_INDEX}], NULL)]) AS label,
           churned = 1 AS cancelled
    FROM (SELECT *, (DATE '2024-01-01' - signup_date) / 30 AS tenure_months FROM subscribers))
SELECT driver, label, count(*) AS customers, count(*) FILTER (cancelled) AS churned,
       100 * churned / customers AS churn_rate_pct
FROM labelled WHERE label IS NOT NULL GROUP BY driver, label"""

_OUTCOME = "if(churned = 1, 'Churned', 'Stayed')"

SUPPORT_CALL_DISTRIBUTION = f"""
WITH calls AS (SELECT {_OUTCOME} AS outcome, support_calls::DOUBLE AS n FROM subscribers WHERE n IS NOT NULL),
boxes AS (
    SELECT outcome, count(*) AS customers, min(n) AS min_calls, quantile_cont(n, 0.25) AS q1, median(n) AS median,
           quantile_cont(n, 0.75) AS q3, max(n) AS max_calls
    FROM calls GROUP BY outcome)
SELECT *, (SELECT count(*) FROM calls
           WHERE calls.outcome = boxes.outcome AND greatest(q1 - n, n - q3) > 1.5 * (q3 - q1)) AS outliers
FROM boxes"""

CHARGES_HISTOGRAM = f"""
SELECT label AS outcome, bin, lower_edge, upper_edge, n AS customers
FROM ({build_histogram_sql(f"SELECT {_OUTCOME} AS label, monthly_charges AS v FROM subscribers", 30)})"""

FINDINGS = """
WITH s AS (SELECT plan, region, 100 * (churned = 1)::INT AS gone FROM subscribers),
riskiest AS (SELECT region, avg(gone) AS rate FROM s WHERE region IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1)
SELECT count(*) AS total_customers, count(*) FILTER (gone > 0) AS churned, avg(gone) AS churn_rate_pct,
       avg(gone) FILTER (plan = 'Basic') AS basic_rate_pct, avg(gone) FILTER (plan = 'Premium') AS premium_rate_pct,
       (SELECT region FROM riskiest) AS riskiest_region, (SELECT rate FROM riskiest) AS riskiest_region_rate_pct
FROM s"""
