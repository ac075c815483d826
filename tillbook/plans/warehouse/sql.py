"""Warehouse loads, checks and analyses in DuckDB SQL, as of 2024-01-01.

Surrogate keys have no fixed values, so ``CUSTOMER_VERSIONS`` and ``SALES_FACT`` omit them.
"""

from tillbook.plans.etl.sql import PRICE_TIER
from tillbook.plans.sql import half_up

TRACKED_COLUMNS = "name, email, city, state, segment, is_active, credit_limit"

_LINES_CTE = f"""
WITH netted AS (
    SELECT *, city || state || region IS NOT NULL AS placed, quantity * unit_price::DECIMAL(24,2) AS gross,
           quantity * unit_cost::DECIMAL(24,2) AS outlay,
           {half_up("gross * (100 - coalesce(discount_pct, 0))", "100")} AS net,
           customer_id IN (SELECT customer_id FROM customer_records) AS has_customer
    FROM order_lines),
catalogue AS (
    SELECT DISTINCT product_id, name, category, brand, {PRICE_TIER} AS price_tier, true AS listed FROM product_records),
l AS (
    SELECT *, net - outlay AS profit, {half_up("100 * (net - outlay)", "net")} AS margin,
           is_returned = 0 AND is_cancelled = 0 AS kept
    FROM netted LEFT JOIN catalogue USING (product_id))"""
_TOTAL_NET_REVENUE = "sum(net)::DECIMAL(22,2)"
_TOTAL_PROFIT = "sum(profit)::DECIMAL(22,2)"
_AVG_NET_REVENUE = half_up("sum(net)", "count(net)")
_AVG_MARGIN = half_up("sum(margin)", "count(margin)") + "::DOUBLE"
_MONTH_COLUMNS = "year(order_date)::INT AS year, month(order_date)::INT AS month_number, monthname(order_date) AS month_name"

SOURCE_KEY_CHECKS = " UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS total_rows, count(DISTINCT {key}) AS distinct_keys,
       count(DISTINCT {key}) FILTER (copies > 1) AS repeated_keys, total_rows - distinct_keys AS surplus_rows,
       coalesce(max(copies), 0) AS max_rows_per_key, surplus_rows = 0 AS passed
FROM (SELECT {key}, count(*) OVER (PARTITION BY {key}) AS copies FROM {table})"""
    for table, key in [
        ("shop_orders", "order_id"),
        ("order_lines", "order_line_id"),
        ("customer_records", "customer_id"),
        ("product_records", "product_id"),
    ]
)

SOURCE_FOREIGN_KEY_CHECKS = " UNION ALL".join(
    f"""
SELECT '{child}' AS child_table, '{key}' AS child_column, '{parent}' AS parent_table, count(*) AS total_rows,
       count(*) - count({key}) AS null_rows, count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_keys,
       orphan_rows = 0 AS passed
FROM (SELECT {key}, if({key} IN (SELECT {key} FROM {parent}), NULL, {key}) AS orphan FROM {child})"""
    for child, key, parent in [
        ("order_lines", "order_id", "shop_orders"),
        ("order_lines", "customer_id", "customer_records"),
        ("order_lines", "product_id", "product_records"),
        ("shop_orders", "customer_id", "customer_records"),
    ]
)

DATE_DIMENSION = """
WITH span AS (
    SELECT min(year(order_date)) AS opens, greatest(max(year(order_date)), opens + 4) AS closes FROM order_lines),
days AS (
    SELECT unnest(generate_series(make_date(opens, 1, 1), make_date(closes, 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM span)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, isodow(d)::INT AS day_of_week, dayname(d) AS day_name,
       day(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year, week(d)::INT AS week_of_year,
       month(d)::INT AS month_number, monthname(d) AS month_name, monthname(d)[:3] AS month_abbr,
       quarter(d)::INT AS quarter, 'Q' || quarter(d) AS quarter_name, year(d)::INT AS year, isodow(d) > 5 AS is_weekend,
       false AS is_holiday, year(d)::INT AS fiscal_year, quarter(d)::INT AS fiscal_quarter
FROM days"""

CUSTOMER_VERSIONS = f"""
WITH daily AS (FROM customer_records QUALIFY record_id = max(record_id) OVER (PARTITION BY customer_id, changed_on)),
changes AS (
    FROM daily
    QUALIFY row({TRACKED_COLUMNS}) IS DISTINCT FROM lag(row({TRACKED_COLUMNS})) OVER (PARTITION BY customer_id ORDER BY changed_on))
SELECT customer_id, {TRACKED_COLUMNS}, changed_on AS effective_start,
       lead(changed_on) OVER (PARTITION BY customer_id ORDER BY changed_on) AS effective_end,
       effective_end IS NULL AS is_current
FROM changes"""

SALES_FACT = f"""{_LINES_CTE},
versions AS ({CUSTOMER_VERSIONS})
SELECT order_line_id, order_id, strftime(order_date, '%Y%m%d')::INT AS date_key, customer_id,
       coalesce((SELECT max(effective_start) FROM versions v
                 WHERE v.customer_id = l.customer_id AND effective_start <= order_date),
                (SELECT min(effective_start) FROM versions v WHERE v.customer_id = l.customer_id)) AS version_start,
       product_id, quantity, gross::DECIMAL(22,2) AS gross_revenue, (gross - net)::DECIMAL(22,2) AS discount_amount,
       net AS net_revenue, outlay::DECIMAL(22,2) AS cost_of_goods, profit::DECIMAL(22,2) AS gross_profit,
       margin::DOUBLE AS profit_margin_pct, is_returned, is_cancelled
FROM l WHERE has_customer AND listed"""

SALES_WITH_ORDER_DETAILS = f"""
SELECT order_line_id, order_id, date_key, status AS order_status, payment AS payment_method, warehouse_id,
       o.order_id IS NOT NULL AS order_found, net_revenue, is_returned, is_cancelled
FROM ({SALES_FACT}) LEFT JOIN (SELECT DISTINCT * FROM shop_orders) o USING (order_id)"""

MONTHLY_SNAPSHOT = f"""{_LINES_CTE}
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, quarter(order_date)::INT AS quarter, customer_id,
       product_id, if(placed, city, NULL) AS city, if(placed, state, NULL) AS state, if(placed, region, NULL) AS region,
       count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS total_units,
       sum(gross)::DECIMAL(22,2) AS gross_revenue, {_TOTAL_NET_REVENUE} AS net_revenue, {_TOTAL_PROFIT} AS total_profit,
       {_AVG_NET_REVENUE} AS avg_order_value, count(*) FILTER (is_returned = 1) AS return_count,
       {half_up("100 * count(*) FILTER (is_returned = 1)", "count(*)")}::DOUBLE AS return_rate_pct
FROM l WHERE has_customer AND listed GROUP BY 1, 2, 3, 4, 5, 6, 7, 8"""

STAR_ROW_COUNTS = _LINES_CTE + " UNION ALL".join(
    f"\nSELECT '{table}' AS table_name, count(*) AS row_count FROM ({query})"
    for table, query in {
        "dim_date": DATE_DIMENSION,
        "dim_customer": CUSTOMER_VERSIONS,
        "dim_product": "FROM catalogue",
        "dim_geography": "SELECT DISTINCT city, state, region FROM l WHERE placed",
        "dim_channel": "SELECT DISTINCT channel FROM l WHERE channel IS NOT NULL",
        "fact_sales": "FROM l WHERE has_customer AND listed",
        "rejected_lines": "FROM l WHERE NOT has_customer OR listed IS NULL",
        "fact_monthly_sales_agg": MONTHLY_SNAPSHOT,
    }.items()
)

MONTHLY_REVENUE = f"""{_LINES_CTE},
months AS (
    SELECT {_MONTH_COLUMNS}, 'Q' || quarter(order_date) AS quarter_name, {_TOTAL_NET_REVENUE} AS net_revenue, {_TOTAL_PROFIT} AS gross_profit,
           count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
           {_AVG_NET_REVENUE} AS avg_order_value
    FROM l WHERE kept GROUP BY 1, 2, 3, 4)
SELECT *, (SELECT {_TOTAL_NET_REVENUE} FROM l
           WHERE kept AND year(order_date) = months.year AND month(order_date) <= month_number) AS ytd_revenue
FROM months"""

ROLLING_REVENUE = f"""{_LINES_CTE}
SELECT *, {half_up("sum(monthly_revenue) OVER w", "count(monthly_revenue) OVER w")} AS rolling_3m_avg,
       lag(monthly_revenue) OVER (ORDER BY year, month_number) AS prev_month_revenue,
       {half_up("100 * (monthly_revenue - prev_month_revenue)", "prev_month_revenue")}::DOUBLE AS mom_growth_pct
FROM (SELECT {_MONTH_COLUMNS}, {_TOTAL_NET_REVENUE} AS monthly_revenue FROM l WHERE is_cancelled = 0 GROUP BY 1, 2, 3)
WINDOW w AS (ORDER BY year, month_number ROWS 2 PRECEDING)"""

PRODUCT_PERFORMANCE = f"""{_LINES_CTE}
SELECT *, rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS revenue_rank,
       rank() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST) AS rank_in_category
FROM (SELECT category, name AS product_name, brand, price_tier, sum(quantity)::BIGINT AS units_sold,
             {_TOTAL_NET_REVENUE} AS total_revenue, {_TOTAL_PROFIT} AS total_profit, {_AVG_MARGIN} AS avg_margin_pct
      FROM l WHERE listed AND is_returned = 0 GROUP BY 1, 2, 3, 4)"""

CATEGORY_RANKING = f"""{_LINES_CTE}
SELECT *, rank() OVER (ORDER BY category_revenue DESC NULLS LAST) AS revenue_rank,
       {half_up("100 * category_revenue", "sum(category_revenue) OVER ()")}::DOUBLE AS revenue_share_pct,
       sum(category_revenue) OVER (ORDER BY category_revenue DESC NULLS LAST, category NULLS LAST)::DECIMAL(22,2)
           AS running_total
FROM (SELECT category, {_TOTAL_NET_REVENUE} AS category_revenue, count(DISTINCT order_id) AS order_count,
             count(DISTINCT customer_id) AS unique_customers, {_AVG_MARGIN} AS avg_margin
      FROM l WHERE listed AND kept GROUP BY category)"""

CATEGORY_GROWTH = f"""{_LINES_CTE},
years AS (
    SELECT year(order_date)::INT AS year, category, {_TOTAL_NET_REVENUE} AS current_revenue,
           count(DISTINCT order_id) AS current_orders
    FROM l WHERE listed AND is_returned = 0 GROUP BY 1, 2)
SELECT year, category, current_revenue, prev_revenue,
       {half_up("100 * (current_revenue - prev_revenue)", "prev_revenue")}::DOUBLE AS yoy_growth_pct, current_orders,
       {half_up("current_revenue", "current_orders")} AS revenue_per_order
FROM (SELECT *, (SELECT current_revenue FROM years WHERE category = y.category AND year = y.year - 1) AS prev_revenue
      FROM years y)"""

GEO_REVENUE = f"""{_LINES_CTE}
SELECT *, rank() OVER (PARTITION BY region ORDER BY total_revenue DESC NULLS LAST) AS rank_in_region,
       {half_up("100 * total_revenue", "sum(total_revenue) OVER (PARTITION BY region)")}::DOUBLE
           AS pct_of_region_revenue
FROM (SELECT region, state, city, count(DISTINCT order_id) AS total_orders,
             count(DISTINCT customer_id) AS unique_customers,
             {_TOTAL_NET_REVENUE} AS total_revenue, {_AVG_NET_REVENUE} AS avg_order_value, {_TOTAL_PROFIT} AS total_profit
      FROM l WHERE placed AND is_cancelled = 0 GROUP BY 1, 2, 3)"""

SPEND_QUARTILES = f"""{_LINES_CTE},
buyers AS (
    SELECT customer_id, if(placed, city, NULL) AS city, if(placed, region, NULL) AS region,
           count(DISTINCT order_id) AS total_orders, {_TOTAL_NET_REVENUE} AS total_spent,
           count(DISTINCT strftime(order_date, '%Y%m')) AS active_months, bool_or(order_date >= '2023-10-03') AS recent
    FROM l WHERE kept AND has_customer GROUP BY 1, 2, 3)
SELECT * EXCLUDE (recent), {half_up("total_spent", "active_months")} AS avg_monthly_spend,
       ntile(4) OVER (ORDER BY total_spent DESC NULLS LAST, customer_id, city NULLS LAST, region NULLS LAST)::INT
           AS spend_quartile,
       ['Champion', 'Loyal', 'Potential', 'New', 'At Risk'][list_position(
           [total_orders >= 10 AND total_spent >= 50000, total_orders >= 5 AND total_spent >= 20000,
            total_orders >= 3 AND total_spent >= 5000, recent, true], true)] AS rfm_segment
FROM buyers"""

CUSTOMER_SEGMENTS = f"""
SELECT rfm_segment, count(*) AS customer_count, {half_up("sum(total_spent)", "count(total_spent)")} AS avg_cltv,
       {half_up("sum(total_orders)", "count(*)", 1)}::DOUBLE AS avg_orders,
       sum(total_spent)::DECIMAL(22,2) AS segment_revenue
FROM ({SPEND_QUARTILES}) GROUP BY rfm_segment"""

# Exact baselines for validating the approximate results.
EXACT_MONTHLY_CUSTOMERS = f"""{_LINES_CTE},
dated AS (SELECT *, date_trunc('month', order_date)::DATE AS month FROM l WHERE kept)
SELECT month, region, count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       (SELECT count(DISTINCT customer_id) FROM dated y
        WHERE y.region IS NOT DISTINCT FROM m.region
          AND y.month BETWEEN date_trunc('year', m.month) AND m.month) AS ytd_customers
FROM dated m GROUP BY month, region"""

CUSTOMER_SPEND = f"""{_LINES_CTE}
SELECT customer_id, {_TOTAL_NET_REVENUE} AS total_spent FROM l WHERE kept AND unit_price IS NOT NULL GROUP BY customer_id"""

CUSTOMER_LIFESPANS = f"""{_LINES_CTE},
openers AS (
    SELECT r.* FROM customer_records r JOIN ({CUSTOMER_VERSIONS}) v
        ON v.customer_id = r.customer_id AND is_current AND changed_on = effective_start
    QUALIFY record_id = max(record_id) OVER (PARTITION BY r.customer_id))
SELECT customer_id, if(placed, l.city, NULL) AS city, if(placed, region, NULL) AS region, o.name AS customer_name,
       segment, if(try_cast(o.signup_date AS DATE)::TEXT = o.signup_date, o.signup_date, NULL)::DATE AS signup_date,
       min(order_date) AS first_purchase, max(order_date) AS last_purchase,
       (last_purchase - first_purchase)::INT AS customer_lifespan_days, {_AVG_NET_REVENUE} AS avg_order_value
FROM l JOIN openers o USING (customer_id) WHERE kept GROUP BY 1, 2, 3, 4, 5, 6"""
