"""The cleaning rules in DuckDB SQL, with a fixed as-of date of 2024-01-01."""

from tillbook.plans.sql import half_even

PRICE_TIER = """CASE WHEN list_price > 1000 THEN 'Luxury' WHEN list_price > 500 THEN 'Premium'
                     WHEN list_price > 100 THEN 'Mid-range' WHEN list_price > 0 THEN 'Budget' END"""

CLEAN_CUSTOMERS = r"""
WITH firsts AS (
    SELECT *, regexp_replace(segment, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g') AS bare,
           if(regexp_full_match(signup_date, '\d{4}-\d{2}-\d{2}') AND signup_date > '0001',
              try_cast(signup_date AS DATE), NULL) AS signed_up
    FROM customer_records QUALIFY record_id = min(record_id) OVER (PARTITION BY customer_id))
SELECT customer_id, name, coalesce(email, 'no-email@unknown.com') AS email,
       if(city = 'Unknown', 'Not Specified', city) AS city,
       if(bare = '', '', array_to_string(
           [if(i > 1 AND regexp_matches(bare[i - 1], '\p{L}'), lower(bare[i]), upper(bare[i]))
            FOR i IN range(1, length(bare) + 1)], '')) AS segment,
       signed_up AS signup_date, is_active, credit_limit, (DATE '2024-01-01' - signed_up)::INT AS tenure_days
FROM firsts"""

CLEAN_ORDERS = f"""
WITH once AS (SELECT DISTINCT * FROM shop_orders),
priced AS (
    SELECT order_id, customer_id, order_date, category, quantity,
           coalesce(unit_price, (SELECT median(unit_price::DECIMAL(18,3)) FROM once))::DECIMAL(13,3) AS unit_price,
           discount_pct, status, warehouse_id
    FROM once),
grossed AS (SELECT *, {half_even("quantity * unit_price::DECIMAL(24,3)")} AS gross_revenue FROM priced)
SELECT *, {half_even("gross_revenue * (100 - discount_pct)", "100")} AS net_revenue,
       strftime(order_date, '%Y-%m') AS order_month, 'Q' || quarter(order_date) AS order_quarter,
       if(status = 'Completed', 1, 0) AS is_completed, if(status = 'Returned', 1, 0) AS is_returned
FROM grossed"""

# Expected output of the approximate price imputation, excluding the estimated ``filled_price`` column.
ORDER_PRICES = "SELECT DISTINCT order_id, unit_price, unit_price IS NULL AS was_filled FROM shop_orders"

CLEAN_PRODUCTS = f"""
SELECT DISTINCT *, {half_even("100 * (list_price - cost_price)", "list_price")}::DOUBLE AS margin_pct,
       {PRICE_TIER} AS price_tier, if(stock_qty < 20, 1, 0) AS is_low_stock
FROM product_records"""

LOAD_VALIDATION = f"""
SELECT (SELECT count(DISTINCT customer_id) FROM customer_records) AS customers,
       (SELECT count(DISTINCT product_id) FROM product_records) AS products, count(*) AS orders,
       (sum(net_revenue) FILTER (is_completed = 1))::DECIMAL(22,2) AS completed_revenue,
       count(*) - count(unit_price) AS null_prices
FROM ({CLEAN_ORDERS})"""
