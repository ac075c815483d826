"""Input tables and their explicit schemas. No job relies on schema inference."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "shop_orders": """
        order_id bigint, customer_id bigint, order_date date, status string, category string, region string,
        channel string, payment string, warehouse_id string, sales_rep string, quantity int,
        unit_price decimal(12,2), discount_pct decimal(5,2), cost_per_unit decimal(12,2),
        order_value decimal(12,2), delivery_days int, return_reason string""",
    "order_lines": """
        order_line_id bigint, order_id bigint, order_date date, customer_id bigint, product_id bigint,
        city string, state string, region string, channel string, quantity int, unit_price decimal(12,2),
        discount_pct decimal(5,2), unit_cost decimal(12,2), is_returned int, is_cancelled int""",
    "customer_records": """
        record_id bigint, customer_id bigint, changed_on date, name string, email string, city string,
        state string, segment string, signup_date string, is_active boolean, credit_limit decimal(12,2)""",
    "product_records": """
        product_id bigint, name string, category string, brand string, cost_price decimal(12,2),
        list_price decimal(12,2), stock_qty int, is_active boolean""",
    "order_events": "line_id bigint, batch_date date, raw_line string",
    "subscribers": """
        customer_id bigint, plan string, region string, channel string, signup_date date,
        monthly_charges decimal(12,2), num_products int, support_calls int, late_payments int,
        complaints_6m int, avg_session_days decimal(4,1), churned int""",
    "nps_surveys": "survey_month date, customer_id bigint, score int",
    "store_days": """
        store_id bigint, sale_date date, category string, region string, channel string,
        revenue decimal(12,2), orders int, units int, returns int, new_customers int""",
    "daily_ops": """
        ops_date date, tickets_opened int, tickets_resolved int, avg_resolution_hrs decimal(5,1),
        escalations int, csat_score decimal(4,2), ad_spend decimal(12,2), impressions int, ad_clicks int,
        conversions int, cpc decimal(10,4), roas decimal(6,2)""",
    "funnel_visits": """
        visit_id bigint, visit_date date, channel string, device string, category string, product_view int,
        add_to_cart int, checkout int, purchase int""",
    "social_posts": """
        post_id bigint, platform string, post_type string, posted_at timestamp_ntz, reach int,
        impressions int, likes int, comments int, shares int, followers int, followers_gained int,
        ad_spend decimal(12,2), ad_clicks int, conversions int, revenue decimal(12,2)""",
    "players": """
        player_id bigint, name string, age int, position string, league string, nationality string,
        preferred_foot string, appearances int, goals int, assists int, avg_rating decimal(4,1),
        pass_accuracy decimal(4,1), dribbles_per_90 decimal(4,1), tackles_per_90 decimal(4,1),
        contract_years_left int, international int, int_caps int, weeks_injured int,
        market_value_m decimal(8,2)""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
