"""Test that every job expressible in SQL returns the same rows and types as its reference query in DuckDB.

Each job runs on the sample, blank, empty and edge-case ("awkward") datasets. The edge-case run uses a session
with multiple partitions, broadcast joins disabled, a non-default time zone and ANSI mode off.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tests.sessions import (
    FORCE_SHUFFLE_CONF,
    NON_DEFAULT_CONF,
    create_session_with_conf,
)
from tillbook.plans.anomalies import jobs as anomalies
from tillbook.plans.anomalies import sql as anomalies_sql
from tillbook.plans.churn import jobs as churn
from tillbook.plans.churn import sql as churn_sql
from tillbook.plans.cohorts import jobs as cohorts
from tillbook.plans.cohorts import sql as cohorts_sql
from tillbook.plans.etl import jobs as etl
from tillbook.plans.etl import sql as etl_sql
from tillbook.plans.funnel import jobs as funnel
from tillbook.plans.funnel import sql as funnel_sql
from tillbook.plans.kpi import jobs as kpi
from tillbook.plans.kpi import sql as kpi_sql
from tillbook.plans.lake import jobs as lake
from tillbook.plans.lake import sql as lake_sql
from tillbook.plans.platforms import jobs as platforms
from tillbook.plans.platforms import sql as platforms_sql
from tillbook.plans.players import jobs as players
from tillbook.plans.players import sql as players_sql
from tillbook.plans.returns import jobs as returns
from tillbook.plans.returns import sql as returns_sql
from tillbook.plans.sales import jobs as sales
from tillbook.plans.sales import sql as sales_sql
from tillbook.plans.social import jobs as social
from tillbook.plans.social import sql as social_sql
from tillbook.plans.warehouse import jobs as warehouse
from tillbook.plans.warehouse import sql as warehouse_sql

REFERENCE_SQL_BY_JOB = {
    etl.warehouse_load: etl_sql.LOAD_VALIDATION,
    etl.clean_customers: etl_sql.CLEAN_CUSTOMERS,
    etl.clean_orders: etl_sql.CLEAN_ORDERS,
    etl.clean_products: etl_sql.CLEAN_PRODUCTS,
    lake.daily_run: lake_sql.BATCH_SUMMARY,
    lake.curate_events: lake_sql.CURATED_EVENTS,
    lake.reject_reasons: lake_sql.REJECT_REASONS,
    lake.daily_category_mart: lake_sql.DAILY_CATEGORY,
    lake.warehouse_mart: lake_sql.WAREHOUSE_PERFORMANCE,
    lake.source_mart: lake_sql.SOURCE_ATTRIBUTION,
    lake.layer_sizes: lake_sql.LAYER_ROWS,
    warehouse.load_star_schema: warehouse_sql.STAR_ROW_COUNTS,
    warehouse.build_date_dimension: warehouse_sql.DATE_DIMENSION,
    warehouse.build_customer_history: warehouse_sql.CUSTOMER_VERSIONS,
    warehouse.load_sales_fact: warehouse_sql.SALES_FACT,
    warehouse.refresh_monthly_snapshot: warehouse_sql.MONTHLY_SNAPSHOT,
    warehouse.backfill_order_details: warehouse_sql.SALES_WITH_ORDER_DETAILS,
    warehouse.customer_lifespans: warehouse_sql.CUSTOMER_LIFESPANS,
    warehouse.check_feed_links: warehouse_sql.SOURCE_FOREIGN_KEY_CHECKS,
    warehouse.check_feed_keys: warehouse_sql.SOURCE_KEY_CHECKS,
    warehouse.monthly_revenue: warehouse_sql.MONTHLY_REVENUE,
    warehouse.product_performance: warehouse_sql.PRODUCT_PERFORMANCE,
    warehouse.category_ranking: warehouse_sql.CATEGORY_RANKING,
    warehouse.customer_segments: warehouse_sql.CUSTOMER_SEGMENTS,
    warehouse.spend_quartiles: warehouse_sql.SPEND_QUARTILES,
    warehouse.category_growth: warehouse_sql.CATEGORY_GROWTH,
    warehouse.rolling_revenue: warehouse_sql.ROLLING_REVENUE,
    warehouse.geo_revenue: warehouse_sql.GEO_REVENUE,
    returns.root_cause_report: returns_sql.FINDINGS,
    returns.by_category: returns_sql.RATES_BY_CATEGORY,
    returns.reason_breakdown: returns_sql.REASON_BREAKDOWN,
    returns.delivery_impact: returns_sql.RATES_BY_DELIVERY_SPEED,
    returns.by_channel: returns_sql.RATES_BY_CHANNEL,
    returns.monthly_trend: returns_sql.MONTHLY_RATES,
    returns.high_risk_segments: returns_sql.HIGH_RISK_SEGMENTS,
    returns.combined_summary: returns_sql.COMBINED_SUMMARY,
    returns.rank_in_region: returns_sql.RANKS_IN_REGION,
    sales.dashboard_report: sales_sql.KPI_SUMMARY,
    sales.revenue_breakdowns: sales_sql.REVENUE_BREAKDOWNS,
    sales.top_reps: sales_sql.TOP_REPS,
    kpi.monthly_report: kpi_sql.CARDS,
    kpi.revenue_growth: kpi_sql.REVENUE_GROWTH,
    kpi.calendar_revenue_growth: kpi_sql.CALENDAR_REVENUE_GROWTH,
    kpi.acquisition_and_churn: kpi_sql.ACQUISITION_AND_CHURN,
    kpi.top_products: kpi_sql.TOP_PRODUCTS,
    kpi.nps_monthly: kpi_sql.MONTHLY_NPS,
    kpi.support_tickets: kpi_sql.SUPPORT_TICKETS,
    kpi.monthly_bands: kpi_sql.MONTHLY_BANDS,
    cohorts.retention_report: cohorts_sql.SIGNUP_RETENTION,
    cohorts.first_order_retention: cohorts_sql.FIRST_ORDER_RETENTION,
    cohorts.revenue: cohorts_sql.FIRST_ORDER_REVENUE,
    cohorts.retention_curve: cohorts_sql.MEAN_RETENTION_CURVE,
    anomalies.report: anomalies_sql.FINDINGS,
    anomalies.daily_series: anomalies_sql.DAILY_SERIES,
    anomalies.z_score: anomalies_sql.Z_SCORES,
    anomalies.iqr_fence: anomalies_sql.IQR_FENCES,
    anomalies.week_over_week: anomalies_sql.WEEKLY_CHANGES,
    anomalies.full_week_over_week: anomalies_sql.FULL_WEEK_CHANGES,
    anomalies.trend_deviation: anomalies_sql.TREND_DEVIATIONS,
    anomalies.store_scan: anomalies_sql.STORE_FINDINGS,
    anomalies.narratives: anomalies_sql.FINDINGS,
    anomalies.kpi_cards: anomalies_sql.KPI_CARDS,
    anomalies.chart_data: anomalies_sql.CHART_DATA,
    anomalies.critical_regional_findings: anomalies_sql.CRITICAL_REGIONAL_FINDINGS,
    social.engagement_report: social_sql.TOP_PERFORMERS,
    social.group_engagement: social_sql.ENGAGEMENT_BY_DIMENSION,
    social.day_hour_matrix: social_sql.DAY_HOUR_MATRIX,
    social.correlations: social_sql.CORRELATIONS,
    social.histograms: social_sql.HISTOGRAMS,
    platforms.budget_report: platforms_sql.BUDGET,
    platforms.monthly_metrics: platforms_sql.MONTHLY_METRICS,
    platforms.summary: platforms_sql.SUMMARY,
    platforms.content_matrix: platforms_sql.CONTENT_ENGAGEMENT,
    platforms.radar_winners: platforms_sql.RADAR,
    funnel.report: funnel_sql.SUMMARY,
    funnel.by_channel: funnel_sql.CONVERSION_BY_CHANNEL,
    funnel.by_device: funnel_sql.CONVERSION_BY_DEVICE,
    funnel.monthly_trend: funnel_sql.MONTHLY_CONVERSION,
    funnel.stage_retention: funnel_sql.STAGE_RETENTION,
    funnel.channel_device_matrix: funnel_sql.CONVERSION_BY_CHANNEL_AND_DEVICE,
    funnel.findings: funnel_sql.FINDINGS,
    churn.flags: churn_sql.FLAGS,
    churn.by_segment: churn_sql.CHURN_BY_SEGMENT,
    churn.by_tenure: churn_sql.CHURN_BY_TENURE,
    churn.monthly_trend: churn_sql.MONTHLY_CHURN,
    churn.rule_risk_list: churn_sql.RULE_RISK_LIST,
    churn.rates_by_factor: churn_sql.RATES_BY_FACTOR,
    churn.findings: churn_sql.FINDINGS,
    churn.support_call_spread: churn_sql.SUPPORT_CALL_DISTRIBUTION,
    churn.charges_histogram: churn_sql.CHARGES_HISTOGRAM,
    players.features: players_sql.FEATURES,
    players.league_summary: players_sql.LEAGUE_SUMMARY,
    players.age_trend: players_sql.AGE_TREND,
    players.value_histogram: players_sql.VALUE_HISTOGRAM,
}

# Columns the reference SQL does not specify: surrogate keys, file statistics and narratives. Other tests cover them.
EXCLUDED_COLUMNS_BY_JOB = {
    warehouse.build_customer_history: ("customer_sk",),
    warehouse.load_sales_fact: ("customer_sk", "product_sk", "geo_sk", "channel_sk"),
    lake.layer_sizes: ("file_count", "total_bytes"),
    anomalies.report: ("narrative",),
    anomalies.narratives: ("narrative",),
    anomalies.critical_regional_findings: ("narrative",),
}

CONF_BY_DATASET = {
    "sample": {},
    "awkward": FORCE_SHUFFLE_CONF | NON_DEFAULT_CONF,
    "blank": {},
    "empty": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently and yield their futures, since jobs on small data are mostly idle."""
    data_dirs = {
        dataset: request.getfixturevalue(f"{dataset}_dir")
        for dataset in CONF_BY_DATASET
    }

    def compare(job, tables):
        result_df = job(
            create_session_with_conf(spark, CONF_BY_DATASET[tables]), data_dirs[tables]
        )
        assert_matches_sql(
            result_df,
            REFERENCE_SQL_BY_JOB[job],
            data_dirs[tables],
            EXCLUDED_COLUMNS_BY_JOB.get(job, ()),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", CONF_BY_DATASET)
@pytest.mark.parametrize(
    "job",
    REFERENCE_SQL_BY_JOB,
    ids=lambda job: f"{job.__module__.split('.')[-2]}.{job.__name__}",
)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
