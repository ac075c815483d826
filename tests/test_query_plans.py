"""Test the physical plan properties that determine whether a job scales to 1000x the data."""

import re
from datetime import date

import pytest

from tests.sessions import create_session_with_conf
from tillbook.operators.dedup import first_per_key
from tillbook.plans.anomalies import jobs as anomalies
from tillbook.plans.churn import jobs as churn
from tillbook.plans.etl.cleaning import clean_products
from tillbook.plans.kpi import jobs as kpi
from tillbook.plans.lake import events
from tillbook.plans.players import jobs as players
from tillbook.plans.returns import jobs as returns
from tillbook.plans.warehouse import analytics
from tillbook.plans.warehouse import jobs as warehouse
from tillbook.plans.warehouse.sales import build_sales_lines
from tillbook.plans.warehouse.snapshot import filter_by_months
from tillbook.sources.tables import read_table, read_tables


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def ranked_products(spark, data_dir):
    order_lines_df, products_df = read_tables(
        spark, data_dir, "order_lines", "product_records"
    )
    return analytics.product_performance(
        build_sales_lines(order_lines_df), clean_products(products_df)
    )


@pytest.fixture(scope="module")
def no_broadcast(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    return create_session_with_conf(spark, conf)


@pytest.mark.parametrize(
    "job",
    [
        ranked_products,
        warehouse.spend_quartiles,
        warehouse.approx_spend_quartiles,
        kpi.top_products,
        churn.rule_risk_list,
        returns.reason_breakdown,
        players.features,
        anomalies.store_scan,
    ],
)
def test_unbounded_results_avoid_broadcasts_and_single_partition_sorts(
    no_broadcast, sample_dir, job
):
    plan = get_executed_plan(job(no_broadcast, sample_dir))
    assert not re.search("Broadcast|Cartesian|EvalPython", plan)
    # Only the running total offsets (one row per slice) may be sorted in a single partition.
    assert not re.search(
        r"Sort \[(?!_slice#\d+ ASC NULLS FIRST\])[^\n]*\n[ :+-]*Exchange SinglePartition",
        plan,
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(no_broadcast, sample_dir):
    plan = get_executed_plan(warehouse.rolling_revenue(no_broadcast, sample_dir))
    assert "EqualTo(is_cancelled,0)" in plan
    columns = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan).group(1)
    )
    assert columns == [
        "order_date",
        "quantity",
        "unit_price",
        "discount_pct",
        "is_cancelled",
    ]


def test_json_is_parsed_once_and_syntax_is_rechecked_only_for_corrupt_records(
    spark, sample_dir
):
    plan = get_executed_plan(
        events.curated(
            events.parse_events(read_table(spark, sample_dir, "order_events"))
        )
    )
    reparse_count = plan.count(".corrupt) OR isnull(from_json(")
    assert (
        plan.count("from_json(") - reparse_count
        == plan.count("RLIKE(")
        == reparse_count
        == 1
    )


def test_snapshot_month_filter_is_pushed_down(no_broadcast, sample_dir):
    plan = get_executed_plan(
        filter_by_months(
            read_table(no_broadcast, sample_dir, "order_lines"), [date(2023, 12, 24)]
        )
    )
    assert (
        "GreaterThanOrEqual(order_date,2023-12-01), LessThan(order_date,2024-01-01)"
        in plan
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        first_per_key(
            read_table(spark, sample_dir, "customer_records"),
            ["customer_id"],
            "record_id",
        )
    )
    assert plan.index("Exchange") < plan.index("partial_min_by")


def test_store_scan_reads_and_sorts_input_once(spark, sample_dir):
    plan = get_executed_plan(anomalies.store_scan(spark, sample_dir))
    assert plan.count("FileScan") == plan.count("Sort ") == 1
