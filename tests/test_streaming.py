"""Streaming jobs must match their batch equivalents, regardless of arrival order or interruptions."""

import json
import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, to_date

from tests.comparing import assert_matches_sql, get_file_mtimes, collect_sorted_rows
from tests.datasets import make_edge_case_tables, frame
from tests.sessions import NON_DEFAULT_CONF, create_session_with_conf
from tillbook.operators.merge import find_candidate_matches
from tillbook.plans.anomalies import findings, series
from tillbook.plans.anomalies.detectors import ZScore
from tillbook.plans.funnel import analysis as funnel
from tillbook.plans.funnel.sql import DAILY_CONVERSION_BY_CHANNEL
from tillbook.plans.lake import events, marts
from tillbook.plans.warehouse.dimensions import CUSTOMER_SCD2_SPEC
from tillbook.sources import stored as stored_tables
from tillbook.sources.stored import VersionedTable
from tillbook.streaming.alerts import SalesAlerts
from tillbook.streaming.customers import CustomerHistory
from tillbook.streaming.events import DailyCategoryMart, EventCuration
from tillbook.streaming.funnel import DailyFunnel


def events_once(lines):
    return events.curated(events.parse_events(lines), once_per=["event_id"])


def totals_by_event_day(lines):
    events_df = (
        events_once(lines)
        .dropna(subset=["category"])
        .withColumn("event_date", to_date("event_ts"))
    )
    return marts.event_totals(events_df, ["event_date", "category"]).withColumnRenamed(
        "orders", "total_orders"
    )


def category_alerts(reports):
    series_df = series.sales_series(
        series.daily_totals(reports, "category", "region")
    ).filter("source = 'category'")
    return (
        ZScore()
        .flag(series_df)
        .withColumns({"category": col("segment"), "severity": findings.severity()})
    )


BATCH_EQUIVALENTS = {
    EventCuration: events_once,
    DailyCategoryMart: totals_by_event_day,
    CustomerHistory: CUSTOMER_SCD2_SPEC.versions,
    SalesAlerts: category_alerts,
    DailyFunnel: lambda visits: funnel.daily_by_channel(
        funnel.normalize_stage_flags(visits)
    ),
}


def append_input_batch(job, input_dir, rows) -> None:
    frame(job.spark, job.input_table, rows).coalesce(1).write.parquet(
        input_dir, mode="append"
    )


@pytest.mark.parametrize("job_type", BATCH_EQUIVALENTS)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, tmp_path, monkeypatch, job_type
):
    session = create_session_with_conf(
        spark, NON_DEFAULT_CONF | {"spark.sql.shuffle.partitions": "2"}
    )
    job = job_type(session, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    rows = make_edge_case_tables()[job.input_table]
    random.Random(2).shuffle(rows)
    append_input_batch(job, input_dir, rows[0::3])
    job.catch_up(input_dir)

    original_publish = VersionedTable._publish

    def publish_then_fail(table, commit):
        original_publish(table, commit)
        raise InterruptedError("stopped for the test")

    append_input_batch(job, input_dir, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(VersionedTable, "_publish", publish_then_fail)
        job.catch_up(input_dir)

    append_input_batch(job, input_dir, rows[2::3])
    append_input_batch(job, input_dir, [])
    job_type(session, job.root).catch_up(input_dir, max_files=1)
    expected = collect_sorted_rows(
        BATCH_EQUIVALENTS[job_type](frame(spark, job.input_table, rows)),
        *job.result().columns,
    )
    assert expected
    assert collect_sorted_rows(job.result()) == expected


def test_running_stream_processes_new_files_and_preserves_session_conf(
    spark, awkward_dir, tmp_path
):
    job = DailyFunnel(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    visits = make_edge_case_tables()["funnel_visits"]
    original_conf = spark.conf.getAll
    append_input_batch(job, input_dir, visits[:100])
    query = job.start(job.read_inbox(input_dir), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        append_input_batch(job, input_dir, visits[100:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), DAILY_CONVERSION_BY_CHANNEL, awkward_dir)
    assert spark.conf.getAll == original_conf


def test_late_arriving_report_retracts_alert(spark, tmp_path):
    job = SalesAlerts(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    days = sorted(
        {report["sale_date"] for report in make_edge_case_tables()["store_days"]}
    )[:31]
    reports = [
        {
            "store_id": store_id,
            "sale_date": day,
            "category": "Toys",
            "orders": 50 + day.day % 2,
        }
        for day in days
        for store_id in (1, 2)
    ]
    append_input_batch(job, input_dir, reports[:-1])
    job.catch_up(input_dir)
    assert collect_sorted_rows(job.result(), "date", "metric", "severity") == [
        (days[-1], "orders", "critical")
    ]

    append_input_batch(job, input_dir, reports[-1:])
    job.catch_up(input_dir)
    assert job.result().isEmpty()


def test_in_order_events_do_not_rewrite_existing_files(spark, tmp_path):
    job = EventCuration(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    lines = sorted(
        make_edge_case_tables()["order_events"], key=lambda line: line["line_id"]
    )
    append_input_batch(job, input_dir, lines[:100])
    job.catch_up(input_dir)
    files_before = set(job.events.read().inputFiles())

    append_input_batch(job, input_dir, lines[100:])
    job.catch_up(input_dir)
    assert files_before < set(job.events.read().inputFiles())


def test_sparse_customer_updates_write_only_affected_rows_until_compaction(
    spark, tmp_path, monkeypatch
):
    def apply_batch(customer_ids, month):
        record = {"changed_on": date(2023, month, 1), "city": f"city {month}"}
        rows = [
            record | {"record_id": month * 10**6 + customer, "customer_id": customer}
            for customer in customer_ids
        ]
        job.apply(frame(spark, job.input_table, rows))

    job = CustomerHistory(spark, str(tmp_path))
    updated_ids = range(0, 20_000, 400)
    apply_batch(range(20_000), month=1)
    mtimes_before = get_file_mtimes(tmp_path)
    apply_batch(updated_ids, month=3)
    new_files = get_file_mtimes(tmp_path).keys() - mtimes_before.keys()
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 50 + 2 * 50

    monkeypatch.setattr(stored_tables, "MAX_FOLDERS_PER_PARTITION", 2)
    apply_batch(updated_ids, month=2)
    assert job.versions.read().count() == 19_950 + 2 * 50 + 3 * 50
    assert job.result().count() == 19_950 + 3 * 50


def test_deduplicating_random_ids_and_late_redelivery_does_not_scan_or_shuffle_stored_events(
    spark, tmp_path
):
    def apply_batch(day, id_seeds, first_line_id):
        base_event = {"ts": "2024-01-01T00:00:00Z", "payload": {}}
        json_lines = [
            json.dumps(base_event | {"event_id": f"{random.Random(seed).random()}"})
            for seed in id_seeds
        ]
        rows = [
            (line_id, date(2024, 1, day), line)
            for line_id, line in enumerate(json_lines, first_line_id)
        ]
        job.apply(job.transform(frame(spark, job.input_table, rows)))

    job = EventCuration(spark, str(tmp_path))
    apply_batch(1, range(2000), first_line_id=0)
    original_contents = {
        path: path.read_bytes() for path in get_file_mtimes(f"{job.events.path}/data")
    }
    for path in original_contents:
        path.write_text("unreadable, for the test")
    apply_batch(9, [0, *range(2000, 2100)], first_line_id=5000)
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert collect_sorted_rows(job.result().groupBy("batch_date").count()) == [
        (date(2024, 1, 1), 2000),
        (date(2024, 1, 9), 100),
    ]

    shuffle_input_df = find_candidate_matches(
        job.events.read(), job.events.read(["2024-01-09"]), "event_id"
    )
    assert shuffle_input_df.count() == 100
