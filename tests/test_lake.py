import json
from datetime import date
from decimal import Decimal

from tests.comparing import assert_matches_sql, get_file_mtimes, collect_sorted_rows
from tests.datasets import MALFORMED_JSON_LINES, frame
from tillbook.plans.lake import events, layers, sql
from tillbook.plans.lake.layers import Lake, batch_dates, run_day, run_lake
from tillbook.sources.tables import read_table

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def line(event_id: str, **payload) -> str:
    return json.dumps(
        {"event_id": event_id, "ts": "2024-01-01T09:30:00Z", "payload": payload}
    )


def make_order_events_df(spark, lines_by_day):
    rows = [
        (day, raw_line)
        for day, raw_lines in lines_by_day.items()
        for raw_line in raw_lines
    ]
    return frame(
        spark, "order_events", [(line_id, *row) for line_id, row in enumerate(rows)]
    )


def test_malformed_lines_are_rejected_with_raw_text_preserved(spark):
    parsed_df = events.parse_events(
        make_order_events_df(spark, {MONDAY: MALFORMED_JSON_LINES})
    )
    assert collect_sorted_rows(
        events.rejected(parsed_df), "line_id", "raw_line"
    ) == list(enumerate(MALFORMED_JSON_LINES))
    assert events.curated(parsed_df).isEmpty()


def test_numeric_fields_accept_only_json_numbers(spark):
    values = [2, 2.0, 2.5, "2", "n/a", True, [2], None, 10**15]
    raw_lines = [
        line(str(index), quantity=value, unit_price=value, status="kept")
        for index, value in enumerate(values)
    ]
    curated_df = events.curated(
        events.parse_events(make_order_events_df(spark, {MONDAY: raw_lines}))
    ).filter("status = 'kept'")
    parsed_values = [
        row[1:]
        for row in collect_sorted_rows(curated_df, "line_id", "quantity", "unit_price")
    ]
    assert (
        parsed_values == [(2, 2), (2, 2), (None, Decimal("2.5"))] + [(None, None)] * 6
    )


def test_lines_that_break_out_of_json_wrapper_are_rejected(spark):
    # Synthetic malformed lines that try to break out of the parser's JSON wrapper.
    suffixes = [
        '],"x":[1',
        '],"complete":true} junk',
        "]}",
        '],"items":[' + line("b"),
        ',{"event_id":"b"}]}',
        ',{"x":[',
    ]
    parsed_df = events.parse_events(
        make_order_events_df(
            spark, {MONDAY: [line("a") + suffix for suffix in suffixes]}
        )
    )
    assert collect_sorted_rows(parsed_df, "reject_reason") == [("malformed",)] * len(
        suffixes
    )


def test_quantity_accepts_whole_numbers_and_invalid_values_null_only_that_field(spark):
    expected = {
        "1e2": 100,
        "3E0": 3,
        "10.0": 10,
        "-2e9": -(2 * 10**9),
        "3e9": None,
        "25e-1": None,
        '"1e2"': None,
    }
    expected |= {'{"a":1,"a":2}': None, '[{"b":{"a":1,"a":2},"unit_price":7}]': None}
    raw_lines = [
        line(literal, quantity="?", unit_price=0.5, status="kept").replace(
            '"?"', literal
        )
        for literal in expected
    ]
    curated_df = events.curated(
        events.parse_events(make_order_events_df(spark, {MONDAY: raw_lines}))
    )
    assert (
        dict(
            collect_sorted_rows(
                curated_df.filter("status = 'kept' AND unit_price = 0.5"),
                "event_id",
                "quantity",
            )
        )
        == expected
    )


def test_raw_layer_round_trips_lines_unchanged(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "order_events")
    lake = Lake(spark, str(tmp_path))
    lake.land(lines_df)
    assert collect_sorted_rows(lake.raw_lines()) == collect_sorted_rows(lines_df)
    assert list(tmp_path.glob("raw/orders/year=2024/month=01/day=02/part-*.txt"))


def test_rerun_overwrites_only_its_partition_even_with_no_valid_events(spark, tmp_path):
    initial_df = make_order_events_df(
        spark, {MONDAY: [line("a", source="web")], TUESDAY: [line("b", source="app")]}
    )
    lake = run_lake(spark, str(tmp_path), [MONDAY, TUESDAY], initial_df)
    monday_mtimes = [
        get_file_mtimes(layer.folder_of(MONDAY)) for layer in (lake.raw, lake.curated)
    ]
    assert all("day=02" in path for path in lake.raw_lines([TUESDAY]).inputFiles())

    run_lake(
        spark,
        str(tmp_path),
        [TUESDAY],
        make_order_events_df(spark, {MONDAY: [""], TUESDAY: [""]}),
    )
    assert [
        get_file_mtimes(layer.folder_of(MONDAY)) for layer in (lake.raw, lake.curated)
    ] == monday_mtimes
    assert collect_sorted_rows(lake.batch_summary()) == [
        (MONDAY, 1, 0, 0, 1, 0),
        (TUESDAY, 1, 1, 0, 0, 0),
    ]
    assert collect_sorted_rows(lake.mart("channel_attr"), "source") == [("web",)]


def test_run_day_does_not_read_events_from_other_partitions(spark, tmp_path):
    payload = {"order_id": "o", "source": "web", "quantity": 1}
    lines_df = make_order_events_df(
        spark,
        {
            MONDAY: [line("a", unit_price=1, **payload)],
            TUESDAY: [line("b", unit_price=2, **payload)],
        },
    )
    lake = run_day(spark, str(tmp_path), TUESDAY, lines_df)
    for path in [
        *get_file_mtimes(lake.raw.folder_of(TUESDAY)),
        *get_file_mtimes(lake.curated.folder_of(TUESDAY)),
    ]:
        path.write_text("unreadable, for the test")
    for _ in range(2):
        run_day(spark, str(tmp_path), MONDAY, lines_df)
    assert collect_sorted_rows(
        lake.all_marts(), "mart", "label", "orders", "revenue"
    ) == [("channel_attr", "web", 2, 3)]


def test_curate_repartitions_only_small_batches(spread_out, tmp_path, monkeypatch):
    raw_lines = [line(str(index)) for index in range(40)]
    days = [MONDAY, TUESDAY]
    lake = Lake(spread_out, str(tmp_path))
    lake.land(make_order_events_df(spread_out, dict.fromkeys(days, raw_lines)))
    lake.curate(lake.raw_lines(), days)
    compacted_rows = collect_sorted_rows(lake.curated.read())
    assert len(lake.curated.read().inputFiles()) == len(days)

    monkeypatch.setattr(layers, "RAW_BYTES_PER_FILE", 1)
    lake.curate(lake.raw_lines(), days)
    assert len(lake.curated.read().inputFiles()) > len(days)
    assert collect_sorted_rows(lake.curated.read()) == compacted_rows


def test_incrementally_built_marts_cover_all_batch_dates(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "order_events")
    days = batch_dates(lines_df)
    run_lake(spark, str(tmp_path), days[:3], lines_df)
    lake = run_lake(spark, str(tmp_path), days[2:], lines_df)
    assert_matches_sql(lake.mart("daily_category"), sql.DAILY_CATEGORY, awkward_dir)
    assert_matches_sql(
        lake.mart("warehouse_perf"), sql.WAREHOUSE_PERFORMANCE, awkward_dir
    )
    assert_matches_sql(lake.mart("channel_attr"), sql.SOURCE_ATTRIBUTION, awkward_dir)

    for layer_stats in lake.layer_sizes().collect():
        layer_files = get_file_mtimes(tmp_path / layer_stats.layer)
        assert (layer_stats.file_count, layer_stats.total_bytes) == (
            len(layer_files),
            sum(path.stat().st_size for path in layer_files),
        )
