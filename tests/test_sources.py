import json
import threading
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.comparing import get_file_mtimes, collect_sorted_rows
from tests.datasets import TEXTS, frame
from tillbook.operators.merge import merge, merge_earliest, refresh
from tillbook.operators.summaries import roll_up
from tillbook.session import run_concurrently
from tillbook.sources import files, stored, workspace
from tillbook.sources.stored import Partitioning, VersionedTable

SPARK_ERRORS = (PySparkException, Py4JJavaError)
ROUND_TRIP_SCHEMA = "before string, number int, day date, price decimal(12,2), known boolean, after string"
ROW_SCHEMA = "key int, part int, value bigint"


@pytest.mark.parametrize(
    "write, read",
    [
        (files.write_csv, files.read_csv),
        (files.write_json_arrays, files.read_json_arrays),
    ],
)
def test_csv_and_json_round_trip_special_characters(spark, tmp_path, write, read):
    special_chars = ' \t\r\n,"\\#]a\x00\ufeff\U0001f600'
    texts = TEXTS + [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    path = str(tmp_path / "rows")
    rows = [
        (text, n, date(2024, 2, 29), Decimal("-0.10"), n % 2 == 0, texts[-n])
        for n, text in enumerate(texts)
    ]
    original_df = frame(spark, ROUND_TRIP_SCHEMA, [*rows, (None,) * 6])
    write(original_df, path)
    assert collect_sorted_rows(
        read(spark, path, ROUND_TRIP_SCHEMA)
    ) == collect_sorted_rows(original_df)


def test_csv_preserves_microseconds(spark, tmp_path):
    schema = "local timestamp_ntz, instant timestamp"
    timestamps_df = frame(
        spark, schema, [(datetime(2023, 3, 12, 2, 30, 0, 123456),) * 2]
    )
    files.write_csv(timestamps_df, str(tmp_path / "times"))
    assert collect_sorted_rows(
        files.read_csv(spark, str(tmp_path / "times"), schema)
    ) == collect_sorted_rows(timestamps_df)


def test_export_does_not_overwrite_existing_dir(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        files.write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_json_files_are_valid_arrays_within_row_limit(spark, tmp_path):
    files.write_json_arrays(
        spark.range(0, 25, 1, 2), str(tmp_path / "ids"), rows_per_file=10
    )
    assert sorted(
        len(json.loads(path.read_text())) for path in get_file_mtimes(tmp_path)
    ) == [2, 3, 10, 10]


def test_reads_csv_written_by_other_tools(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes(
        b'id,active,name\r\n1,True,"a, ""b"""\r\n2,False,\r\n'
    )
    df = files.read_csv(spark, str(tmp_path), "id int, active boolean, name string")
    assert collect_sorted_rows(df) == [(1, True, 'a, "b"'), (2, False, None)]


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,two\n"])
def test_csv_schema_mismatch_raises(spark, tmp_path, content):
    (tmp_path / "rows.csv").write_text(content)
    with pytest.raises(SPARK_ERRORS):
        files.read_csv(spark, str(tmp_path), "a int, b int").collect()


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    seeded_table = VersionedTable(
        spark, str(tmp_path / "table"), ROW_SCHEMA, Partitioning("slot", "part")
    )
    seeded_table.replace(
        frame(spark, ROW_SCHEMA, [(1, 1, 10), (2, 2, 20), (3, 3, 30), (4, 3, 40)])
    )
    return seeded_table


def test_nonexistent_table_reads_as_empty(spark, tmp_path):
    missing_table = VersionedTable(spark, str(tmp_path / "none"), ROW_SCHEMA)
    assert not missing_table.exists()
    assert missing_table.read().isEmpty()
    assert missing_table.read().columns == ["key", "part", "value"]


def test_replacing_table_from_itself_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    for _ in range(5):
        table.replace(table.read().withColumn("value", col("value") + 1))
    assert table.latest().version == 6
    assert collect_sorted_rows(table.read(["1"])) == [(1, 1, 15)]
    assert collect_sorted_rows(snapshot_df.filter("key = 1")) == [(1, 1, 10)]


def test_failed_write_leaves_table_unchanged(table):
    original_rows = collect_sorted_rows(table.read())
    with pytest.raises(SPARK_ERRORS):
        table.replace(
            table.read().withColumn(
                "value", when(col("key") == 4, raise_error("stop")).otherwise(0)
            )
        )
    assert collect_sorted_rows(table.read()) == original_rows


def test_concurrent_write_conflict_is_detected(spark, table, monkeypatch):
    concurrent_writer = VersionedTable(
        spark, table.path, ROW_SCHEMA, table.partitioning
    )
    original_write = table._write

    def write_after_concurrent_commit(df):
        concurrent_writer.replace(frame(spark, ROW_SCHEMA, [(9, 9, 9)]))
        return original_write(df)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(frame(spark, ROW_SCHEMA, [(5, 5, 5)]))
    assert collect_sorted_rows(table.read()) == [(9, 9, 9)]


def test_partitioning_mismatch_raises(spark, table):
    with pytest.raises(ValueError, match="is partitioned by part"):
        VersionedTable(
            spark, table.path, ROW_SCHEMA, Partitioning("slot", "key")
        ).append(table.read())


def test_partition_exceeding_folder_limit_is_compacted(spark, table, monkeypatch):
    monkeypatch.setattr(stored, "MAX_FOLDERS_PER_PARTITION", 2)
    for key in (5, 6):
        table.append(frame(spark, ROW_SCHEMA, [(key, 1, 0)]))
    assert sorted(table.latest().folders.values()) == ["1", "2", "3"]
    assert collect_sorted_rows(table.read(["1"]), "key") == [(1,), (5,), (6,)]


def test_merge_rewrites_only_partitions_with_replaced_rows(spark, table):
    unchanged_files = set(table.read(["2"]).inputFiles())
    for _ in range(2):
        merge(table, frame(spark, ROW_SCHEMA, [(1, 3, 11), (5, 4, 50)]), "key")
    assert collect_sorted_rows(table.read()) == [
        (1, 3, 11),
        (2, 2, 20),
        (3, 3, 30),
        (4, 3, 40),
        (5, 4, 50),
    ]
    assert unchanged_files < set(table.read().inputFiles())

    active_files = {
        Path(uri.removeprefix("file://")) for uri in table.read().inputFiles()
    }
    unused_files = {
        path for folder in table.unused_folders() for path in get_file_mtimes(folder)
    }
    assert unused_files == get_file_mtimes(table.path).keys() - active_files


def test_merge_deletes_covered_keys_missing_from_source(spark, table):
    merge(
        table,
        frame(spark, ROW_SCHEMA, []),
        "key",
        covering=frame(spark, "key int", [(1,), (4,)]),
    )
    assert collect_sorted_rows(table.read(), "key") == [(2,), (3,)]


def test_merge_earliest_keeps_earliest_row_per_key(spark, table):
    merge_earliest(
        table,
        frame(spark, ROW_SCHEMA, [(1, 2, 5), (2, 1, 25), (3, 1, 30), (5, 1, 50)]),
        "key",
        "value",
    )
    assert collect_sorted_rows(table.read()) == [
        (1, 2, 5),
        (2, 2, 20),
        (3, 3, 30),
        (4, 3, 40),
        (5, 1, 50),
    ]


@pytest.mark.parametrize("additive", [False, True])
def test_refresh_applies_all_changes_since_last_refresh(
    spark, table, tmp_path, additive
):
    def compute_totals(df):
        return roll_up(df, ["part"], ["value"])

    totals_table = VersionedTable(
        spark, str(tmp_path / "totals"), "part int, value bigint", table.partitioning
    )
    refresh(totals_table, table, compute_totals, compute_totals if additive else None)
    merge(table, frame(spark, ROW_SCHEMA, [(1, 2, 1)]), "key")
    merge(table, frame(spark, ROW_SCHEMA, [(4, 4, 4)]), "key")
    for _ in range(2):
        refresh(
            totals_table, table, compute_totals, compute_totals if additive else None
        )
    assert collect_sorted_rows(totals_table.read()) == [(2, 21), (3, 30), (4, 4)]


def test_materialize_writes_to_shared_dir(spark):
    materialized_files = workspace.materialize(spark.range(3)).inputFiles()
    assert materialized_files
    assert all(
        workspace.get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_files
    )


def test_cluster_without_shared_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(cluster_session)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    failure_event, results = threading.Event(), []

    def fail():
        failure_event.set()
        raise LookupError

    with pytest.raises(LookupError):
        run_concurrently(
            spark,
            [
                fail,
                lambda: results.append(
                    failure_event.wait(30) and spark.range(5).count()
                ),
            ],
        )
    assert results == [5]
