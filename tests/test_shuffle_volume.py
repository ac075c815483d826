"""Test the shuffle volume of warehouse steps and how their parallelism scales with input size."""

import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import collect_sorted_rows
from tests.datasets import frame
from tillbook.operators import layout, merge
from tillbook.operators.joins import estimated_bytes
from tillbook.plans.warehouse.customer_value import compute_lifetime_values
from tillbook.plans.warehouse.sales import build_sales_lines
from tillbook.plans.warehouse.star import StarSchema
from tillbook.sources.stored import Partitioning, VersionedTable
from tillbook.sources.workspace import materialize

BASE_ORDER_LINE = {
    "customer_id": 1,
    "product_id": 1,
    "quantity": 2,
    "unit_price": Decimal(5),
    "is_returned": 0,
    "is_cancelled": 0,
}
ORDER_LINES = [
    BASE_ORDER_LINE
    | {"order_line_id": n, "order_id": n // 4, "order_date": date(2023, 1 + n % 2, 9)}
    for n in range(12)
]


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the output columns of each shuffle exchange in the DataFrame's physical plan."""
    shuffle_columns = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            shuffle_columns.append(
                set(re.findall(r"(\w+)#", node.output().mkString(" ")))
            )
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return shuffle_columns


@pytest.fixture
def shuffles_into(monkeypatch):
    """Return a function that lists the columns of each shuffle in the writes to a table since its last call."""
    writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        writes.append((path, writer._df))
        original_write(writer, path, **options)

    def pop_shuffles(table: VersionedTable) -> list[set[str]]:
        written_dfs = [df for path, df in writes if path.startswith(f"{table.path}/")]
        writes.clear()
        return [columns for df in written_dfs for columns in get_shuffle_columns(df)]

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return pop_shuffles


@pytest.fixture
def star(spread_out, tmp_path, shuffles_into) -> StarSchema:
    star_schema = StarSchema(spread_out, str(tmp_path))
    record = {"record_id": 1, "customer_id": 1, "changed_on": date(2023, 1, 1)}
    star_schema.load_customers(frame(spread_out, "customer_records", [record]))
    star_schema.dimensions.load_products(
        frame(spread_out, "product_records", [{"product_id": 1}])
    )
    star_schema.load_sales(frame(spread_out, "order_lines", ORDER_LINES), "batch")
    return star_schema


def test_merge_copies_unchanged_rows_in_large_partitions_without_shuffle(
    spread_out, tmp_path, shuffles_into, monkeypatch
):
    monkeypatch.setattr(merge, "COPIED_PARTITION_BYTES", 1, raising=False)
    table = VersionedTable(
        spread_out,
        str(tmp_path),
        "id long, day int, note string",
        Partitioning("part", "day"),
    )
    table.replace(
        frame(
            spread_out,
            "id long, day int, note string",
            [(1, 1, "old"), (2, 1, "old"), (3, 2, "old")],
        )
    )
    shuffles_into(table)

    updates_df = frame(spread_out, "id long, day int", [(2, 1), (3, 3)])
    merge.merge(
        table,
        updates_df,
        "id",
        complete=lambda df: df.selectExpr("*", "string(id * day) AS note"),
    )
    assert collect_sorted_rows(table.read()) == [
        (1, 1, "old"),
        (2, 1, "2"),
        (3, 3, "9"),
    ]
    assert table.partitions() == {"1", "3"}
    assert shuffles_into(table) == [{"id", "day", "part"}]


def test_load_derives_measures_after_last_shuffle(star, shuffles_into):
    assert not set.union(*shuffles_into(star.fact)) & {
        "sales_sk",
        "net_revenue",
        "etl_batch_id",
    }
    assert collect_sorted_rows(star.fact.read(), "net_revenue", "etl_batch_id") == [
        (10, "batch")
    ] * len(ORDER_LINES)


def test_snapshot_is_aggregated_and_written_with_one_shuffle(star, shuffles_into):
    star._refresh_snapshot(star.fact.partitions())
    assert len(shuffles_into(star.snapshot.table)) == 1
    assert collect_sorted_rows(
        star.snapshot.table.read(), "month", "total_orders", "net_revenue"
    ) == [(1, 3, 60), (2, 3, 60)]
    assert len(star.snapshot.table.read().inputFiles()) == 2


def test_backfill_shuffles_measures_once(spread_out, star, shuffles_into):
    shuffles_into(star.fact)
    star.backfill_orders(
        frame(
            spread_out,
            "shop_orders",
            [{"order_id": 1, "status": "paid"}, {"order_id": 2}] * 2,
        )
    )
    assert sum("net_revenue" in columns for columns in shuffles_into(star.fact)) == 1
    expected = sorted(
        [(0, None, False, 10), (1, "paid", True, 10), (2, None, True, 10)] * 4
    )
    assert (
        collect_sorted_rows(
            star.fact.read(), "order_id", "order_status", "order_found", "net_revenue"
        )
        == expected
    )


def test_lifetime_value_partition_count_scales_with_input_size(spark, monkeypatch):
    order_lines_df = materialize(frame(spark, "order_lines", ORDER_LINES))
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        layout, "FILE_BYTES_PER_TASK", estimated_bytes(order_lines_df) // num_tasks
    )
    ltv_df = compute_lifetime_values(
        build_sales_lines(order_lines_df),
        frame(spark, "customer_records", [{"customer_id": 1}]),
    )
    assert ltv_df.rdd.getNumPartitions() > num_tasks
    assert collect_sorted_rows(
        ltv_df, "total_orders", "total_spent", "active_months"
    ) == [(3, 120, 2)]
