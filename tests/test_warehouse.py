from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import RowReadCounter, assert_matches_sql, collect_sorted_rows
from tests.datasets import make_edge_case_tables, frame, write_tables
from tests.sessions import create_session_with_conf
from tillbook import cli
from tillbook.operators.keys import KeyViolationError, require_checks_passed
from tillbook.plans.warehouse import analytics, customer_value, sql
from tillbook.plans.warehouse.dimensions import (
    CUSTOMER_SCD2_SPEC,
    DimensionTables,
    build_date_dimension,
)
from tillbook.plans.warehouse.jobs import SOURCE_TABLES
from tillbook.plans.warehouse.sales import GEO_COLUMNS, build_sales_lines
from tillbook.plans.warehouse.snapshot import NATURAL_GRAIN, MonthlySnapshot
from tillbook.plans.warehouse.star import ORDER_DETAIL_COLUMNS, StarSchema
from tillbook.sources import views
from tillbook.sources.tables import read_table, read_tables

AUDIT_COLUMNS = ("etl_batch_id", "inserted_at", "refreshed_at")


@pytest.fixture(scope="module")
def star(spark, awkward_dir, tmp_path_factory) -> StarSchema:
    """Load a warehouse in two batches; the second adds missing products and retroactive customer changes."""
    lines, customers, products = read_tables(spark, awkward_dir, *SOURCE_TABLES)
    warehouse = StarSchema(spark, str(tmp_path_factory.mktemp("star")))
    in_first_batch = col("order_line_id") <= 400
    warehouse.load(
        lines.filter(in_first_batch),
        customers.filter("record_id > 100"),
        products.filter("product_id > 9"),
        "first",
    )
    # Redeliver half of the rejected lines; the load must reprocess the rest from the rejected table.
    second_batch = lines.filter(~in_first_batch).unionByName(
        warehouse.rejected.read().filter("order_line_id % 2 = 0").select(*lines.columns)
    )
    warehouse.load(
        second_batch,
        customers.filter("record_id <= 100"),
        products.filter("product_id <= 9"),
        "second",
    )
    return warehouse


def test_incremental_loads_match_full_load(star, awkward_dir):
    assert_matches_sql(star.row_counts(), sql.STAR_ROW_COUNTS, awkward_dir)
    surrogate_keys = ("sales_sk", "customer_sk", "product_sk", "geo_sk", "channel_sk")
    facts = star.fact.read().drop(
        "unit_price",
        "discount_pct",
        *AUDIT_COLUMNS,
        *ORDER_DETAIL_COLUMNS,
        "order_found",
    )
    facts = facts.withColumn(
        "profit_margin_pct", col("profit_margin_pct").cast("double")
    )
    assert_matches_sql(facts, sql.SALES_FACT, awkward_dir, unstated=surrogate_keys)


def test_surrogate_keys_resolve_to_correct_dimension_rows(spark, star, awkward_dir):
    versions = star.dimensions.customer.read().selectExpr(
        "customer_sk", "customer_id", "effective_start version_start"
    )
    joined_df = (
        star.sales()
        .join(versions, versions.columns)
        .join(star.dimensions.product.read(), ["product_sk", "product_id"])
        .join(star.dimensions.channel.read(), "channel_sk", "left")
    )
    lines = read_table(spark, awkward_dir, "order_lines")
    lines = build_sales_lines(
        lines.join(star.rejected.read(), "order_line_id", "left_anti")
    )
    columns = ["order_line_id", "order_date", *GEO_COLUMNS, "channel"]
    assert collect_sorted_rows(joined_df, *columns) == collect_sorted_rows(
        lines, *columns
    )


def test_load_is_idempotent(spark, star, awkward_dir):
    def collect_tables():
        return {
            name: collect_sorted_rows(table.read().drop(*AUDIT_COLUMNS))
            for name, table in star.tables.items()
        }

    before = collect_tables()
    star.load(*read_tables(spark, awkward_dir, *SOURCE_TABLES), "again")
    assert collect_tables() == before


def test_star_schema_analytics_and_views_match_sql_on_source_tables(
    spark, star, tmp_path
):
    tables = make_edge_case_tables()
    rejected_keys = set(collect_sorted_rows(star.rejected.read(), "order_line_id"))
    accepted_lines = [
        line
        for line in tables["order_lines"]
        if (line["order_line_id"],) not in rejected_keys
    ]
    source_dir = write_tables(tmp_path, tables | {"order_lines": accepted_lines})

    session = spark.newSession()
    views.register_views(session, star.root)
    assert_matches_sql(
        session.sql("SELECT * FROM vw_monthly_revenue"), sql.MONTHLY_REVENUE, source_dir
    )
    assert_matches_sql(
        session.sql("SELECT * FROM vw_product_performance"),
        sql.PRODUCT_PERFORMANCE,
        source_dir,
    )

    sales = star.sales()
    products = star.dimensions.product.read()
    assert_matches_sql(
        analytics.compute_geo_revenue(sales), sql.GEO_REVENUE, source_dir
    )
    assert_matches_sql(
        analytics.rank_categories(sales, products), sql.CATEGORY_RANKING, source_dir
    )
    lifetime_values = customer_value.compute_lifetime_values(
        sales, star.dimensions.customer.read().filter("is_current")
    )
    assert_matches_sql(
        customer_value.summarize_segments(lifetime_values),
        sql.CUSTOMER_SEGMENTS,
        source_dir,
    )


def test_new_session_reads_latest_table_versions_via_script_or_catalog(spark, star):
    spark.sql(f"CREATE DATABASE retail LOCATION '{star.root}/catalog'")
    star.publish_views("retail")
    star.dimensions.channel.replace(star.dimensions.channel.read())
    star.publish_views()

    session = spark.newSession()
    views.register_views(session, star.root)
    for name, table in (star.tables | {"vw_product_performance": star.ranking}).items():
        current_files = sorted(table.read().inputFiles())
        assert (
            sorted(session.table(name).inputFiles())
            == sorted(session.table(f"retail.{name}").inputFiles())
            == current_files
        )
    assert all(
        star.fact.path in path
        for path in session.table("retail.vw_monthly_revenue").inputFiles()
    )
    assert session.sql("SELECT signup_date FROM retail.dim_customer").dtypes == [
        ("signup_date", "date")
    ]


def test_load_without_auto_broadcast_scans_lines_and_facts_three_times_each(
    spark, awkward_dir, tmp_path, monkeypatch
):
    session = create_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    lines, customers, products = read_tables(session, awkward_dir, *SOURCE_TABLES)
    star = StarSchema(session, str(tmp_path))
    line_counter = RowReadCounter(session)
    fact_counter = RowReadCounter(session)
    original_read = star.fact._read
    with monkeypatch.context() as patch:
        patch.setattr(
            star.fact, "_read", lambda folders: fact_counter.on(original_read(folders))
        )
        star.load(line_counter.on(lines), customers, products, "only")
    assert (line_counter.rows, fact_counter.rows) == (
        3 * lines.count(),
        3 * star.fact.read().count(),
    )


def test_order_backfill_is_idempotent_and_preserves_other_columns(
    spark, star, tmp_path
):
    star_copy = StarSchema(spark, str(tmp_path))
    star_copy.fact.replace(star.fact.read())
    order_id = star.fact.read().first().order_id
    orders = frame(
        spark,
        "shop_orders",
        [{"order_id": order_id, "status": "shipped ", "warehouse_id": "W1"}] * 2,
    )
    for _ in range(2):
        star_copy.backfill_orders(orders)
    assert star_copy.fact.latest().version == 2

    backfill_columns = [*ORDER_DETAIL_COLUMNS, "order_found"]
    assert collect_sorted_rows(
        star_copy.fact.read().drop(*backfill_columns)
    ) == collect_sorted_rows(star.fact.read().drop(*backfill_columns))
    assert collect_sorted_rows(
        star_copy.fact.read()
        .select(col("order_id") == order_id, *backfill_columns)
        .distinct()
    ) == [
        (False, None, None, None, False),
        (True, "shipped ", None, "W1", True),
    ]


def test_late_customer_record_rekeys_only_later_months_after_interrupted_load(
    spark, tmp_path, monkeypatch
):
    def load_batch(lines, cities_by_month):
        records = [
            {
                "record_id": month,
                "customer_id": 1,
                "changed_on": date(2023, month, 1),
                "city": city,
            }
            for month, city in cities_by_month.items()
        ]
        products = frame(spark, "product_records", [{"product_id": 1}])
        star.load(
            frame(spark, "order_lines", lines),
            frame(spark, "customer_records", records),
            products,
            "batch",
        )

    star = StarSchema(spark, str(tmp_path))
    line = {"order_id": 1, "customer_id": 1, "product_id": 1, "quantity": 1}
    load_batch(
        [
            line | {"order_line_id": month, "order_date": date(2023, month, 9)}
            for month in (2, 6)
        ],
        {1: "a", 5: "b"},
    )
    february_files = star.fact.read(["202302"]).inputFiles()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(star, "_repoint_sales", Mock(side_effect=InterruptedError))
        load_batch([], {1: "a", 4: "b", 5: "b"})
    load_batch([], {1: "a", 4: "b", 5: "b"})
    assert collect_sorted_rows(star.fact.read(), "order_line_id", "version_start") == [
        (2, date(2023, 1, 1)),
        (6, date(2023, 4, 1)),
    ]
    assert star.fact.read(["202302"]).inputFiles() == february_files


def test_key_checks_detect_duplicate_and_orphaned_keys(spark, star):
    invalid_star = StarSchema(spark, star.fact.path + "-damaged")
    invalid_star.fact.replace(star.fact.read().union(star.fact.read().limit(1)))
    invalid_star.dimensions.date.replace(star.dimensions.date.read())
    invalid_star.dimensions.channel.replace(
        star.dimensions.channel.read().withColumn("channel_sk", lit(1))
    )
    with pytest.raises(KeyViolationError, match="dim_channel"):
        require_checks_passed(invalid_star.key_checks())
    assert collect_sorted_rows(
        invalid_star.key_checks().filter("NOT passed"), "table_name", "key_column"
    ) == [
        ("dim_channel", "channel_sk"),
        *(
            ("fact_sales", key)
            for key in ("channel_sk", "customer_sk", "geo_sk", "product_sk", "sales_sk")
        ),
    ]


def test_customer_extract_merge_preserves_keys_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    records = read_table(spark, awkward_dir, "customer_records")
    dimensions = DimensionTables(spark, str(tmp_path))
    dimensions.load_customer_history(records.filter("record_id <= 190"))
    key_columns = ["customer_sk", "customer_id", "effective_start"]
    keys_before = collect_sorted_rows(dimensions.customer.read(), *key_columns)

    extract = CUSTOMER_SCD2_SPEC.latest_records(records)
    as_of = date(2024, 2, 1)
    actions = {
        row.action
        for row in dimensions.merge_customer_extract(extract, as_of).collect()
    }
    merged_rows = collect_sorted_rows(dimensions.customer.read())
    assert actions >= {"closed", "changed", "new", "unchanged"}
    assert set(keys_before) < set(
        collect_sorted_rows(dimensions.customer.read(), *key_columns)
    )
    assert len({row[0] for row in merged_rows} - {None}) == len(merged_rows)

    dimensions.merge_customer_extract(extract, as_of)
    assert collect_sorted_rows(dimensions.customer.read()) == merged_rows


def test_single_month_snapshot_refresh_preserves_other_partitions(
    spark, awkward_dir, tmp_path
):
    sales = build_sales_lines(read_table(spark, awkward_dir, "order_lines"))
    snapshot = MonthlySnapshot(spark, str(tmp_path), NATURAL_GRAIN)
    snapshot.refresh(sales)
    other_month_files = {
        path for path in snapshot.table.read().inputFiles() if "=202312" not in path
    }

    snapshot.refresh(sales.filter("customer_id = 1"), months=[date(2023, 12, 24)])
    assert other_month_files < set(snapshot.table.read().inputFiles())
    assert collect_sorted_rows(
        snapshot.table.read()
        .filter("year = 2023 AND month = 12")
        .select("customer_id")
        .distinct()
    ) == [(1,)]
    require_checks_passed(snapshot.grain_check())


def test_snapshot_job_accepts_months_option(spark, awkward_dir, tmp_path):
    for month in ("2023-12", "2023-11"):
        cli.main(
            [
                "run",
                "warehouse.refresh_monthly_snapshot",
                awkward_dir,
                f"--out-dir={tmp_path}",
                "--months",
                month,
            ]
        )
    snapshot_df = MonthlySnapshot(
        spark, f"{tmp_path}/snapshot", NATURAL_GRAIN
    ).table.read()
    expected_sql = f"FROM ({sql.MONTHLY_SNAPSHOT}) WHERE year = 2023 AND month >= 11"
    assert_matches_sql(
        snapshot_df, expected_sql, awkward_dir, unstated=("agg_sk", "refreshed_at")
    )
    assert not snapshot_df.isEmpty()


def test_fiscal_year_is_labelled_by_end_year(spark):
    dim_date = build_date_dimension(
        frame(spark, "day date", [(date(2020, 6, 1),)]), years=1, fiscal_start_month=4
    )
    assert dim_date.count() == 366
    boundary_dates = dim_date.filter("date_key IN (20200331, 20200401, 20201231)")
    assert collect_sorted_rows(boundary_dates, "fiscal_year", "fiscal_quarter") == [
        (2020, 4),
        (2021, 1),
        (2021, 3),
    ]
