import logging
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from tests.comparing import (
    RowReadCounter,
    assert_matches_sql,
    get_file_mtimes,
    collect_sorted_rows,
)
from tests.datasets import frame
from tillbook.plans.etl import cleaning, feeds, sql
from tillbook.plans.etl.load import EtlTarget, run_load
from tillbook.sources import views
from tillbook.sources.files import read_csv, write_csv
from tillbook.sources.tables import read_table


def test_imputed_median_ignores_duplicate_orders_and_is_not_rounded(spark):
    base_order = {
        "order_date": date(2023, 5, 1),
        "quantity": 3,
        "discount_pct": Decimal(50),
    }
    prices = [
        (1, Decimal("0.01")),
        (2, Decimal("0.02")),
        (2, Decimal("0.02")),
        (3, None),
    ]
    orders_df = frame(
        spark,
        "shop_orders",
        [
            base_order | {"order_id": order_id, "unit_price": price}
            for order_id, price in prices
        ],
    )
    imputed_row = cleaning.clean_orders(orders_df).filter("order_id = 3").first()
    assert imputed_row.unit_price == Decimal("0.015")
    assert (imputed_row.gross_revenue, imputed_row.net_revenue) == (
        Decimal("0.04"),
        Decimal("0.02"),
    )


def test_splittable_orders_csv_is_parsed_once_across_multiple_partitions(
    spread_out, sample_dir, tmp_path
):
    orders_df = (
        read_table(spread_out, sample_dir, "shop_orders")
        .withColumn("return_reason", lit('a "b", c'))
        .limit(500)
    )
    write_csv(orders_df.coalesce(1), str(tmp_path / "orders"))
    unsplit_df, split_df = (
        feeds.all_feeds(splittable=names)[-1].read(spread_out, str(tmp_path))
        for names in ([], ["orders"])
    )
    assert unsplit_df.rdd.getNumPartitions() == 1 < split_df.rdd.getNumPartitions()

    counter = RowReadCounter(spread_out)
    assert collect_sorted_rows(
        cleaning.clean_orders(counter.on(split_df))
    ) == collect_sorted_rows(cleaning.clean_orders(unsplit_df))
    assert counter.rows == 500


def test_failed_load_leaves_target_readable_and_resumes_without_duplicates(
    spark, awkward_dir, tmp_path, caplog
):
    source_dir = str(tmp_path / "raw")
    partial_dir = str(tmp_path / "partial")
    target = EtlTarget(spark, str(tmp_path / "target"))
    feeds.extract_all(spark, awkward_dir, source_dir)
    with caplog.at_level(logging.INFO, "tillbook"):
        validation = collect_sorted_rows(
            run_load(spark, source_dir, target.root, "first")
        )
    assert "orders: 365 rows before cleaning, 240 after" in caplog.messages
    assert "products: 95 rows before cleaning, 60 after" in caplog.messages

    feeds.customers().extract(spark, awkward_dir, partial_dir)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_load(spark, partial_dir, target.root, "second")
    assert collect_sorted_rows(target.validation()) == validation
    assert collect_sorted_rows(
        target.audit_log().filter("run_id = 'second'"), "table_name"
    ) == [("dim_customers",)]

    customer_mtimes = get_file_mtimes(tmp_path / "target" / "dim_customers")
    assert (
        collect_sorted_rows(run_load(spark, source_dir, target.root, "second"))
        == validation
    )
    assert get_file_mtimes(tmp_path / "target" / "dim_customers") == customer_mtimes
    table_counts = list(
        zip(["dim_customers", "dim_products", "fact_orders"], validation[0])
    )
    audit_rows = collect_sorted_rows(target.audit_log(), "run_id", "table_name", "rows")
    assert audit_rows == [
        (run_id, *table_count)
        for run_id in ("first", "second")
        for table_count in table_counts
    ]

    reader_session = spark.newSession()
    views.register_views(reader_session, target.root)
    assert (
        collect_sorted_rows(
            reader_session.table("etl_audit"), "run_id", "table_name", "rows"
        )
        == audit_rows
    )
    for feed, query in zip(
        feeds.all_feeds(), [sql.CLEAN_CUSTOMERS, sql.CLEAN_PRODUCTS, sql.CLEAN_ORDERS]
    ):
        assert_matches_sql(target.table(feed).read(), query, awkward_dir)
        assert_matches_sql(reader_session.table(feed.table), query, awkward_dir)
        _, latest_export = sorted(
            (tmp_path / "target" / "processed" / feed.name).iterdir()
        )
        assert_matches_sql(
            read_csv(spark, str(latest_export), feed.clean_schema), query, awkward_dir
        )
