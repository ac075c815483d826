"""Check job results and exports against hand-calculated values on small synthetic tables."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.comparing import read_csv_export, find_report_dir, collect_sorted_rows
from tests.datasets import write_tables
from tillbook.plans.churn import jobs as churn
from tillbook.plans.cohorts import jobs as cohorts
from tillbook.plans.kpi import jobs as kpi
from tillbook.plans.returns import jobs as returns
from tillbook.plans.sales import jobs as sales
from tillbook.plans.social import jobs as social
from tillbook.plans.warehouse import jobs as warehouse

SEP, OCT, NOV, DEC = (date(2023, month, 1) for month in (9, 10, 11, 12))


def table(key: str | None, columns: str, *rows: tuple, **defaults) -> list[dict]:
    """Build row dicts from tuples and ``defaults``, with a 1-based sequential ID in column ``key``."""
    names = columns.split()
    return [
        {key: row_id} | defaults | dict(zip(names, row, strict=True))
        for row_id, row in enumerate(rows, start=1)
    ]


def read_export_columns(export_dir, *columns: str) -> list[tuple]:
    return [tuple(row[name] for name in columns) for row in read_csv_export(export_dir)]


@pytest.fixture
def given(tmp_path):
    return lambda **tables: write_tables(tmp_path / "data", tables)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_top_products_includes_ties_at_rank_twenty(spark, given):
    prices = [*range(119, 100, -1), 50, 50, 50, 49]
    data_dir = given(
        shop_orders=table(
            None,
            "order_id status",
            (1, "Completed"),
            (1, "Completed"),
            (2, "completed"),
        ),
        order_lines=table(
            "order_line_id",
            "order_id product_id unit_price",
            *(
                (1, product_id, price)
                for product_id, price in enumerate(prices, start=1)
            ),
            (2, 23, 1000),
            quantity=2,
        ),
        product_records=table("product_id", "cost_price", *[(40,)] * 23),
    )
    top_products = collect_sorted_rows(
        kpi.top_products(spark, data_dir),
        "product_id",
        "revenue_rank",
        "gross_revenue",
        "margin_pct",
    )
    assert len(top_products) == 22
    assert top_products[-4:] == [
        (19, 19, 202, 60.4),
        (20, 20, 100, 20),
        (21, 20, 100, 20),
        (22, 20, 100, 20),
    ]


def test_churn_counts_last_order_in_october_but_not_november(spark, given):
    orders = [
        (1, SEP),
        (2, SEP),
        (2, date(2023, 10, 31)),
        (3, OCT),
        (4, OCT),
        (3, NOV),
        (4, DEC),
        (None, DEC),
    ]
    data_dir = given(shop_orders=table("order_id", "customer_id order_date", *orders))
    assert collect_sorted_rows(kpi.acquisition_and_churn(spark, data_dir)) == [
        (SEP, 2, 2, 0, None, None),
        (OCT, 3, 2, 1, 50, 100),
        (NOV, 1, 0, 1, 33.33, None),
        (DEC, 1, 0, 0, 0, None),
    ]


def test_monthly_tickets_are_joined_to_order_values_and_exported(spark, given, out):
    orders = [
        (NOV, "Completed", 10),
        (NOV, "Completed", 10),
        (NOV, "Completed", 40),
        (DEC, "Pending", 99),
    ]
    daily_tickets = [(OCT, 100), (NOV, 3), (date(2023, 11, 30), 4), (DEC, None)]
    data_dir = given(
        shop_orders=table("order_id", "order_date status order_value", *orders),
        daily_ops=table(None, "ops_date tickets_opened", *daily_tickets),
    )
    assert collect_sorted_rows(kpi.support_tickets(spark, data_dir)) == [
        (NOV, 20, 7),
        (DEC, None, None),
    ]
    kpi.monthly_report(spark, data_dir, str(out))
    exported_rows = read_export_columns(
        find_report_dir(out) / "monthly_kpis", "month", "revenue", "aov", "tickets"
    )
    assert exported_rows == [
        ("2023-11-01", "60.00", "20.0", "7"),
        ("2023-12-01", "", "", ""),
    ]


def test_cohort_size_is_null_without_first_month_orders(spark, given, out):
    signups = [(SEP,), (SEP,), (date(2023, 9, 20),), (OCT,)]
    orders = [
        (1, SEP),
        (1, SEP),
        (1, OCT),
        (2, OCT),
        (3, date(2023, 9, 19)),
        (3, DEC),
        (4, NOV),
    ]
    data_dir = given(
        subscribers=table("customer_id", "signup_date", *signups),
        shop_orders=table("order_id", "customer_id order_date", *orders),
    )
    assert collect_sorted_rows(cohorts.retention_report(spark, data_dir, str(out))) == [
        (SEP, 0, 1, 1, 100, 100),
        (SEP, 1, 2, 1, 200, 200),
        (SEP, 3, 1, 1, 100, 100),
        (OCT, 1, 1, None, None, 200),
    ]
    matrix = read_export_columns(
        find_report_dir(out) / "retention_matrix", "cohort", "0", "1", "3"
    )
    assert matrix == [
        ("2023-09-01", "100.0", "200.0", "100.0"),
        ("2023-10-01", "", "", ""),
    ]
    assert (
        "Mean month-1 retention: 200.0%"
        in (find_report_dir(out) / "findings.txt").read_text()
    )


def test_month_bitmaps_support_arbitrary_year_ranges(spark, given):
    # April 2021 maps to the most significant bit of its bitmap word.
    april_2021 = date(2021, 4, 1)
    april_1901 = date(1901, 4, 1)
    orders = [
        (1, april_2021),
        (1, date(2021, 5, 1)),
        (2, april_2021),
        (2, april_2021),
        (3, april_1901),
        (3, april_2021),
        (None, DEC),
    ]
    data_dir = given(shop_orders=table("order_id", "customer_id order_date", *orders))
    assert collect_sorted_rows(cohorts.approx_retention(spark, data_dir)) == [
        (april_1901, 0, 1, 1, 100),
        (april_1901, 1440, 1, 1, 100),
        (april_2021, 0, 2, 2, 100),
        (april_2021, 1, 2, 1, 50),
    ]


def test_churn_requires_more_than_ninety_days_of_inactivity(spark, given):
    orders = [
        (1, date(2023, 10, 3), 10),
        (1, SEP, None),
        (2, date(2023, 10, 2), 5),
        (9, DEC, 1),
    ]
    data_dir = given(
        subscribers=table(
            "customer_id",
            "plan",
            ("Basic",),
            ("Plus",),
            ("Plus",),
            signup_date=date(2023, 8, 4),
        ),
        shop_orders=table("order_id", "customer_id order_date order_value", *orders),
    )
    columns = [
        "customer_id",
        "total_orders",
        "avg_order_value",
        "days_since_last_order",
        "tenure_months",
        "is_churned",
    ]
    assert collect_sorted_rows(churn.flags(spark, data_dir), *columns) == [
        (1, 2, 10, 90, 5, 0),
        (2, 1, 5, 91, 5, 1),
    ]


def test_highest_churn_region_breaks_ties_by_code_point(spark, given):
    rows = [
        ("Basic", "east", 1),
        ("Basic", "east", 0),
        ("Basic", "West", 1),
        ("Basic", "West", 2),
        ("basic", None, 1),
    ]
    data_dir = given(
        subscribers=table("customer_id", "plan region churned", *rows, signup_date=SEP)
    )
    assert collect_sorted_rows(churn.findings(spark, data_dir)) == [
        (5, 3, 60, 50, None, "West", 50)
    ]


def test_return_rates_bands_and_findings(spark, given, out):
    toys = [
        ("Toys", "web", "Returned", 8, "broken"),
        *[("Toys", "shop", "Completed", Decimal("0.10"), "late")] * 3,
    ]
    books = [
        ("Books", "web", "Returned", None, "Wrong"),
        *[("Books", "web", "returned", 5, "late")] * 4,
    ]
    columns = "category channel status order_value return_reason"
    data_dir = given(
        shop_orders=table("order_id", columns, *toys, *books, order_date=DEC)
    )
    assert collect_sorted_rows(returns.by_category(spark, data_dir)) == [
        ("Books", 5, 1, 20, 5, 0, "green"),
        ("Toys", 4, 1, 25, Decimal("2.08"), 8, "amber"),
    ]
    findings = collect_sorted_rows(returns.root_cause_report(spark, data_dir, str(out)))
    assert findings == [(9, 2, 200 / 9, "Toys", 25, "Wrong", 1, "web", 200 / 6)]
    exported_rows = read_export_columns(
        find_report_dir(out) / "by_channel",
        "channel",
        "total_orders",
        "return_rate_pct",
    )
    assert sorted(exported_rows) == [("shop", "3", "0.0"), ("web", "6", "33.33")]


def test_sales_round_each_order_half_to_even(spark, given, out):
    orders = [
        ("north", 1, Decimal("0.25"), 50, 0),
        ("south", 2, 10, 0, 15),
        ("north", 3, None, 0, 1),
    ]
    columns = "region quantity unit_price discount_pct cost_per_unit"
    data_dir = given(shop_orders=table("order_id", columns, *orders, order_date=DEC))
    summary = collect_sorted_rows(sales.dashboard_report(spark, data_dir, str(out)))
    assert summary == [(Decimal("20.12"), Decimal("-9.88"), 6, 25, "south", None)]
    exported_rows = read_export_columns(
        find_report_dir(out) / "orders", "order_id", "revenue", "cost", "profit"
    )
    assert sorted(exported_rows) == [
        ("1", "0.12", "0.00", "0.12"),
        ("2", "20.00", "30.00", "-10.00"),
        ("3", "", "3.00", ""),
    ]


def test_engagement_rate_is_unweighted_and_null_without_reach(spark, given, out):
    posts = [
        ("Chirp", 800, 1),
        ("Chirp", 10, 5),
        ("Chirp", 0, 9),
        ("Gram", None, 1),
        (None, 10, 10),
    ]
    defaults = {"comments": 0, "shares": 0, "posted_at": datetime(2023, 12, 1, 9)}
    data_dir = given(
        social_posts=table("post_id", "platform reach likes", *posts, **defaults)
    )
    groups = collect_sorted_rows(social.group_engagement(spark, data_dir))
    assert groups == [
        ("platform", "Chirp", 3, 25.06, 270),
        ("platform", "Gram", 1, None, None),
    ]
    social.engagement_report(spark, data_dir, str(out))
    rates = sorted(
        read_export_columns(
            find_report_dir(out) / "posts", "post_id", "engagement_rate"
        )
    )
    assert [rate and float(rate) for _, rate in rates] == [0.12, 50, "", "", 100]


def test_customer_lifespans_use_attributes_from_first_record_of_current_version(
    spark, given
):
    records = [
        (SEP, "Ana", "2020-01-01"),
        (OCT, "Anna", "2023-10-05"),
        (NOV, "Anna", "never"),
    ]
    lines = [
        (1, SEP, "Oslo", "0.01", 0),
        (1, OCT, "Oslo", "0.02", 0),
        (1, DEC, "Oslo", "9", 1),
        (1, DEC, None, "3", 0),
    ]
    lines = [
        (*line[:3], Decimal(line[3]), line[4])
        for line in [*lines, (2, DEC, "Oslo", "1", 0)]
    ]
    defaults = {"state": "s", "region": "r", "quantity": 1, "is_cancelled": 0}
    data_dir = given(
        customer_records=table(
            "record_id", "changed_on name signup_date", *records, customer_id=1
        ),
        order_lines=table(
            "order_line_id",
            "customer_id order_date city unit_price is_returned",
            *lines,
            **defaults,
        ),
    )
    assert collect_sorted_rows(warehouse.customer_lifespans(spark, data_dir)) == [
        (1, None, None, "Anna", None, date(2023, 10, 5), DEC, DEC, 0, 3),
        (
            1,
            "Oslo",
            "r",
            "Anna",
            None,
            date(2023, 10, 5),
            SEP,
            OCT,
            30,
            Decimal("0.02"),
        ),
    ]
