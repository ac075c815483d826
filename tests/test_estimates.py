"""Test that approximate jobs stay within their stated error bounds."""

import os

import pytest

from tests.comparing import (
    assert_matches_sql,
    normalize_rows,
    run_sql,
    collect_sorted_rows,
)
from tillbook.plans.cohorts import jobs as cohorts
from tillbook.plans.cohorts.sql import FIRST_ORDER_RETENTION
from tillbook.plans.etl import jobs as etl
from tillbook.plans.etl.sql import ORDER_PRICES
from tillbook.plans.warehouse import jobs as warehouse
from tillbook.plans.warehouse.sql import CUSTOMER_SPEND, EXACT_MONTHLY_CUSTOMERS


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, awkward_dir, empty_dir):
    """Return the input directory. The largest sample is included because sketches are exact at low cardinality."""
    large_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return {"large": large_dir, "awkward": awkward_dir, "empty": empty_dir}[
        request.param
    ]


def assert_estimates_close(
    estimated: list[tuple], exact: list[tuple], num_exact_columns: int
) -> None:
    assert [row[:num_exact_columns] for row in estimated] == [
        row[:num_exact_columns] for row in exact
    ]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[num_exact_columns:] == pytest.approx(
            exact_row[num_exact_columns:], rel=0.03, abs=1
        )


def test_approx_monthly_and_ytd_customers_are_within_tolerance(spark, data_dir):
    exact = run_sql(EXACT_MONTHLY_CUSTOMERS, data_dir)
    assert_estimates_close(
        collect_sorted_rows(warehouse.approx_monthly_customers(spark, data_dir)),
        normalize_rows(exact, exact.column_names),
        3,
    )


def test_approx_cohort_retention_is_within_tolerance(spark, data_dir):
    cohort_columns = ["cohort_month", "months_since_signup", "cohort_users"]
    estimated = collect_sorted_rows(cohorts.approx_retention(spark, data_dir))
    exact = normalize_rows(
        run_sql(FIRST_ORDER_RETENTION, data_dir), [*cohort_columns, "active_users"]
    )
    assert_estimates_close([row[:4] for row in estimated], exact, 3)
    for *_, cohort_size, active_users, retention_pct in estimated:
        assert 1 <= active_users <= cohort_size
        assert retention_pct == pytest.approx(
            100 * active_users / cohort_size, abs=0.00501
        )


def test_approx_spend_quartiles_are_ordered_and_balanced(spark, data_dir):
    quartiles_df = warehouse.approx_spend_quartiles(spark, data_dir)
    assert_matches_sql(
        quartiles_df, CUSTOMER_SPEND, data_dir, unstated=("spend_quartile",)
    )
    customers = collect_sorted_rows(quartiles_df, "total_spent", "spend_quartile")[::-1]
    assert [quartile for _, quartile in customers] == sorted(
        quartile for _, quartile in customers
    )
    for boundary in (1, 2, 3):
        count_above = sum(quartile <= boundary for _, quartile in customers)
        boundary_totals = {
            total for total, _ in customers[max(count_above - 1, 0) : count_above + 1]
        }
        tolerance = 0.001 * len(customers) + sum(
            total in boundary_totals for total, _ in customers
        )
        assert abs(count_above - boundary * len(customers) / 4) <= tolerance


def test_null_prices_are_imputed_with_single_approx_median(spark, data_dir):
    orders_df = etl.approx_price_fill(spark, data_dir)
    assert_matches_sql(orders_df, ORDER_PRICES, data_dir, unstated=("filled_price",))
    prices = collect_sorted_rows(orders_df, "unit_price", "filled_price")
    known_prices = [price for price, filled_price in prices if price == filled_price]
    imputed_prices = {
        filled_price for price, filled_price in prices if price != filled_price
    }
    assert len(imputed_prices) == bool(prices)
    assert len(known_prices) == sum(price is not None for price, _ in prices)
    for imputed in imputed_prices:
        assert max(
            sum(price < imputed for price in known_prices),
            sum(price > imputed for price in known_prices),
        ) <= 0.501 * len(known_prices)
