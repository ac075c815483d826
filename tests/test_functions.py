import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, when

from tests.comparing import run_sql, collect_sorted_rows
from tests.datasets import frame
from tillbook.functions import arithmetic, dates, text
from tillbook.functions.arithmetic import HALF_EVEN, HALF_UP
from tillbook.functions.bands import Bands
from tillbook.functions.money import apply_discount
from tillbook.plans import sql


def evaluate_column(spark, column, schema, rows):
    """Evaluate a column expression for each row and return the values in input order."""
    indexed_rows = [
        (index, *(row if isinstance(row, tuple) else [row]))
        for index, row in enumerate(rows)
    ]
    result_df = frame(spark, f"number int, {schema}", indexed_rows).select(
        "number", column.alias("result")
    )
    return [value for _, value in collect_sorted_rows(result_df)]


def half_up(fraction: Fraction) -> int:
    return int(math.copysign(1, fraction)) * math.floor(abs(fraction) + Fraction(1, 2))


def make_near_tie_fractions() -> list[tuple[int, int]]:
    rng = random.Random(1)
    scales = [
        rng.randrange(1, 10**digits) for digits in (1, 3, 6, 10) for _ in range(10)
    ]
    return [
        (scale * rng.randrange(-999, 999, 2) + offset, scale * 200)
        for scale in scales
        for offset in (-1, 0, 1)
    ]


@pytest.mark.parametrize("rounding, rule", [(HALF_UP, half_up), (HALF_EVEN, round)])
def test_rounded_ratio_matches_exact_rounding_at_and_near_ties(spark, rounding, rule):
    pairs = make_near_tie_fractions()
    rounded = evaluate_column(
        spark, arithmetic.rounded_ratio("n", "d", rounding), "n bigint, d bigint", pairs
    )
    assert rounded == [Decimal(rule(Fraction(100 * n, d))) / 100 for n, d in pairs]


@pytest.mark.parametrize(
    "fragment, rule", [(sql.half_up, half_up), (sql.half_even, round)]
)
def test_sql_rounding_matches_exact_rounding(tmp_path, fragment, rule):
    values = ", ".join(map(str, make_near_tie_fractions()))
    rounded = run_sql(
        f"SELECT n, d, {fragment('n', 'd')} AS r FROM (VALUES {values}) pairs(n, d)",
        tmp_path,
    )
    assert all(
        row["r"] * 100 == rule(Fraction(100 * row["n"], row["d"]))
        for row in rounded.to_pylist()
    )


def test_rounded_mean_avoids_double_rounding_just_below_tie(spark):
    cents_df = spark.range(20_001).select(
        when(col("id") < 10_000, Decimal("0.01")).otherwise(0).alias("value")
    )
    assert cents_df.agg(arithmetic.rounded_mean("value", HALF_UP)).first()[0] == 0


def test_round_denoised_corrects_floating_point_error_at_ties(spark):
    noisy_values = [0.1 + 0.185, 3.845, 0.125, 0.2849999]
    for rounding, hundredths in [
        (HALF_UP, [29, 385, 13, 28]),
        (HALF_EVEN, [28, 384, 12, 28]),
    ]:
        assert (
            evaluate_column(
                spark,
                arithmetic.round_denoised(col("x"), rounding) * 100,
                "x double",
                noisy_values,
            )
            == hundredths
        )


def test_division_by_zero_policies(spark):
    def evaluate_ratio(column):
        return evaluate_column(
            spark, column, "n int, d int", [(6, 0), (6, None), (6, -2), (6, 3)]
        )

    assert evaluate_ratio(arithmetic.ratio("n", "d")) == [None, None, -3, 2]
    assert evaluate_ratio(arithmetic.zero_if_null(arithmetic.ratio("n", "d"))) == [
        0,
        0,
        -3,
        2,
    ]
    assert evaluate_ratio(arithmetic.ratio("n", arithmetic.at_least_one("d"))) == [
        6,
        None,
        6,
        2,
    ]


def test_apply_discount_preserves_precision_for_max_amount(spark):
    row = (Decimal("21474836469978525163.53"), Decimal("33.33"))
    net = evaluate_column(
        spark,
        apply_discount("gross", "pct", HALF_UP),
        "gross decimal(22,2), pct decimal(5,2)",
        [row],
    )
    assert net == [Decimal(half_up(Fraction(row[0]) * Fraction("66.67"))) / 100]


def test_bands_include_closed_bound_and_exclude_out_of_range_values(spark):
    def evaluate_labels(bands):
        return evaluate_column(
            spark, bands.label("x"), "x double", [None, -1.0, 0.0, 0.5, 1.0, 2.0, 3.0]
        )

    assert evaluate_labels(Bands((0, 1, 2), ("a", "b"))) == [
        None,
        None,
        None,
        "a",
        "a",
        "b",
        None,
    ]
    assert evaluate_labels(Bands((0, 1, 2), ("a", "b"), closed="lower")) == [
        None,
        None,
        "a",
        "a",
        "b",
        None,
        None,
    ]
    assert evaluate_labels(
        Bands((-math.inf, 1, math.inf), ("a", "b"), null_label="b")
    ) == ["b", "a", "a", "a", "a", "b", "b"]


@pytest.mark.parametrize(
    "edges, null_label",
    [((0, 1), None), ((0, 2, 1), None), ((0, 1, 1), None), ((0, 1, 2), "c")],
)
def test_invalid_bands_raise_value_error(edges, null_label):
    with pytest.raises(ValueError):
        Bands(edges, ("a", "b"), null_label=null_label)


def test_strict_date_and_timestamp_parsers_accept_only_exact_format(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29\n",
        "2024-02-29 10:00",
        "29/02/2024",
        "",
        None,
    ]
    assert (
        evaluate_column(spark, dates.parse_strict_date("x"), "x string", date_strings)
        == [date(2024, 2, 29)] + [None] * 7
    )

    timestamp_strings = [
        "2024-01-15T09:30:00Z",
        "2024-01-15T24:00:00Z",
        "2024-01-15T09:30:60Z",
        "2024-01-15T09:30:00.5Z",
    ]
    timestamps = evaluate_column(
        spark, dates.parse_strict_utc_timestamp("x"), "x string", timestamp_strings
    )
    assert timestamps == [datetime(2024, 1, 15, 9, 30), None, None, None]


def test_calendar_periods(spark):
    days = [date(2023, 12, 31), date(2024, 1, 1)]
    assert evaluate_column(spark, dates.week_ending("x"), "x date", days) == [
        date(2023, 12, 31),
        date(2024, 1, 7),
    ]
    assert evaluate_column(
        spark,
        dates.calendar_months_between("x", lit(date(2022, 12, 31))),
        "x date",
        days,
    ) == [12, 13]
    assert evaluate_column(spark, dates.date_key("x"), "x date", days) == [
        20231231,
        20240101,
    ]


def test_strip_and_title_case_match_python(spark):
    values = [
        "key-ACCOUNT",
        "\t o'neil\u00a0",
        "éLITE  club\n",
        "b2b",
        "\u2003",
        "",
        "a_b.c",
    ]
    normalized = evaluate_column(
        spark, text.title_case(text.strip("x")), "x string", [*values, None]
    )
    assert normalized == [value.strip().title() for value in values] + [None]


def test_any_contains_matches_literally_within_single_column(spark):
    rows = [("50% OFF", ""), ("500 off", None), ("50%", " off")]
    assert evaluate_column(
        spark, text.any_contains("ab", "50% off"), "a string, b string", rows
    ) == [True, None, False]
