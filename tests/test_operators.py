"""Test generic operators against single-task Spark or plain Python on skewed data (one value in a third of rows)."""

import random
from collections import Counter
from decimal import Decimal
from functools import partial

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    ntile,
    rank,
    spark_partition_id,
)

from tests.comparing import collect_sorted_rows
from tests.datasets import frame
from tests.sessions import create_session_with_conf
from tillbook.operators import distribution, joins, ordering
from tillbook.operators.dedup import first_per_key, last_per_key
from tillbook.operators.joins import lookup, prefilter_by_keys, with_unknown_key
from tillbook.operators.keys import (
    KeyViolationError,
    check_foreign_key,
    require_checks_passed,
    with_surrogate_keys,
)
from tillbook.operators.summaries import arg_max, pivot_summary, union_all


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        (
            key,
            rng.choice(["a", "a", "b", None]),
            rng.choice([*[7] * 20, *range(40), None]),
        )
        for key in range(403)
    ]


@pytest.fixture(scope="module")
def skewed(spread_out, rows):
    return frame(spread_out, "id bigint, part string, value int", rows)


def test_running_totals_carry_over_across_partitions(skewed):
    order = [desc_nulls_last("value"), "id"]
    expected_df = skewed.withColumns(
        {
            "run": F.sum("value").over(Window.partitionBy("part").orderBy(*order)),
            "run_total": F.sum("value").over(Window.partitionBy("part")),
        }
    )
    assert collect_sorted_rows(
        ordering.running_totals(skewed, order, {"run": col("value")}, ["part"])
    ) == collect_sorted_rows(expected_df)


def test_row_number_balances_partitions_despite_ties(spread_out):
    tied_df = spread_out.range(0, 8000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS value"
    )
    numbered_rows = collect_sorted_rows(
        ordering.with_row_number(tied_df, ["value", "id"], "place").select(
            "place", spark_partition_id()
        )
    )
    assert [row_number for row_number, _ in numbered_rows] == list(range(1, 8001))
    assert list(
        Counter(partition_id for _, partition_id in numbered_rows).values()
    ) == pytest.approx([2000] * 4, rel=0.35)


@pytest.mark.parametrize("size, tiles", [(403, 4), (400, 5), (3, 5)])
def test_with_ntile_matches_builtin_ntile(skewed, size, tiles):
    subset_df = skewed.filter(col("id") < size)
    expected_df = subset_df.withColumn(
        "tile", ntile(tiles).over(Window.orderBy("value", "id"))
    )
    assert collect_sorted_rows(
        ordering.with_ntile(subset_df, ["value", "id"], tiles, "tile")
    ) == collect_sorted_rows(expected_df)


def test_with_ranks_matches_builtin_rank_with_null_values_and_groups(skewed):
    scopes = {"overall": [], "in_part": ["part"]}
    windows = {
        name: Window.partitionBy(*cols).orderBy(desc_nulls_last("value"))
        for name, cols in scopes.items()
    }
    expected_df = skewed.withColumns(
        {name: rank().over(window) for name, window in windows.items()}
    )
    assert collect_sorted_rows(
        ordering.with_ranks(skewed, "value", scopes)
    ) == collect_sorted_rows(expected_df)


def test_quantiles_interpolate_like_numpy(skewed, rows):
    probabilities = {"p0": 0, "p13": 0.13, "p50": 0.5, "p90": 0.9, "p100": 1}
    quantiles_df = distribution.compute_quantiles(
        distribution.value_counts(skewed, "value", ["part"]), probabilities, ["part"]
    )
    assert quantiles_df.count() == 3
    for group in quantiles_df.collect():
        values = [
            value for _, part, value in rows if part == group.part and value is not None
        ]
        assert (group.n, group.total) == (len(values), sum(values))
        for name, probability in probabilities.items():
            assert float(group[name]) == pytest.approx(np.quantile(values, probability))


def test_quantile_of_all_null_column_is_none(spark):
    assert (
        distribution.exact_quantile(
            frame(spark, "value double", [(None,)]), "value", 0.5
        )
        is None
    )


def test_histogram_assigns_boundary_values_to_upper_bin(spark):
    records = [("edges", Decimal(i) / 10) for i in range(1, 12)] + [
        ("flat", Decimal(5))
    ] * 3
    counts_df = distribution.value_counts(
        frame(spark, "part string, value decimal(5,2)", records), "value", ["part"]
    )
    bins_df = distribution.histogram(counts_df, "part", 10)
    assert [
        n for _, n in collect_sorted_rows(bins_df.filter("part = 'edges'"), "bin", "n")
    ] == [1] * 9 + [2]
    assert collect_sorted_rows(bins_df.filter("part = 'flat' AND n > 0")) == [
        ("flat", 6, 5.0, 5.1, 3)
    ]


def test_deduplication_keeps_entire_first_or_last_row_per_key(skewed, rows):
    assert set(collect_sorted_rows(first_per_key(skewed, ["value"], "id"))) == set(
        {row[2]: row for row in reversed(rows)}.values()
    )
    assert set(collect_sorted_rows(last_per_key(skewed, ["value"], "id"))) == set(
        {row[2]: row for row in rows}.values()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spread_out, how):
    facts_df = spread_out.range(0, 6000, 1, 8).selectExpr(
        "id", "array(1, 2, NULL, id % 50)[int(id % 4)] AS key"
    )
    lookup_df = spread_out.range(1, 40, 2).selectExpr("id AS key", "id * 10 AS found")
    assert collect_sorted_rows(
        lookup(facts_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(facts_df.join(lookup_df, "key", how))


def test_lookup_distributes_hot_key_across_all_partitions(spread_out):
    facts_df = spread_out.range(0, 60_000, 1, 32).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = lookup(
        facts_df, spread_out.range(60_000).toDF("key"), ["key"]
    ).withColumn("task", spark_partition_id())
    joined_rows = collect_sorted_rows(joined_df)
    hot_rows_per_partition = Counter(
        partition_id for key, partition_id in joined_rows if key == 0
    )
    assert len(joined_rows) == 60_000
    assert len(hot_rows_per_partition) == 4
    assert max(hot_rows_per_partition.values()) < 10_000


@pytest.mark.parametrize("session", ["spark", "spread_out"])
def test_with_unknown_key_reports_first_unmatched_column(request, session):
    session = request.getfixturevalue(session)
    reference_df = frame(session, "a int, b int", [(1, 1), (1, 1), (None, None)])
    checked_df = with_unknown_key(
        frame(session, "a int, b int", [(1, 1), (1, 2), (2, 2)]),
        {"a": reference_df, "b": reference_df},
    )
    assert collect_sorted_rows(checked_df) == [(1, 1, None), (1, 2, "b"), (2, 2, "a")]


def test_surrogate_keys_are_unique_deterministic_and_stable_across_loads(spread_out):
    def make_natural_keys(start, end):
        return spread_out.range(start, end).toDF("natural")

    initial_df = with_surrogate_keys(
        make_natural_keys(0, 30_000), ["natural"], "sk", None
    )
    incremental_rows = collect_sorted_rows(
        with_surrogate_keys(
            make_natural_keys(20_000, 50_000), ["natural"], "sk", initial_df
        )
    )
    key_pairs = set(collect_sorted_rows(initial_df)) | set(incremental_rows)
    assert len(key_pairs) == len(dict(key_pairs)) == 50_000
    assert collect_sorted_rows(
        with_surrogate_keys(
            make_natural_keys(0, 30_000).repartition(3), ["natural"], "sk", None
        )
    ) == collect_sorted_rows(initial_df)


def test_failed_foreign_key_check_raises(spark):
    child_df = frame(spark, "key int", [(1,), (2,), (2,), (None,)])
    parent_df = frame(spark, "key int", [(1,), (1,)])
    with pytest.raises(
        KeyViolationError, match="'null_rows': 1, 'orphan_rows': 2, 'orphan_keys': 1"
    ):
        require_checks_passed(
            check_foreign_key(child_df, "child", "key", parent_df, "parent")
        )


def test_arg_max_breaks_ties_by_value_and_ignores_nulls(spark):
    scores_df = frame(
        spark,
        "name string, score int",
        [("b", 5), ("a", 5), (None, 9), ("0", None), ("A", 1)],
    )
    assert scores_df.agg(arg_max("name", "score")).first()[0] == "a"


def test_pivot_disambiguates_colliding_column_names(spark):
    records = [("r", "a", 1), ("r", "A", 2), ("s", "", 3), ("s", "Row", 4)]
    df = frame(spark, "row string, label string, n int", records)
    pivoted_df = pivot_summary(df, "row", "label", "n")
    assert pivoted_df.columns == ["row", "_", "A", "Row_", "a_"]
    assert Counter(map(tuple, pivoted_df.collect())) == Counter(
        [("r", None, 2, None, 1), ("s", 3, None, 4, None)]
    )


def test_pivot_rejects_too_many_distinct_values(spark):
    df = (
        create_session_with_conf(spark, {"spark.sql.pivotMaxValues": "3"})
        .range(4)
        .selectExpr("1 AS row", "id", "1 AS n")
    )
    with pytest.raises(ValueError, match="more than 3 values"):
        pivot_summary(df, "row", "id", "n")


@pytest.mark.parametrize("broadcast", [True, False], ids=["broadcast", "shuffled"])
@pytest.mark.parametrize(
    "ours, theirs",
    [
        ("int", "bigint"),
        ("bigint", "int"),
        ("decimal(9,2)", "decimal(20,4)"),
        ("int", "double"),
    ],
)
def test_lookup_matches_plain_join_with_mixed_numeric_key_types(
    spark, spread_out, broadcast, ours, theirs
):
    session = spark if broadcast else spread_out
    key_expr = (
        f"CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 != 1 THEN id % 50 END::{ours} AS key"
    )
    facts_df = session.range(0, 6000, 1, 4).selectExpr("id", key_expr)
    lookup_df = session.range(0, 40, 1, 1).selectExpr(
        f"id::{theirs} AS key", "-id AS value"
    )

    def collect_join_results(join_fn) -> list[tuple]:
        join_types = ("inner", "left", "left_semi", "left_anti")
        return collect_sorted_rows(
            union_all(
                [
                    join_fn(lookup_df, ["key"], how).withColumn("how", lit(how))
                    for how in join_types
                ]
            )
        )

    assert collect_join_results(partial(lookup, facts_df)) == collect_join_results(
        facts_df.join
    )


@pytest.mark.parametrize("broadcast", [True, False], ids=["broadcast", "shuffled"])
def test_null_keys_are_unknown_and_string_numeric_key_mismatch_raises(
    spark, spread_out, broadcast
):
    session = spark if broadcast else spread_out
    keys_df = frame(session, "key int", [(1,), (2,), (None,)])
    reference_df = frame(session, "key bigint", [(1,), (None,)])
    assert collect_sorted_rows(with_unknown_key(keys_df, {"key": reference_df})) == [
        (None, "key"),
        (1, None),
        (2, "key"),
    ]
    string_keys_df = frame(session, "key string", [("01",)])
    with pytest.raises(TypeError, match="key is string on one side"):
        lookup(string_keys_df, reference_df, ["key"])
    with pytest.raises(TypeError, match="key is string on one side"):
        with_unknown_key(string_keys_df, {"key": reference_df})


def test_prefilter_has_no_false_negatives_despite_bitmap_collisions(spark, monkeypatch):
    df = spark.range(2000)
    keys_df = spark.range(0, 2000, 20).selectExpr("int(id) AS id")
    assert collect_sorted_rows(
        prefilter_by_keys(df, keys_df, ["id"])
    ) == collect_sorted_rows(keys_df)
    monkeypatch.setattr(joins, "BITMAP_WORDS", 2)
    assert (
        set(collect_sorted_rows(keys_df))
        < set(collect_sorted_rows(prefilter_by_keys(df, keys_df, ["id"])))
        < set(collect_sorted_rows(df))
    )
