from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException

from tests.comparing import collect_sorted_rows
from tests.datasets import frame
from tillbook.operators.history import Scd2Spec, find_revised_keys, join_version_as_of

CITY_HISTORY = Scd2Spec(key="id", tracked=("city",), day="day", sequence="seq")
DIMENSION_SCHEMA = "sk bigint, id int, city string, effective_start date, effective_end date, is_current boolean"


def jan(day: int) -> date:
    return date(2023, 12, 31) + timedelta(day)


def test_scd2_creates_version_only_when_tracked_column_changes(spark):
    updates = [(1, None), (2, None), (5, "x"), (5, None), (3, "y")]
    records = [
        (sequence, 1, jan(day), city) for sequence, (day, city) in enumerate(updates)
    ]
    versions_df = CITY_HISTORY.versions(
        frame(spark, "seq int, id int, day date, city string", records)
    )
    assert collect_sorted_rows(
        versions_df, "effective_start", "effective_end", "city", "is_current"
    ) == [
        (jan(1), jan(3), None, False),
        (jan(3), jan(5), "y", False),
        (jan(5), None, None, True),
    ]


def test_scd2_merge_expires_inserts_and_retains_versions(spark):
    existing_rows = [
        (10, 1, None, jan(1), None, True),
        (20, 2, "a", jan(1), jan(2), False),
        (21, 2, "b", jan(2), None, True),
        (30, 3, "c", jan(1), None, True),
        (50, 5, "early", jan(9), None, True),
    ]
    extract_df = frame(
        spark, "id int, city string", [(1, None), (2, None), (4, None), (5, "late")]
    )
    assert set(
        collect_sorted_rows(
            CITY_HISTORY.merge(
                frame(spark, DIMENSION_SCHEMA, existing_rows), extract_df, jan(9)
            )
        )
    ) == {
        (10, 1, None, jan(1), None, True, "unchanged"),
        (20, 2, "a", jan(1), jan(2), False, "past"),
        (21, 2, "b", jan(2), jan(9), False, "closed"),
        (None, 2, None, jan(9), None, True, "changed"),
        (30, 3, "c", jan(1), None, True, "absent"),
        (None, 4, None, jan(9), None, True, "new"),
        (None, 5, "late", jan(9), None, True, "changed"),
    }


def test_scd2_merge_rejects_extract_older_than_current_version(spark):
    existing_df = frame(spark, DIMENSION_SCHEMA, [(1, 1, "a", jan(9), None, True)])
    with pytest.raises(PySparkException, match="older than a version"):
        CITY_HISTORY.merge(
            existing_df, frame(spark, "id int, city string", [(1, "b")]), jan(2)
        ).collect()


def test_find_revised_keys_returns_earliest_changed_version_boundary(spark):
    def make_versions_df(*days_by_key):
        rows = [(key, jan(day)) for key, days in enumerate(days_by_key) for day in days]
        return frame(spark, "id int, effective_start date", rows)

    before_df = make_versions_df([1, 5], [1, 5], [1, 5], [5], [1], [])
    after_df = make_versions_df([1, 5], [1, 3, 9], [1], [2], [], [1])
    assert collect_sorted_rows(find_revised_keys(before_df, after_df, "id")) == [
        (1, jan(3)),
        (2, jan(5)),
        (3, date.min),
    ]


def test_as_of_join_finds_effective_version_across_history_lengths(spread_out):
    start_dates_by_key = {
        length: [jan(2 * index + 2) for index in range(length)]
        for length in (1, 2, 3, 4, 7, 8, 9, 32, 33)
    }
    versions = [
        (key, start)
        for key, days in start_dates_by_key.items()
        for start in reversed(days)
    ]
    lookups = [
        (key, jan(day)) for key in [*start_dates_by_key, 99] for day in range(70)
    ]
    dimension_df = frame(spread_out, "id int, effective_start date", versions)
    joined_df = join_version_as_of(
        frame(spread_out, "id int, day date", lookups), dimension_df, "id", "day", []
    )
    assert collect_sorted_rows(joined_df, "id", "day", "version.effective_start") == [
        (
            key,
            day,
            max(
                (start for start in start_dates_by_key[key] if start <= day),
                default=jan(2),
            ),
        )
        for key, day in lookups
        if key != 99
    ]
