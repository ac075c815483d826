"""Type 2 slowly changing dimensions (SCD2): building history, merging extracts and point-in-time joins.

A version is valid from ``effective_start`` (inclusive) to ``effective_end`` (exclusive), which is null for the
current version. A key has at most one version per day, so its history is bounded by the number of days covered.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    bool_or,
    call_function,
    col,
    collect_list,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    log2,
    raise_error,
    sort_array,
    struct,
    when,
)

from tillbook.operators.dedup import last_per_key
from tillbook.operators.joins import lookup


@dataclass(frozen=True)
class Scd2Spec:
    """Column roles for an SCD2 dimension: the business ``key``, the ``tracked`` attributes, the effective date
    ``day``, and the ``sequence`` column that orders records within a day. The ``carried`` columns are copied from
    the record that starts a version, but changes to them do not create a new version.
    """

    key: str
    tracked: tuple[str, ...]
    day: str
    sequence: str
    carried: tuple[str, ...] = ()

    def daily_records(self, df: DataFrame) -> DataFrame:
        """Return the latest record per key and day. The history depends only on these records."""
        projected_df = df.select(
            self.sequence, self.key, self.day, *self.tracked, *self.carried
        )
        return last_per_key(projected_df, [self.key, self.day], self.sequence)

    def latest_records(self, df: DataFrame) -> DataFrame:
        """Return the latest record per key, by day and then sequence, as an extract for ``merge``."""
        return last_per_key(df, [self.key], self.day, self.sequence)

    def versions(self, df: DataFrame) -> DataFrame:
        """Build the full history from records in any order. Unchanged records do not create a version."""
        window = Window.partitionBy(self.key).orderBy(self.day)
        attributes = struct(*self.tracked)
        flagged_df = self.daily_records(df).withColumn(
            "_opens", ~attributes.eqNullSafe(lag(attributes).over(window))
        )
        return (
            flagged_df.filter("_opens")
            .select(
                self.key,
                *self.tracked,
                *self.carried,
                col(self.day).alias("effective_start"),
                lead(self.day).over(window).alias("effective_end"),
            )
            .withColumn("is_current", isnull("effective_end"))
        )

    def merge(self, dim_df: DataFrame, extract_df: DataFrame, as_of: date) -> DataFrame:
        """Merge an extract with one row per key into the dimension as of a date, and return all versions.

        Column ``action`` records the outcome for each version: 'closed', 'changed' (its successor), 'new',
        'unchanged', 'absent' from the extract, or 'past' if already closed. Other dimension columns, such as the
        surrogate key, are preserved on existing versions and null on new ones. A version that started on ``as_of``
        is replaced by its successor. The job fails if the extract is older than a version it would change.
        """
        current_df = dim_df.filter("is_current")
        incoming_df = extract_df.select(
            self.key,
            struct(*self.tracked).alias("_incoming"),
            struct("*").alias("_sent"),
        )
        start = col("effective_start")
        merge_date = lit(as_of)
        in_target = start.isNotNull()
        in_source = isnotnull("_incoming")
        needs_insert = in_source & ~(
            in_target & (col("_incoming") == struct(*self.tracked))
        )

        def build_version(**overrides: Column) -> Column:
            return struct(
                *(
                    overrides.get(name, col(name)).alias(name)
                    for name in [*dim_df.columns, "action"]
                )
            )

        stale_error = raise_error(
            f"the extract of {as_of} is older than a version that it changes"
        )
        existing_version = build_version(
            effective_end=when(needs_insert & (start > merge_date), stale_error).when(
                needs_insert, merge_date
            ),
            is_current=~needs_insert,
            action=when(needs_insert, "closed")
            .when(in_source, "unchanged")
            .otherwise("absent"),
        )
        null_cols = {name: lit(None) for name in dim_df.columns if name != self.key}
        source_cols = {
            name: col("_sent")[name] for name in (*self.tracked, *self.carried)
        }
        action = when(in_target, "changed").otherwise("new")
        new_version = build_version(
            **null_cols
            | source_cols
            | {"effective_start": merge_date, "is_current": lit(True), "action": action}
        )

        versions = array(
            when(in_target & ~(needs_insert & (start == merge_date)), existing_version),
            when(needs_insert, new_version),
        )
        merged_df = current_df.join(incoming_df, self.key, "full").select(
            inline(array_compact(versions))
        )
        return merged_df.unionByName(
            dim_df.filter("NOT is_current").withColumn("action", lit("past"))
        )


def find_revised_keys(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return keys in both histories whose version start dates differ, with the earliest affected date as ``since``.

    A key's first version also covers all earlier dates, so changing it sets ``since`` to 0001-01-01.
    """
    join_keys = [key, "effective_start"]
    joined_df = old_df.selectExpr(*join_keys, "true AS old").join(
        new_df.selectExpr(*join_keys, "true AS new"), join_keys, "full"
    )
    first_change = expr(
        "min(effective_start) FILTER (WHERE old IS NULL OR new IS NULL)"
    )
    since = when(
        first_change == F.min("effective_start"), expr("DATE '0001-01-01'")
    ).otherwise(first_change)
    return (
        joined_df.groupBy(key)
        .agg(when(bool_or("old") & bool_or("new"), since).alias("since"))
        .dropna()
    )


def join_version_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    date_col: str,
    columns: Sequence[str],
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add a ``version`` struct with ``effective_start`` and ``columns`` from the version valid on each row's date.

    Dates before a key's first version resolve to that version. A range join would pair every row with every version
    of its key, so this does one ``lookup`` per row, forwarding ``how`` and ``sample``, and then binary searches the
    key's timeline.
    """
    version_struct = struct("effective_start", *columns)
    timelines_df = versions_df.groupBy(key).agg(
        sort_array(collect_list(version_struct)).alias("_timeline")
    )

    def search_step(index: Column, bit: Column) -> Column:
        probe = index + call_function("shiftleft", lit(1), bit)
        return when(
            get("_timeline", probe)["effective_start"] <= col(date_col), probe
        ).otherwise(index)

    bits = F.sequence(log2(array_size("_timeline")).cast("int"), lit(0), lit(-1))
    version_index = when(
        array_size("_timeline") > 1, aggregate(bits, lit(0), search_step)
    ).otherwise(0)
    effective_version = get("_timeline", version_index)
    return (
        lookup(df, timelines_df, [key], how, sample)
        .withColumn("version", effective_version)
        .drop("_timeline")
    )
