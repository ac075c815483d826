"""Schemas and load logic for the five dimension tables. Existing keys remain stable across loads."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_format,
    dayofmonth,
    dayofyear,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    make_date,
    month,
    quarter,
    sequence,
    weekofyear,
)

from tillbook.functions.dates import (
    date_key,
    iso_weekday,
    month_name,
    quarter_label,
    parse_strict_date,
    weekday_name,
)
from tillbook.operators.history import Scd2Spec
from tillbook.operators.keys import with_surrogate_keys
from tillbook.plans.etl.cleaning import clean_products
from tillbook.plans.warehouse.sales import GEO_COLUMNS
from tillbook.sources.stored import VersionedTable
from tillbook.sources.workspace import materialize

CUSTOMER_SCD2_SPEC = Scd2Spec(
    key="customer_id",
    tracked=("name", "email", "city", "state", "segment", "is_active", "credit_limit"),
    day="changed_on",
    sequence="record_id",
)
# The warehouse dimension also includes the signup date as an untracked attribute.
DIM_CUSTOMER_SCD2_SPEC = replace(CUSTOMER_SCD2_SPEC, carried=("signup_date",))
VERSION_KEY = ("customer_id", "effective_start")

DAILY_RECORD_SCHEMA = """
    record_id bigint, customer_id bigint, changed_on date, name string, email string, city string, state string,
    segment string, is_active boolean, credit_limit decimal(12,2)"""
CUSTOMER_VERSION_SCHEMA = """
    customer_id bigint, name string, email string, city string, state string, segment string, is_active boolean,
    credit_limit decimal(12,2), effective_start date, effective_end date, is_current boolean"""
CUSTOMER_SCHEMA = f"customer_sk bigint, {CUSTOMER_VERSION_SCHEMA}, signup_date date"
DATE_SCHEMA = """
    date_key int, full_date date, day_of_week int, day_name string, day_of_month int, day_of_year int,
    week_of_year int, month_number int, month_name string, month_abbr string, quarter int, quarter_name string,
    year int, is_weekend boolean, is_holiday boolean, fiscal_year int, fiscal_quarter int"""
PRODUCT_SCHEMA = """
    product_sk bigint, product_id bigint, name string, category string, brand string, cost_price decimal(12,2),
    list_price decimal(12,2), margin_pct double, price_tier string, is_active boolean"""
GEOGRAPHY_SCHEMA = (
    "geo_sk bigint, city string, state string, region string, first_load int"
)
CHANNEL_SCHEMA = "channel_sk bigint, channel string, first_load int"


def build_date_dimension(
    dates: DataFrame, years: int = 5, fiscal_start_month: int = 1
) -> DataFrame:
    """Build a date dimension with one row per day, covering full calendar years.

    The range starts with the earliest year in ``dates`` and spans ``years`` years, extended if needed to cover the
    latest date. A fiscal year is named for the calendar year in which it ends. ``is_holiday`` is always false.
    """
    if not 1 <= fiscal_start_month <= 12:
        raise ValueError(f"{fiscal_start_month} is not a month")
    year = F.year(dates.columns[0])
    day = col("full_date")
    start_date = make_date(F.min(year), lit(1), lit(1))
    end_date = make_date(
        greatest(F.min(year) + (years - 1), F.max(year)), lit(12), lit(31)
    )
    fiscal_date = add_months(day, (13 - fiscal_start_month) % 12)
    return dates.select(
        explode(sequence(start_date, end_date)).alias("full_date")
    ).select(
        date_key(day).alias("date_key"),
        day,
        iso_weekday(day).alias("day_of_week"),
        weekday_name(iso_weekday(day)).alias("day_name"),
        dayofmonth(day).alias("day_of_month"),
        dayofyear(day).alias("day_of_year"),
        weekofyear(day).alias("week_of_year"),
        month(day).alias("month_number"),
        month_name(day).alias("month_name"),
        date_format(day, "MMM").alias("month_abbr"),
        quarter(day).alias("quarter"),
        quarter_label(day).alias("quarter_name"),
        F.year(day).alias("year"),
        (iso_weekday(day) >= 6).alias("is_weekend"),
        lit(False).alias("is_holiday"),
        F.year(fiscal_date).alias("fiscal_year"),
        quarter(fiscal_date).alias("fiscal_quarter"),
    )


def parse_signup_date(records: DataFrame) -> DataFrame:
    """Parse ``signup_date`` as a date. Values that do not exactly match yyyy-MM-dd become null."""
    return records.withColumn("signup_date", parse_strict_date("signup_date"))


class DimensionTables:
    """The dimension tables under a warehouse root directory."""

    def __init__(
        self, spark: SparkSession, root: str, fiscal_start_month: int = 1
    ) -> None:
        self.fiscal_start_month = fiscal_start_month
        self.date = VersionedTable(spark, f"{root}/dim_date", DATE_SCHEMA)
        self.customer = VersionedTable(spark, f"{root}/dim_customer", CUSTOMER_SCHEMA)
        self._records = VersionedTable(
            spark,
            f"{root}/customer_records",
            f"{DAILY_RECORD_SCHEMA}, signup_date date",
        )
        self.product = VersionedTable(spark, f"{root}/dim_product", PRODUCT_SCHEMA)
        self.geography = VersionedTable(
            spark, f"{root}/dim_geography", GEOGRAPHY_SCHEMA
        )
        self.channel = VersionedTable(spark, f"{root}/dim_channel", CHANNEL_SCHEMA)

    def extend_calendar(self, sales: DataFrame) -> None:
        """Extend the date dimension to cover the order dates in ``sales`` as well as its existing range."""
        dates = sales.select("order_date").union(self.date.read().select("full_date"))
        self.date.replace(
            build_date_dimension(dates, fiscal_start_month=self.fiscal_start_month)
        )

    def load_customer_history(self, records: DataFrame) -> None:
        """Load change records, including late-arriving ones, and rebuild the affected customers' SCD2 history."""
        self.store_customer_versions(self.add_customer_records(records))

    def add_customer_records(self, records: DataFrame) -> DataFrame:
        """Merge ``records`` into the stored change records and return all versions of the affected customers."""
        incoming = parse_signup_date(records).select(*self._records.schema.names)
        is_first_load = not self._records.exists()
        self._records.replace(
            DIM_CUSTOMER_SCD2_SPEC.daily_records(
                self._records.read().unionByName(incoming)
            )
        )
        # There is at most one stored record per customer per day, so all later steps can reuse one shuffle by customer.
        history = self._records.read().repartition("customer_id")
        return DIM_CUSTOMER_SCD2_SPEC.versions(
            history
            if is_first_load
            else history.join(incoming, "customer_id", "left_semi")
        )

    def store_customer_versions(self, versions: DataFrame) -> None:
        """Replace these customers' SCD2 versions. A version with an unchanged start date keeps its surrogate key."""
        _upsert(self.customer, versions, VERSION_KEY, "customer_sk")

    def merge_customer_extract(self, extract: DataFrame, as_of: date) -> DataFrame:
        """Merge an extract with one row per customer and return all versions with the ``action`` taken on each."""
        existing = self.customer.read()
        merged = materialize(
            DIM_CUSTOMER_SCD2_SPEC.merge(existing, parse_signup_date(extract), as_of)
        )
        new_versions = merged.filter(isnull("customer_sk")).drop("customer_sk")
        keyed = materialize(
            with_surrogate_keys(new_versions, VERSION_KEY, "customer_sk", existing)
        )
        versions = merged.filter(isnotnull("customer_sk")).unionByName(keyed)
        self.customer.replace(versions)
        return versions

    def load_products(self, products: DataFrame) -> None:
        """Upsert the product catalogue. Delisted products are retained because historical sales reference them."""
        _upsert(
            self.product,
            clean_products(products).drop("stock_qty", "is_low_stock"),
            ["product_id"],
            "product_sk",
        )

    def add_places(self, sales: DataFrame) -> None:
        """Insert new locations from ``sales``. Cities with the same name in different states are distinct."""
        _insert_new_members(self.geography, sales, GEO_COLUMNS, "geo_sk")

    def add_channels(self, sales: DataFrame) -> None:
        """Insert new channels from ``sales``."""
        _insert_new_members(self.channel, sales, ["channel"], "channel_sk")


def _upsert(
    table: VersionedTable,
    updates: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
) -> None:
    """Insert or replace all rows for each entity in ``updates``, identified by the first natural key column."""
    existing = table.read() if table.exists() else None
    keyed = with_surrogate_keys(updates, natural_key, surrogate_key, existing)
    table.replace(
        keyed
        if existing is None
        else keyed.unionByName(existing.join(updates, natural_key[0], "left_anti"))
    )


def _insert_new_members(
    table: VersionedTable,
    sales: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
) -> None:
    """Insert new natural keys that contain no nulls, recording the load number in ``first_load``."""
    existing = table.read()
    load_number = table.latest().version + 1
    new_members = (
        sales.select(*natural_key)
        .dropna()
        .distinct()
        .join(existing, list(natural_key), "left_anti")
    )
    keyed = with_surrogate_keys(new_members, natural_key, surrogate_key, existing)
    table.replace(
        existing.unionByName(keyed.withColumn("first_load", lit(load_number)))
    )
