"""Load and validate the star schema: the sales fact and its dimensions."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
)

from tillbook.functions.dates import date_key
from tillbook.operators.history import find_revised_keys, join_version_as_of
from tillbook.operators.joins import (
    fits_broadcast,
    sample_join_keys,
    lookup,
    prefilter_by_keys,
    with_unknown_key,
)
from tillbook.operators.keys import (
    check_fact_keys,
    require_checks_passed,
    check_unique_key,
)
from tillbook.operators.layout import (
    TASK_COLUMN,
    repartition_by_keys,
    estimate_task_count,
)
from tillbook.operators.merge import merge, refresh
from tillbook.operators.summaries import row_counts, union_all
from tillbook.plans.warehouse import analytics, snapshot
from tillbook.plans.warehouse.dimensions import VERSION_KEY, DimensionTables
from tillbook.plans.warehouse.sales import GEO_COLUMNS, add_sales_metrics
from tillbook.session import run_concurrently
from tillbook.sources import views
from tillbook.sources.stored import Partitioning, VersionedTable
from tillbook.sources.tables import SCHEMAS
from tillbook.sources.workspace import cached, materialize

FACT_SCHEMA = """
    sales_sk bigint, order_line_id bigint, order_id bigint, date_key int, customer_id bigint, version_start date,
    product_id bigint, customer_sk bigint, product_sk bigint, geo_sk bigint, channel_sk bigint, quantity int,
    unit_price decimal(12,2), discount_pct decimal(5,2), gross_revenue decimal(22,2), discount_amount decimal(22,2),
    net_revenue decimal(22,2), cost_of_goods decimal(22,2), gross_profit decimal(22,2),
    profit_margin_pct decimal(22,2), is_returned int, is_cancelled int, etl_batch_id string, inserted_at timestamp,
    order_status string, payment_method string, warehouse_id string, order_found boolean"""
REJECTED_SCHEMA = f"{SCHEMAS['order_lines']}, unknown_key string, etl_batch_id string, inserted_at timestamp"

# Maps fact columns to their source columns in the order export. They are null until backfilled.
ORDER_DETAIL_COLUMNS = {
    "order_status": "status",
    "payment_method": "payment",
    "warehouse_id": "warehouse_id",
}
ORDER_DATE_EXPR = "make_date(int(date_key div 10000), int(date_key div 100 % 100), date_key % 100) AS order_date"
# The backfill buckets lines into ID ranges of this size, spreading very large orders across tasks to avoid skew.
LINES_PER_RUN = 1 << 16

# The primary and natural keys of the dimensions, and the snapshot's grain.
UNIQUE_KEYS = {
    "dim_date": [["date_key"]],
    "dim_customer": [["customer_sk"], VERSION_KEY],
    "dim_product": [["product_sk"], ["product_id"]],
    "dim_geography": [["geo_sk"], GEO_COLUMNS],
    "dim_channel": [["channel_sk"], ["channel"]],
    snapshot.TABLE_NAME: [["year", "month", "customer_id", "product_sk", "geo_sk"]],
}

# Each fact table's primary key, and its foreign keys with the dimensions they reference.
PRIMARY_KEYS = {"fact_sales": "sales_sk", snapshot.TABLE_NAME: "agg_sk"}
FOREIGN_KEYS = {
    "fact_sales": {
        "date_key": "dim_date",
        "customer_sk": "dim_customer",
        "product_sk": "dim_product",
        "geo_sk": "dim_geography",
        "channel_sk": "dim_channel",
    },
    snapshot.TABLE_NAME: {
        "customer_id": "dim_customer",
        "product_sk": "dim_product",
        "geo_sk": "dim_geography",
    },
}


class StarSchema:
    """Five dimensions, the sales fact, its rejected lines and the monthly snapshot, under one root directory."""

    def __init__(
        self, spark: SparkSession, root: str, fiscal_start_month: int = 1
    ) -> None:
        self.spark = spark
        self.root = root
        self.dimensions = DimensionTables(spark, root, fiscal_start_month)
        by_month = Partitioning("year_month", "date_key div 100")
        by_year = Partitioning("year", "year(order_date)")
        self.fact = VersionedTable(spark, f"{root}/fact_sales", FACT_SCHEMA, by_month)
        self.rejected = VersionedTable(
            spark, f"{root}/rejected_lines", REJECTED_SCHEMA, by_year
        )
        self.snapshot = snapshot.MonthlySnapshot(spark, root, snapshot.STAR_GRAIN)
        self.ranking = VersionedTable(
            spark, f"{root}/product_performance", analytics.PRODUCT_PERFORMANCE_SCHEMA
        )
        self._revisions = VersionedTable(
            spark, f"{root}/pending_revisions", "customer_id bigint, since date"
        )
        self.tables = {
            "dim_date": self.dimensions.date,
            "dim_customer": self.dimensions.customer,
            "dim_product": self.dimensions.product,
            "dim_geography": self.dimensions.geography,
            "dim_channel": self.dimensions.channel,
            "fact_sales": self.fact,
            "rejected_lines": self.rejected,
            snapshot.TABLE_NAME: self.snapshot.table,
        }

    def load(
        self,
        lines: DataFrame,
        customers: DataFrame,
        products: DataFrame,
        batch_id: str,
        database: str | None = None,
    ) -> None:
        """Load a batch of order lines, customer records and products, validate the keys and publish the views.

        Loads are incremental. Previously rejected lines are loaded once their customer and product exist in the
        dimensions. Only changed months are aggregated and validated. Every step is idempotent, so an interrupted
        load can be resumed by rerunning it.
        """
        self.load_dimensions(lines, customers, products)
        self.load_sales(lines, batch_id)

        # The ranking is written last and records the fact version, so it also serves as the key validation checkpoint.
        changes = self.fact.changes_since(self.ranking.latest().source_version)
        rank_products = partial(
            analytics.product_performance,
            self.fact.read(),
            self.dimensions.product.read(),
        )
        validate_keys = partial(
            self._require_keys,
            self.tables.keys() - {snapshot.TABLE_NAME},
            changes.touched,
        )
        ranked, *_ = run_concurrently(
            self.spark,
            [
                rank_products,
                validate_keys,
                partial(self._refresh_snapshot, changes.touched),
            ],
        )
        self.ranking.append(
            ranked, replacing=self.ranking.partitions(), source_version=changes.version
        )
        self.publish_views(database)

    def load_dimensions(
        self, lines: DataFrame, customers: DataFrame, products: DataFrame
    ) -> None:
        """Update all five dimensions and keep existing fact rows consistent with the customer history."""
        loaders = [
            partial(self.load_customers, customers),
            partial(self.dimensions.load_products, products),
        ]
        run_concurrently(self.spark, [*loaders, partial(self._load_from_lines, lines)])

    def load_customers(self, records: DataFrame) -> None:
        """Update the customer history and re-key sales whose version a late-arriving record splits or removes."""
        if not self.fact.exists():
            self.dimensions.load_customer_history(records)
            return
        versions = materialize(self.dimensions.add_customer_records(records))
        # Persist revisions before updating the dimension and clear them last, so an interrupted load loses none.
        self._revisions.append(
            find_revised_keys(self.dimensions.customer.read(), versions, "customer_id")
        )
        self.dimensions.store_customer_versions(versions)
        pending_revisions = self._revisions.read()
        if earliest_date := pending_revisions.agg(F.min("since")).first()[0]:
            self._repoint_sales(pending_revisions, earliest_date)
        self._revisions.replace(pending_revisions.limit(0))

    def load_sales(self, lines: DataFrame, batch_id: str) -> None:
        """Upsert lines into the fact by ``order_line_id``, quarantining those with an unknown customer or product."""
        audit_columns = {
            "etl_batch_id": lit(batch_id),
            "inserted_at": current_timestamp(),
        }
        with cached(self._with_keys(self._with_released(lines))) as keyed_lines:
            accepted_lines = keyed_lines.filter("unknown_key IS NULL").withColumn(
                "date_key", date_key("order_date")
            )
            rejected_lines = keyed_lines.filter("unknown_key IS NOT NULL").withColumns(
                audit_columns
            )
            merge_lines = partial(merge, key="order_line_id", covering=keyed_lines)
            merges = [
                partial(
                    merge_lines,
                    self.fact,
                    accepted_lines,
                    complete=lambda df: _build_fact_rows(df).withColumns(audit_columns),
                ),
                partial(merge_lines, self.rejected, rejected_lines),
            ]
            run_concurrently(self.spark, merges)

    def backfill_orders(self, orders: DataFrame) -> None:
        """Backfill each fact row's order status, payment method and warehouse, and flag whether its order was found.

        Duplicate orders are assumed identical. Keys and measures are preserved; unchanged months are not rewritten.
        """
        backfill_columns = [*ORDER_DETAIL_COLUMNS, "order_found"]
        details = struct(
            *(col(source).alias(name) for name, source in ORDER_DETAIL_COLUMNS.items())
        )
        order_details = orders.select("order_id", details.alias("details")).distinct()
        keys = ["date_key", "order_id", "run"]
        line_bucket = expr(f"order_line_id div {LINES_PER_RUN} AS run")
        existing = self.fact.read().select(
            "date_key", "order_id", line_bucket, *backfill_columns
        )
        joined = lookup(
            existing.distinct(),
            order_details,
            ["order_id"],
            "left",
            sample_join_keys(existing),
        )
        new_values = {name: col("details")[name] for name in ORDER_DETAIL_COLUMNS} | {
            "order_found": isnotnull("details")
        }
        has_changed = struct(*backfill_columns) != struct(
            *(value.alias(name) for name, value in new_values.items())
        )
        updates = materialize(
            joined.select(*keys, "details", has_changed.alias("changed"))
        )
        months = self.fact.partitions_of(updates.filter("changed"))
        if not months:
            return

        # Union and window in a single shuffle; a join would shuffle the wide fact rows by order and again by month.
        lines = self.fact.read(months).select("*", line_bucket)
        in_months = self.fact.partitioning.column().isin(months)
        combined = union_all(
            [lines, updates.filter(in_months).dropna(subset="details").drop("changed")]
        )
        month_index = expr("date_key div 10000 * 12 + date_key div 100 % 100")
        repartitioned = repartition_by_keys(
            combined, keys, estimate_task_count(lines), month_index, len(months)
        )
        with_details = repartitioned.withColumn(
            "answers",
            collect_set("details").over(Window.partitionBy(*keys, TASK_COLUMN)),
        )
        backfilled = (
            with_details.filter(isnull("details"))
            .withColumn("details", explode_outer("answers"))
            .withColumns(new_values)
        )
        self.fact.append(backfilled, replacing=months, gathered=True)

    def sales(self) -> DataFrame:
        """Return the fact rows with order date and location, as input for ``analytics`` and ``customer_value``."""
        geography = self.dimensions.geography.read().drop("first_load")
        return lookup(_add_order_date(self.fact.read()), geography, ["geo_sk"], "left")

    def publish_views(self, database: str | None = None) -> None:
        """Publish views of the current tables, monthly revenue and the last completed load's product ranking."""
        queries = {
            name: views.build_table_query(table) for name, table in self.tables.items()
        }
        sales_subquery = f"(SELECT *, {ORDER_DATE_EXPR} FROM ({queries['fact_sales']}))"
        queries["vw_monthly_revenue"] = analytics.build_monthly_revenue_query(
            sales_subquery
        )
        queries["vw_product_performance"] = views.build_table_query(self.ranking)
        views.publish(self.spark, self.root, queries, database)

    def key_checks(
        self,
        months: Collection[str] | None = None,
        table_names: Collection[str] | None = None,
    ) -> DataFrame:
        """Check every key of ``table_names``, limiting fact tables to ``months`` (yyyyMM). Both default to all."""
        checks = []
        for name in sorted(self.tables if table_names is None else table_names):
            df = self.tables[name].read(months if name in FOREIGN_KEYS else None)
            checks += [
                check_unique_key(df, name, key) for key in UNIQUE_KEYS.get(name, [])
            ]
            if name in FOREIGN_KEYS:
                parents = {
                    column: self.tables[dimension].read()
                    for column, dimension in FOREIGN_KEYS[name].items()
                }
                checks.append(check_fact_keys(df, name, PRIMARY_KEYS[name], parents))
        return union_all(checks)

    def row_counts(self) -> DataFrame:
        return row_counts(
            {name: table.read() for name, table in self.tables.items()}, "table_name"
        )

    def _require_keys(
        self, table_names: Collection[str], months: Collection[str]
    ) -> None:
        require_checks_passed(self.key_checks(months, table_names))

    def _refresh_snapshot(self, unchecked_months: Collection[str]) -> None:
        def aggregate_facts(facts: DataFrame) -> DataFrame:
            return self.snapshot.summarize(
                _add_order_date(facts), len(unchecked_months)
            )

        refresh(self.snapshot.table, self.fact, aggregate_facts, gathered=True)
        self._require_keys([snapshot.TABLE_NAME], unchecked_months)

    def _load_from_lines(self, lines: DataFrame) -> None:
        """Load the geography, channel and date dimensions from a single scan of the order lines."""
        year_start = trunc("order_date", "year").alias("order_date")
        dimension_values = materialize(
            lines.select(*GEO_COLUMNS, "channel", year_start).distinct()
        )
        loaders = [
            self.dimensions.add_places,
            self.dimensions.add_channels,
            self.dimensions.extend_calendar,
        ]
        run_concurrently(
            self.spark, [partial(loader, dimension_values) for loader in loaders]
        )

    def _with_released(self, lines: DataFrame) -> DataFrame:
        """Add rejected lines whose rejection reason no longer applies, unless the batch already contains their IDs."""
        if not self.rejected.partitions():
            return lines
        parents = {
            "customer_id": self.dimensions.customer.read(),
            "product_id": self.dimensions.product.read(),
        }
        revalidated = with_unknown_key(
            self.rejected.read().withColumnRenamed("unknown_key", "reason"), parents
        )
        retry_lines = materialize(
            revalidated.filter("unknown_key IS DISTINCT FROM reason").select(
                *lines.columns
            )
        )
        resubmitted_ids = prefilter_by_keys(
            lines.select("order_line_id"), retry_lines, ["order_line_id"]
        )
        return lines.unionByName(
            materialize(retry_lines.join(resubmitted_ids, "order_line_id", "left_anti"))
        )

    def _with_keys(self, lines: DataFrame) -> DataFrame:
        """Add surrogate keys with one lookup per dimension. ``unknown_key`` names the first unmatched required key."""
        dimension_lookups = [
            (
                self.dimensions.product.read().select("product_id", "product_sk"),
                ["product_id"],
            ),
            (self.dimensions.geography.read().drop("first_load"), GEO_COLUMNS),
            (self.dimensions.channel.read().drop("first_load"), ["channel"]),
        ]
        key_sample = sample_join_keys(
            lines.select("customer_id", "product_id", *GEO_COLUMNS, "channel")
        )
        if not all(fits_broadcast(dimension) for dimension, _ in dimension_lookups):
            key_sample = materialize(key_sample)

        keyed_lines = self._with_customer_version(lines, key_sample)
        for dimension, natural_key in dimension_lookups:
            keyed_lines = lookup(
                keyed_lines, dimension, natural_key, "left", key_sample
            )
        unknown_key = when(isnull("customer_sk"), "customer_id").when(
            isnull("product_sk"), "product_id"
        )
        return keyed_lines.withColumn("unknown_key", unknown_key)

    def _repoint_sales(self, customers: DataFrame, since: date) -> None:
        months = {
            month
            for month in self.fact.partitions()
            if int(month) >= since.year * 100 + since.month
        }
        customer_sales = prefilter_by_keys(
            self.fact.read(months), customers, ["customer_id"]
        )
        candidates = _add_order_date(
            customer_sales.drop("version_start").withColumnRenamed(
                "customer_sk", "linked_sk"
            )
        )
        rekeyed_sales = self._with_customer_version(candidates).filter(
            "customer_sk != linked_sk"
        )
        merge(self.fact, materialize(rekeyed_sales), "order_line_id")

    def _with_customer_version(
        self, df: DataFrame, key_sample: DataFrame | None = None
    ) -> DataFrame:
        versions = self.dimensions.customer.read()
        joined = join_version_as_of(
            df,
            versions,
            "customer_id",
            "order_date",
            ["customer_sk"],
            "left",
            key_sample,
        )
        return joined.selectExpr(
            *df.columns,
            "version.customer_sk",
            "version.effective_start AS version_start",
        )


def load_batch(
    spark: SparkSession,
    root: str,
    batch_id: str,
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> StarSchema:
    """Load one batch into the warehouse at ``root``, creating it if needed; see ``StarSchema.load``."""
    star = StarSchema(spark, root)
    star.load(lines, customers, products, batch_id)
    return star


def _build_fact_rows(keyed_lines: DataFrame) -> DataFrame:
    # XXH64 is collision-free for a single 64-bit input, so this key is unique and stable without a lookup.
    surrogate_key = {"sales_sk": xxhash64("order_line_id")}
    return add_sales_metrics(keyed_lines).withColumns(
        surrogate_key
        | {name: lit(None) for name in [*ORDER_DETAIL_COLUMNS, "order_found"]}
    )


def _add_order_date(facts: DataFrame) -> DataFrame:
    return facts.selectExpr("*", ORDER_DATE_EXPR)
