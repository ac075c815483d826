"""The SCD Type 2 customer dimension, maintained from a stream of customer records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillbook.operators.merge import find_candidate_matches
from tillbook.plans.warehouse.dimensions import (
    CUSTOMER_SCD2_SPEC,
    CUSTOMER_VERSION_SCHEMA,
    DAILY_RECORD_SCHEMA,
)
from tillbook.sources.stored import Partitioning, VersionedTable
from tillbook.sources.workspace import cached
from tillbook.streaming.base import StreamingJob


class CustomerHistory(StreamingJob):
    """Rebuilds and writes SCD2 versions for only the customers present in each micro-batch.

    Versions are appended with an increasing ``batch`` number, and a customer's latest batch supersedes the rest.
    Superseded batches are dropped when a bucket is compacted. ``num_buckets`` cannot change once the
    tables exist, so choose a higher value for larger tables.

    Source records are stored alongside the dimension, because a record that was a no-op on arrival can still open a
    version if a late-arriving record precedes it.
    """

    input_table = "customer_records"

    def __init__(self, spark: SparkSession, root: str, num_buckets: int = 8) -> None:
        super().__init__(spark, root)
        bucketing = Partitioning(
            "bucket", f"pmod(xxhash64(customer_id), {num_buckets})"
        )
        make_table = partial(
            VersionedTable, spark, partitioning=bucketing, sorted_by="customer_id"
        )
        self.records = make_table(
            f"{root}/daily_records",
            DAILY_RECORD_SCHEMA,
            compact=CUSTOMER_SCD2_SPEC.daily_records,
        )
        self.versions = make_table(
            f"{root}/dim_customer",
            f"{CUSTOMER_VERSION_SCHEMA}, batch bigint",
            compact=_filter_latest_batch,
        )

    def apply(self, batch_df: DataFrame) -> None:
        with cached(CUSTOMER_SCD2_SPEC.daily_records(batch_df)) as incoming_df:
            # A replayed micro-batch is appended again, which is safe: records are deduplicated per customer and day.
            previous_version = self.records.latest().version
            self.records.append(incoming_df)
            changes = self.records.changes_since(previous_version)
            candidates_df = find_candidate_matches(
                self.records.read(changes.touched), incoming_df, "customer_id"
            )
            versions_df = CUSTOMER_SCD2_SPEC.versions(
                candidates_df.join(incoming_df, "customer_id", "left_semi")
            )
            self.versions.append(versions_df.withColumn("batch", lit(changes.version)))

    def result(self) -> DataFrame:
        return _filter_latest_batch(self.versions.read()).drop("batch")


def _filter_latest_batch(versions: DataFrame) -> DataFrame:
    latest_batch = F.max("batch").over(Window.partitionBy("customer_id"))
    return (
        versions.withColumn("newest", latest_batch)
        .filter("batch <=> newest")
        .drop("newest")
    )
