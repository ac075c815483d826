"""Base classes for streaming jobs that read an input directory and apply each micro-batch effectively once."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources.tables import SCHEMAS

log = logging.getLogger(__name__)


class StreamingJob(ABC):
    """A job that consumes a stream of ``input_table`` rows and maintains tables under ``root``.

    Spark replays the in-flight micro-batch after a restart, so ``apply`` must be idempotent.
    """

    input_table: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Define the transformations that run in the streaming query, before ``apply``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Update the job's tables with one micro-batch of ``transform``'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def read_inbox(self, input_dir: str, max_files: int | None = None) -> DataFrame:
        """Stream the Parquet files arriving in ``input_dir``, at most ``max_files`` per micro-batch."""
        reader = self.spark.readStream.schema(SCHEMAS[self.input_table])
        return (
            reader.option("maxFilesPerTrigger", max_files) if max_files else reader
        ).parquet(input_dir)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval`` (e.g. '1 minute'), or stop once caught up if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.foreachBatch(self._on_increment)
            .outputMode(self.output_mode)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.root}/checkpoint")
        )

    def catch_up(self, input_dir: str, max_files: int | None = None) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(self.read_inbox(input_dir, max_files)).awaitTermination()

    def _on_increment(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch sizes vary, so let AQE coalesce a cached batch's shuffle partitions. Set on the stream's own session.
        batch_df.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True
        )
        self.apply(batch_df)
        log.info("%s: applied increment %d", self.root, batch_id)


class StreamingAggregationJob(StreamingJob):
    """A job whose ``transform`` aggregates to a few rows per day. Each micro-batch contains the complete result."""

    output_mode = "complete"
    state_partitions = 4

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        # Spark commits one state store per shuffle partition in every micro-batch, and a cluster has thousands.
        # The query copies the session config on start, so the original value can be restored afterwards.
        conf = stream_df.sparkSession.conf
        conf_key = "spark.sql.shuffle.partitions"
        original_value = conf.get(conf_key)
        conf.set(conf_key, self.state_partitions)
        try:
            return super().start(stream_df, interval)
        finally:
            conf.set(conf_key, original_value)
