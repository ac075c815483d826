"""Working space for intermediate results, in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import run_concurrently

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/tillbook/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """Return ``<out_dir>/<name>``, where a job's tables persist across runs, or a new temp path without ``out_dir``."""
    return f"{out_dir}/{name}" if out_dir else generate_temp_path(spark, name)


def generate_run_path(parent_dir: str) -> str:
    """Return a unique path for a run's exports so earlier ones are not overwritten. Paths sort chronologically."""
    return f"{parent_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back, so it is computed only once.

    This truncates the lineage, tolerates executor loss, and gives the optimizer accurate size statistics.
    """
    spark = frame.sparkSession
    path = generate_temp_path(spark, "step")
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run ``materialize`` on several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query. Intended for steps that materialize their results."""
    original_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, original_value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for multiple writes and unpersist it on exit. Blocks lost with an executor are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
