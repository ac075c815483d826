"""Datasets with Hive-style date partitions (``year=2024/month=01/day=15``), which any engine can read and prune."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_date
from pyspark.sql.types import StructType

from tillbook.sources.filesystem import FileSystem

_PARTITION_EXPRS = {
    "year": "year(batch_date)",
    "month": "lpad(string(month(batch_date)), 2, '0')",
    "day": "lpad(string(day(batch_date)), 2, '0')",
}


class DatePartitionedDataset:
    """A file-based dataset with the given ``schema``, partitioned by ``batch_date``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        self._files = FileSystem(spark, path)

    def folder_of(self, batch_date: date) -> str:
        return f"{self.path}/year={batch_date.year}/month={batch_date.month:02d}/day={batch_date.day:02d}"

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the given dates (all by default) without listing any other partitions."""
        candidate_paths = (
            [self.path] if dates is None else map(self.folder_of, set(dates))
        )
        paths = sorted(filter(self._holds_data, candidate_paths))
        reader = self.spark.read.schema(f"{self.schema}, year int, month int, day int")
        df = (
            reader.load(paths, self.file_format, basePath=self.path)
            if paths
            else reader.parquet()
        )
        return df.withColumn("batch_date", make_date(*_PARTITION_EXPRS)).drop(
            *_PARTITION_EXPRS
        )

    def replace(self, df: DataFrame, dates: Collection[date] = ()) -> None:
        """Overwrite the partitions present in ``df``, and truncate any in ``dates`` for which it has no rows.

        Other partitions are left untouched. If the job is interrupted, rerunning it repairs the affected partitions.
        """
        columns = StructType.fromDDL(self.schema).names
        files_before = {
            path: self._files.names_in(path) for path in map(self.folder_of, dates)
        }
        output_df = df.selectExpr(
            *columns, *(f"{expr} AS {name}" for name, expr in _PARTITION_EXPRS.items())
        )
        output_df.write.save(
            self.path,
            self.file_format,
            "overwrite",
            list(_PARTITION_EXPRS),
            partitionOverwriteMode="dynamic",
        )

        # Dynamic partition overwrite skips partitions with no new rows, leaving their stale files in place.
        for path, file_names in files_before.items():
            if file_names and file_names == self._files.names_in(path):
                df.select(*columns).limit(0).write.save(
                    path, self.file_format, "overwrite"
                )

    def _holds_data(self, path: str) -> bool:
        return any(
            not name.startswith(("_", ".")) for name in self._files.names_in(path)
        )
