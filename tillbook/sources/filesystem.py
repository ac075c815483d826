"""Directory listing and small-file I/O on any Hadoop-compatible file system (HDFS, S3, local)."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``root``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which is independent of the session and working directory."""
        return self._files.makeQualified(self._path(path)).toString()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(directory))
        )

    def read_text(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, path: str, content: bytes, update: bool = False) -> None:
        """Write a file. If it already exists, overwrite it when ``update`` is set and fail otherwise."""
        with closing(self._files.create(self._path(path), update)) as stream:
            stream.write(content)

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Fail if ``path`` already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_path, text)
        if self.exists(path) or not self._files.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(f"{path} was written by another job in the meantime")
