"""Publish versioned tables as SQL views that outlive the job.

After a load, ``<root>/views.sql`` defines a view over each table's current snapshot. Consumers only need to run
that script, for example with ``spark-sql -i``. If sessions share a catalog, the same views can be persisted in
one of its databases, which makes running the script unnecessary.
"""

import posixpath
import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillbook.session import run_concurrently
from tillbook.sources.filesystem import FileSystem
from tillbook.sources.stored import VersionedTable

VIEWS_SCRIPT_NAME = "views.sql"
_DATABASE_COMMENT_PREFIX = "-- Also published in database "


def build_table_query(table: VersionedTable) -> str:
    """Build a SQL query over the table's current snapshot."""
    return build_parquet_query(table.spark, table.folders(), table.schema)


def build_parquet_query(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> str:
    """Build a SQL query over the given Parquet directories. With no paths, the query returns an empty result."""
    if not paths:
        null_columns = ", ".join(
            f"NULL::{field.dataType.simpleString()} AS `{field.name}`"
            for field in schema
        )
        return f"SELECT {null_columns} WHERE false"
    parent_dir = posixpath.commonprefix(list(paths)).rpartition("/")[0]
    relative_paths = ",".join(path.removeprefix(f"{parent_dir}/") for path in paths)
    glob_pattern = f"{FileSystem(spark, parent_dir).qualified(parent_dir)}/{{{relative_paths}}}".replace(
        "`", "``"
    )
    return f"SELECT {', '.join(f'`{name}`' for name in schema.names)} FROM parquet.`{glob_pattern}`"


def publish(
    spark: SparkSession,
    root: str,
    queries: Mapping[str, str],
    database: str | None = None,
) -> None:
    """Write the views script under ``root``, and create the views in this session and optionally in ``database``.

    The database name is recorded in the script, so later loads refresh its views without passing it again.
    """
    fs = FileSystem(spark, root)
    script_path = f"{root}/{VIEWS_SCRIPT_NAME}"
    if (
        database is None
        and fs.exists(script_path)
        and (
            header_match := re.match(
                f"{_DATABASE_COMMENT_PREFIX}(.+)", fs.read_text(script_path)
            )
        )
    ):
        database = header_match[1]
    statements = [
        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}"
        for name, query in queries.items()
    ]
    header = f"{_DATABASE_COMMENT_PREFIX}{database}\n" if database else ""
    fs.write_bytes(
        script_path,
        (header + "".join(f"{statement};\n" for statement in statements)).encode(),
        update=True,
    )

    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        statements += [
            f"CREATE OR REPLACE VIEW {database}.{name} AS {query}"
            for name, query in queries.items()
        ]
    run_concurrently(spark, [partial(spark.sql, statement) for statement in statements])


def register_views(spark: SparkSession, root: str) -> None:
    """Run the views script under ``root`` in this session, as any SQL client could."""
    for statement in (
        FileSystem(spark, root)
        .read_text(f"{root}/{VIEWS_SCRIPT_NAME}")
        .split(";\n")[:-1]
    ):
        spark.sql(statement)
