"""SparkSession helpers for tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillbook.session import build_session

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "8k",
    "spark.sql.shuffle.partitions": "4",
}

# Job results must not depend on these settings.
NON_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": "false",
}


def create_local_session() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def create_session_with_conf(
    spark: SparkSession, conf: Mapping[str, str]
) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session
