import os

import pytest
from pyspark.sql import SparkSession

from tests.datasets import make_edge_case_tables, make_null_tables, write_tables
from tests.sessions import (
    FORCE_SHUFFLE_CONF,
    create_local_session,
    create_session_with_conf,
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return create_local_session()


@pytest.fixture(scope="session")
def spread_out(spark) -> SparkSession:
    """Return a session with many partitions and broadcast joins disabled, so small inputs run like large ones."""
    return create_session_with_conf(spark, FORCE_SHUFFLE_CONF)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def blank_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("blank"), make_null_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
