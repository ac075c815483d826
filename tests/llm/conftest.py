import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def small_dir(sample_dir) -> str:
    return os.path.join(os.path.dirname(sample_dir), "sf0.001")


@pytest.fixture(scope="session")
def small_texts(small_dir) -> dict[int, str]:
    table = pq.read_table(f"{small_dir}/documents.parquet")
    return dict(sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())))
