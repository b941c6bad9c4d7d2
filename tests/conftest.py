"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from gridmart.session import build_session, clear_scratch
from gridmart.sources.store import TableStore
from tests.odd_feed import write_edge_case_feed


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny stages, which the optimizing JIT compiler only slows down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Skip checksum files, which would double the cost of writing thousands of small files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("gridmart tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    clear_scratch(session)


@pytest.fixture(scope="session")
def small_feed() -> str:
    """Return the path to the smallest sample feed."""
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_feed() -> str:
    """Return the path to a sample feed with a few hundred races."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_feed(sample_feed: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the sample feed with nulls, extreme values and edge-case rows."""
    folder = tmp_path_factory.mktemp("odd_feed")
    write_edge_case_feed(sample_feed, folder)
    return str(folder)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
