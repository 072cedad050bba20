"""Fixtures for the Spark session and for data folders with query results cached across tests."""

import os
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from shelfgap.catalog import QUERIES
from shelfgap.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import collect_rows, run_sql, write_data_dir


class DataFolder:
    """A data folder that caches query results, so each query runs at most once.

    Planning dominates run time on small tables, so queries submitted together run in threads.
    """

    def __init__(self, spark: SparkSession, pool: ThreadPoolExecutor, path: str):
        self.path = path
        self._spark, self._pool = spark, pool
        self._results: dict[str, Future] = {}

    def start(self, query_names: Iterable[str]) -> "DataFolder":
        """Submit queries to run in the background."""
        for name in query_names:
            if name not in self._results:
                self._results[name] = self._pool.submit(self._run, name)
        return self

    def result(self, name: str) -> pa.Table:
        """Wait for a query and return its result as an Arrow table."""
        return self.start([name])._results[name].result()

    def rows(self, name: str) -> list[dict]:
        """Return a query's result as a list of dicts."""
        return collect_rows(self.result(name))

    def sql(self, statement: str) -> list[dict]:
        """Run a DuckDB statement and return its result as a list of dicts."""
        return collect_rows(run_sql(self.path, statement))

    def _run(self, name: str) -> pa.Table:
        return QUERIES[name](self._spark.newSession(), self.path).toArrow()


def pytest_collection_modifyitems(items):
    """Run tests that use cached query results last, so other tests overlap with the queries."""
    items.sort(key=lambda item: hasattr(item.module, "QUERIES_USED"))


@pytest.fixture(scope="session", autouse=True)
def head_start(request):
    """Prefetch the query results that the selected tests need."""
    for item in request.session.items:
        if "data" in item.fixturenames:
            request.getfixturevalue(item.callspec.params["data"]).start(
                item.module.QUERIES_USED
            )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Thousands of short jobs finish faster without the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("shelfgap-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def open_folder(spark):
    pool = ThreadPoolExecutor(max_workers=5)
    yield lambda path: DataFolder(spark, pool, str(path))
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample(open_folder):
    """Realistic tables, large enough to evaluate the models."""
    return open_folder(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(open_folder, tmp_path_factory):
    """Small edge-case tables with nulls, duplicates, inconsistent formats and extreme values."""
    return open_folder(
        write_data_dir(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        )
    )


@pytest.fixture(scope="session")
def empty(open_folder, tmp_path_factory):
    """Empty input tables."""
    return open_folder(write_data_dir(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="module", params=["awkward", "sample", "empty"])
def data(request):
    """Parametrize over the three folders. Test modules list their queries in ``QUERIES_USED``."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def pairs(spark):
    """Return a factory for small key-value DataFrames."""
    return lambda *rows: spark.createDataFrame(rows, "key string, value int")
