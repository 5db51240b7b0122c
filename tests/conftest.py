"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pytest
from pyspark.sql import DataFrame, SparkSession

from stepledger.queries.index import Query
from tests.support.awkward import write_edge_case_dataset
from tests.support.builders import write_dataset

# Tests run many tiny jobs, so planning and compilation dominate the runtime.
_FAST_STARTUP_CONFIG = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=_FAST_STARTUP_CONFIG)
        .config("spark.sql.warehouse.dir", str(tmp_dir / "catalog"))
        # Use a zone with daylight saving time to expose results that depend on the session zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_dir / "scratch"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset of a few hundred people."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def all_results(
    spark: SparkSession, sample_dir: str, awkward_dir: str, empty_dir: str
) -> Callable[[Query], dict[str, Future[DataFrame]]]:
    """Return a cached function that runs a query on all three datasets.

    The runs are concurrent because small jobs leave cores idle.
    """

    def materialize_result(query: Query, dataset_dir: str) -> DataFrame:
        result_df = query(spark, dataset_dir)
        return spark.createDataFrame(result_df.toArrow(), result_df.schema)

    @cache
    def run_on_all_datasets(query: Query) -> dict[str, Future[DataFrame]]:
        with ThreadPoolExecutor() as pool:
            dataset_dirs = (sample_dir, awkward_dir, empty_dir)
            return {
                path: pool.submit(materialize_result, query, path)
                for path in dataset_dirs
            }

    return run_on_all_datasets


@pytest.fixture
def result_of(all_results: Callable, data_dir: str) -> Callable[[Query], DataFrame]:
    """Return a function that gets a query's result for the current dataset."""
    return lambda query: all_results(query)[data_dir].result()
