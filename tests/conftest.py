"""Shared fixtures: the Spark session, data directories and low limits that force large-scale plans on small data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tacitrec.core.session import build_session

pytest.register_assert_rewrite("tests.comparison")

LOW_LIMITS_CONF = {
    "spark.tacitrec.broadcast_values": "0",
    "spark.tacitrec.group_rows": "8",
    "spark.tacitrec.block_rows": "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a shared local Spark session that retries each failed task once."""
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.log.level": "OFF",
    }
    session = build_session("tests", "local[*,2]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to a retail dataset large enough for meaningful statistical checks."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    """Return the path to a retail dataset large enough for a model to learn more than item popularity."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    """Return the path to the smallest retail dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def started_queries(request, spark, data_dir) -> Iterator[dict[Callable, Future]]:
    """Run the queries of a module's selected tests concurrently, since a single query leaves most cores idle."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    run_query = inheritable_thread_target(spark)(
        lambda query: query(spark, data_dir).toArrow()
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        query: pool.submit(run_query, query)
        for query in (test.callspec.params["query"] for test in tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(query, started_queries) -> pa.Table:
    """Return the result of running the test's ``query`` against ``data_dir``."""
    return started_queries[query].result()


@pytest.fixture
def folder(tmp_path) -> str:
    """Return a temporary output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def tight_limits(spark) -> Iterator[None]:
    """Disable broadcasts and lower the skew thresholds so that a few rows count as a hot key."""
    for name, value in LOW_LIMITS_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in LOW_LIMITS_CONF:
        spark.conf.unset(name)


@pytest.fixture(params=["default_limits", "tight_limits"])
def any_limits(request) -> None:
    """Run a test once with the default limits and once with ``tight_limits``."""
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")
