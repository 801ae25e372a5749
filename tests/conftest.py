from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from isohyet.session import build_session
from isohyet.settings import MIN_SLICE_ROWS
from tests import awkward
from tests.building import add_file, make_arrow_table, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # DST skips the first hour of 2023-09-03 here, exposing any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    return build_session("isohyet tests", settings)


@pytest.fixture(scope="session")
def slicing_spark(spark) -> SparkSession:
    """Return a session that forces the large-table code paths even for small inputs."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS.key, 1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def sample_source() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory) -> str:
    """Write each edge-case table across three files so that partial results must be merged."""
    folder = tmp_path_factory.mktemp("awkward")
    for table_name, rows in awkward.tables().items():
        rows_with_ids = make_arrow_table(table_name, rows).to_pylist()
        for file_index in range(3):
            add_file(folder, table_name, rows_with_ids[file_index::3])
    return str(folder)


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def _started() -> Iterator[tuple[ThreadPoolExecutor, dict]]:
    pool = ThreadPoolExecutor(5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def overlapped(request, _started) -> Callable:
    """Run a function concurrently for all of a test's parametrized cases and return this case's result.

    Small Spark jobs spend most of their time waiting, so this makes the suite several times faster.
    """
    pool, futures = _started

    def get_result(func: Callable):
        for item in request.session.items:
            if (
                getattr(item, "function", None) is request.function
                and item.nodeid not in futures
            ):
                futures[item.nodeid] = pool.submit(func, **item.callspec.params)
        return futures[request.node.nodeid].result()

    return get_result
