"""Session helpers and shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; that one gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="isohyet-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, job_name: str
) -> str:
    """Return ``output_folder`` if given, otherwise a unique path for this run in the shared folder."""
    if output_folder:
        return output_folder.rstrip("/")
    folder = f"{get_shared_folder(spark)}/isohyet/{job_name}-{uuid.uuid4().hex}"
    _log.info("writing to %s", folder)
    return folder


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder to avoid recomputing results that are reused."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value for the actions that run within the block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(key, previous_value)


@contextmanager
def with_own_setting(rows: DataFrame, key: str, value: str) -> Iterator[DataFrame]:
    """Yield ``rows`` in a cloned session with one config override, isolated from other threads' jobs."""
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for conf_key, conf_value in {
        **spark.conf.getAll,
        key: value,
    }.items() - isolated_session.conf.getAll.items():
        # Static configs can't be modified at runtime, and both sessions already share them.
        with suppress(AnalysisException):
            isolated_session.conf.set(conf_key, conf_value)
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parsing(rows: DataFrame) -> DataFrame:
    """Repartition input with few file splits so that expensive parsing uses every core."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if 2 * rows.rdd.getNumPartitions() > parallelism:
        return rows
    return rows.repartition(parallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, wait for all, and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
