"""Helpers for any Hadoop-compatible file system. None of them delete or overwrite data."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the directory doesn't exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move_path(spark: SparkSession, path: str, target: str) -> None:
    file_system, destination = _get_filesystem_and_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(target)
    file_system.mkdirs(file_system.makeQualified(destination).getParent())
    if not file_system.rename(_get_filesystem_and_path(spark, path)[1], destination):
        raise OSError(f"could not move {path} to {target}")


def make_staging_path(path: str) -> str:
    """Return a unique sibling of ``path``, prefixed with an underscore so Spark readers ignore it."""
    return posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_draft-{uuid.uuid4().hex}"
    )


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, then rename it to ``path`` if the block succeeds.

    An interrupted run never leaves partial output at ``path``.
    """
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already; choose a new output folder")
    staging_path = make_staging_path(path)
    yield staging_path
    move_path(spark, staging_path, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small UTF-8 file, such as a run's parameters."""
    with publishing(spark, path) as staging_path:
        file_system, hadoop_path = _get_filesystem_and_path(spark, staging_path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
