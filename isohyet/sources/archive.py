"""Parquet archive of the measurements, partitioned by local date."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.functions.clock import local_date
from isohyet.schema import TABLE_SCHEMAS
from isohyet.sources.folders import list_directory, make_staging_path, exists, move_path

# Spark's partition directory name for rows with a null date.
_NULL_DATE_PARTITION = "obs_date=__HIVE_DEFAULT_PARTITION__"


class ArchiveMismatch(RuntimeError):
    """Raised when per-date row counts differ between the archive and its source."""


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{TABLE_SCHEMAS['measurements']}, obs_date date").parquet(
        path
    )


def write_archive(
    measurements: DataFrame, path: str, dates: tuple[date, date] | None = None
) -> None:
    """Overwrite the archive partitions in an inclusive date range, or all partitions by default.

    Staged row counts are reconciled with the source before any partition is published. Replaced
    partitions are backed up under ``_replaced``. Partitions outside the range are unchanged.
    """
    spark = measurements.sparkSession
    source_df = measurements.withColumn("obs_date", local_date())
    if dates:
        source_df = source_df.where(F.col("obs_date").between(*dates))

    staging_path = make_staging_path(path)
    # Rebalance so small partitions produce one file and large ones are split across tasks.
    source_df.hint("rebalance", "obs_date").write.parquet(
        staging_path, partitionBy="obs_date"
    )
    reconcile(source_df, read_archive(spark, staging_path))

    if not exists(spark, path):
        move_path(spark, staging_path, path)
        return
    new_partitions = set(list_directory(spark, staging_path))
    old_partitions = {
        name for name in list_directory(spark, path) if _partition_in_range(name, dates)
    }
    backup_path = f"{path}/_replaced/{uuid.uuid4().hex}"
    for name in sorted(new_partitions | old_partitions):
        if name in old_partitions:
            move_path(spark, f"{path}/{name}", f"{backup_path}/{name}")
        if name in new_partitions:
            move_path(spark, f"{staging_path}/{name}", f"{path}/{name}")


def reconcile(source: DataFrame, copy: DataFrame) -> None:
    """Raise ArchiveMismatch if the row counts differ for any ``obs_date``."""
    signed_counts = copy.selectExpr("obs_date", "1 AS rows").union(
        source.selectExpr("obs_date", "-1")
    )
    count_diffs = signed_counts.groupBy("obs_date").agg(F.sum("rows").alias("surplus"))
    mismatch = count_diffs.where("surplus != 0").orderBy("obs_date").first()
    if mismatch:
        raise ArchiveMismatch(
            f"the copy of {mismatch.obs_date} is off by {mismatch.surplus:+d} rows"
        )


def _partition_in_range(dir_name: str, dates: tuple[date, date] | None) -> bool:
    if not dir_name.startswith("obs_date="):
        return False
    if dates is None or dir_name == _NULL_DATE_PARTITION:
        return dates is None
    return (
        dates[0] <= date.fromisoformat(dir_name.removeprefix("obs_date=")) <= dates[1]
    )
