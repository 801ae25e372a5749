"""Parquet tables written incrementally in numbered batches, for restartable jobs.

Each batch is a ``batch=<number>`` directory with one subdirectory of new or changed rows per table.
A single rename commits it atomically across all tables, and the batch ID tracks the job's progress.
Write cost is proportional to the size of the change, and existing files are immutable.
A store supports only one writer at a time.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet import settings
from isohyet.operators.joins import anti_join
from isohyet.operators.versions import max_row_per_group
from isohyet.sources.folders import list_directory, glob_paths, publishing
from isohyet.workspace import run_concurrently

_DATE_PARTITION_COLUMN = "stored_date"


@dataclass(frozen=True)
class Table:
    """Definition of a store table. Rows are upserted by ``key``, or appended if there is no key.

    ``dated_by`` names a date or timestamp column to partition by date. On a keyed table it must be in the key.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None

    def replacing(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the rows of ``new_df`` as upserts, plus tombstones for keys found only in ``old_df``."""
        deleted_keys = anti_join(old_df.select(*self.key), new_df, self.key)
        return new_df.unionByName(
            deleted_keys.withColumn("_withdrawn", F.lit(True)), allowMissingColumns=True
        )


class BatchStore:
    """A set of ``tables`` stored under ``path``. Writers must list every table; readers may omit them."""

    def __init__(self, spark: SparkSession, path: str, *tables: Table):
        self.spark = spark
        self.path = path.rstrip("/")
        self.tables = tables

    def last_batch(self) -> int | None:
        return max(self._numbers("batch") + self._numbers("snapshot"), default=None)

    def is_empty(self) -> bool:
        return self.last_batch() is None

    def has_applied(self, batch: int) -> bool:
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch <= last_batch_id

    def commit(
        self, changes: Mapping[Table, DataFrame], batch: int | None = None
    ) -> None:
        """Atomically commit changes to all tables, using the next batch ID by default.

        Committing an already applied batch ID is a no-op.
        """
        last_batch_id = self.last_batch()
        if batch is None:
            batch = 0 if last_batch_id is None else last_batch_id + 1
        if last_batch_id is not None and batch <= last_batch_id:
            return
        self._publish("batch", batch, changes)
        if len(self._recent_batches()) > settings.MAX_STORE_BATCHES.of(self.spark):
            self.compact()

    def read(
        self,
        table: Table,
        where: Column | None = None,
        *,
        dates: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table as of the latest batch, optionally filtered by ``where``.

        The predicate is pushed down to every batch, so on a keyed table it may only reference key columns.
        For a date-partitioned table, ``dates`` limits which partitions are scanned.
        """
        return _drop_tombstones(self._newest_rows(table, where, dates))

    def compact(self) -> None:
        """Compact the batches since the last snapshot into a new snapshot that supersedes them on read.

        Data from earlier snapshots is rewritten only for keyed tables. If such a table is partitioned
        by date, only the changed partitions are rewritten.
        """
        batch_ids = self._recent_batches()
        if not batch_ids:
            return
        stored_tables = list_directory(self.spark, f"{self.path}/batch={batch_ids[-1]}")
        if undeclared_tables := set(stored_tables) - {
            table.name for table in self.tables
        }:
            raise ValueError(
                f"a snapshot would leave out the tables {sorted(undeclared_tables)}"
            )

        def compact_table(table: Table) -> DataFrame:
            batch_paths = self._folders(table, "batch", batch_ids)
            if not table.key:
                return self._scan(table, batch_paths)
            if not table.dated_by:
                return self.read(table)
            # Keep tombstones so that a fully deleted partition still supersedes its older version.
            return self._newest_rows(
                table, None, {_partition_date(path) for path in batch_paths}
            )

        self._publish(
            "snapshot",
            batch_ids[-1],
            {table: compact_table(table) for table in self.tables},
        )

    def _newest_rows(
        self, table: Table, where: Column | None, dates: Collection[str] | None
    ) -> DataFrame:
        def scan(paths: list[str]) -> DataFrame:
            df = self._scan(table, paths)
            return df if where is None else df.where(where)

        snapshot_ids = self._numbers("snapshot")
        batch_ids = self._recent_batches()
        if snapshot_ids:
            base_paths = self._folders(table, "snapshot", snapshot_ids, dates)
        else:
            base_paths, batch_ids = (
                self._folders(table, "batch", batch_ids[:1], dates),
                batch_ids[1:],
            )
        change_paths = self._folders(table, "batch", batch_ids, dates)
        if table.key:
            base_paths = list(
                {
                    table.dated_by and _partition_date(path): path
                    for path in base_paths
                }.values()
            )
        if not table.key or not change_paths:
            return scan(base_paths + change_paths)
        # Keys are already unique in the base data, so it only needs an anti join, not deduplication.
        changes = scan(change_paths)
        latest_changes = (
            max_row_per_group(changes, table.key, "_batch")
            if len(batch_ids) > 1
            else changes
        )
        return anti_join(scan(base_paths), changes, table.key).unionByName(
            latest_changes
        )

    def _publish(
        self, kind: str, batch_id: int, changes: Mapping[Table, DataFrame]
    ) -> None:
        with publishing(self.spark, f"{self.path}/{kind}={batch_id}") as staging_path:

            def write(table: Table) -> None:
                df = changes[table] if table in changes else self._scan(table, [])
                df = df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
                if table.dated_by:
                    df = df.withColumn(
                        _DATE_PARTITION_COLUMN, F.to_date(table.dated_by)
                    ).hint("rebalance", _DATE_PARTITION_COLUMN)
                df.write.parquet(
                    f"{staging_path}/{table.name}",
                    partitionBy=table.dated_by and _DATE_PARTITION_COLUMN,
                )

            run_concurrently(
                self.spark, *(partial(write, table) for table in self.tables)
            )

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{table.schema}, _batch bigint, _withdrawn boolean"
        )
        return (
            reader.parquet(*paths, recursiveFileLookup=True)
            if paths
            else reader.parquet().limit(0)
        )

    def _folders(
        self,
        table: Table,
        kind: str,
        batch_ids: list[int],
        dates: Collection[str] | None = None,
    ) -> list[str]:
        """Return a table's data paths in the given batches or snapshots, oldest first."""
        paths = [
            f"{self.path}/{kind}={batch_id}/{table.name}" for batch_id in batch_ids
        ]
        if not table.dated_by:
            return paths
        date_glob = "*" if dates is None else "{" + ",".join(dates) + "}"
        return [
            partition
            for path in paths
            for partition in glob_paths(
                self.spark, f"{path}/{_DATE_PARTITION_COLUMN}={date_glob}"
            )
        ]

    def _numbers(self, kind: str) -> list[int]:
        parts = (name.partition("=") for name in list_directory(self.spark, self.path))
        return sorted(int(batch_id) for prefix, _, batch_id in parts if prefix == kind)

    def _recent_batches(self) -> list[int]:
        """Return the IDs of batches not yet compacted into a snapshot."""
        last_snapshot_id = max(self._numbers("snapshot"), default=-math.inf)
        return [
            batch_id
            for batch_id in self._numbers("batch")
            if batch_id > last_snapshot_id
        ]


def _partition_date(path: str) -> str:
    return path.rpartition("=")[2]


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where("_withdrawn IS NULL").drop("_batch", "_withdrawn")
