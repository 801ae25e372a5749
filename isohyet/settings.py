"""The library's session settings. Unless noted otherwise, they affect execution but not results."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T", bool, int, str)


@dataclass(frozen=True)
class Setting(Generic[T]):
    key: str
    default: T

    def of(self, spark: SparkSession) -> T:
        raw_value = spark.conf.get(self.key, None)
        if raw_value is None:
            return self.default
        return (
            raw_value.lower() == "true"
            if isinstance(self.default, bool)
            else type(self.default)(raw_value)
        )


# A station, or one of its time slices, is only split if it has more rows than this.
MIN_SLICE_ROWS = Setting("spark.isohyet.minSliceRows", 65_536)

# A store is compacted once a read would have to merge more batches than this.
MAX_STORE_BATCHES = Setting("spark.isohyet.store.maxBatches", 500)

# Maximum number of files per micro-batch.
STREAM_FILES_PER_BATCH = Setting("spark.isohyet.stream.filesPerBatch", 10_000)

# Maximum file age relative to the newest file. Streams stop tracking older files and skip them. A moved
# file keeps its original modification time, so this must stay long enough to cover late-arriving files.
STREAM_FILE_AGE = Setting("spark.isohyet.stream.maxFileAge", "36500d")

# Trigger interval, such as "1 minute". If unset, the stream processes the available files and stops.
STREAM_INTERVAL = Setting("spark.isohyet.stream.interval", "")

# Whether results use the built-in Metro Manila neighborhoods and normals instead of the source tables.
MANILA_LOOKUPS = Setting("spark.isohyet.manilaLookups", False)

# Settings under this prefix become JDBC options: user, password, numPartitions and so on.
JDBC_PREFIX = "spark.isohyet.jdbc."
