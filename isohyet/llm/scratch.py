"""Intermediate tables on shared storage, which truncate lineage and survive executor loss."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from isohyet.workspace import (
    resolve_output_folder,
    session_setting,
    get_shuffle_partitions,
)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_INPUT_BYTES_PER_FILE = 16 << 20
_EXCESS_FILE_TOLERANCE = 16

# A single value may be several megabytes, so keep row groups small and check their size at every row.
LARGE_CELL_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


class ScratchDir:
    """A new directory for the intermediate tables of a single operator run.

    Parquet is several times smaller than a checkpoint, and lets later steps benefit from column pruning.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = resolve_output_folder(spark, None, name)
        self._numbers = count()
        self._tables: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``df`` as Parquet, clean up its shuffle files, and return the stored table."""
        path = f"{self._folder}/{next(self._numbers)}"
        with session_setting(self._spark, _SHUFFLE_CLEANUP, "true"):
            writer = self._in_few_files(df).write.options(**LARGE_CELL_WRITE_OPTIONS)
            writer.parquet(path, partitionBy=list(partition_by))
        stored = self._spark.read.schema(df.schema).parquet(path)
        self._tables.append((stored, path))
        return stored

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They must not be read afterwards."""
        for stored, path in self._tables:
            if any(stored is table for table in tables):
                hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
                hadoop_path.getFileSystem(
                    self._spark._jsc.hadoopConfiguration()
                ).delete(hadoop_path, True)

    def _in_few_files(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` if its inputs are small, to avoid writing a tiny file per shuffle partition."""
        plan = df._jdf.queryExecution().analyzed()
        inputs = plan.collectLeaves()
        input_bytes = sum(
            int(inputs.apply(i).computeStats().sizeInBytes())
            for i in range(inputs.size())
        )
        num_files = max(
            self._spark.sparkContext.defaultParallelism,
            input_bytes // _INPUT_BYTES_PER_FILE,
        )
        is_overpartitioned = (
            get_shuffle_partitions(self._spark) > _EXCESS_FILE_TOLERANCE * num_files
        )
        # Don't add a shuffle to a nondeterministic plan: a retried task could number its rows differently.
        return (
            df.repartition(num_files)
            if is_overpartitioned and plan.deterministic()
            else df
        )
