"""Stream a table's files and commit each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from time import sleep

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from isohyet import settings
from isohyet.functions.clock import from_wall_seconds, wall_seconds
from isohyet.operators.filters import filter_usable
from isohyet.operators.grouping import STATION_DAY
from isohyet.operators.joins import semi_join
from isohyet.schema import TABLE_SCHEMAS
from isohyet.sources.batch_store import BatchStore, Table
from isohyet.sources.folders import exists
from isohyet.sources.landing import has_responses, read_responses
from isohyet.sources.tables import is_folder, table_path
from isohyet.workspace import cut_lineage

Changes = Mapping[Table, DataFrame]

_POLL_INTERVAL_SECONDS = 1


def stream_table(
    spark: SparkSession, source: str, table: str, landing_path: str | None = None
) -> DataFrame:
    """Stream a table's Parquet files, or the responses under ``landing_path`` in either layout.

    If a trigger interval is configured, block until the first response lands so the layout can be detected.
    """
    if landing_path:
        while settings.STREAM_INTERVAL.of(spark) and not has_responses(
            spark, landing_path, table
        ):
            sleep(_POLL_INTERVAL_SECONDS)
        return read_responses(spark, _create_stream_reader(spark), landing_path, table)
    if not is_folder(source):
        raise ValueError("only a folder of Parquet tables can be read as a stream")
    # File streams require a directory or a glob. Using a glob also supports single-file tables.
    return (
        _create_stream_reader(spark)
        .schema(TABLE_SCHEMAS[table])
        .parquet(table_path(source, f"{{{table}}}"))
    )


def stream_observations(
    spark: SparkSession, source: str, *reading_columns: str
) -> DataFrame:
    """Stream usable measurements, selecting the ID, key, QC status and ``reading_columns``."""
    observations = filter_usable(stream_table(spark, source, "measurements"))
    return observations.select(
        "id", "station_id", "obs_time_local", "qc_status", *reading_columns
    )


def run(
    stream: DataFrame,
    store: BatchStore,
    compute_changes: Callable[[DataFrame, BatchStore], Changes],
) -> None:
    """Commit each micro-batch's changes to ``store``, resuming from the checkpoint if there is one.

    Commits are idempotent: Spark replays an unfinished batch with the same ID, and the store applies each ID once.
    """
    checkpoint_path = f"{store.path}/_progress"
    if not store.is_empty() and not exists(store.spark, checkpoint_path):
        raise ValueError(
            f"{store.path} holds batches, but no record of which files they came from"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.has_applied(batch_id):
            store.commit(compute_changes(batch_df, store), batch_id)

    interval = settings.STREAM_INTERVAL.of(stream.sparkSession)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(commit_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_path)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def time_range(
    df: DataFrame, time_column: str = "obs_time_local", margin: int = 0
) -> list[Column]:
    """Return the min and max of ``time_column``, padded by ``margin`` seconds.

    The bounds are literals, so filters on them can be pushed down to Parquet to skip historical data.
    """
    bound_exprs = [F.min(time_column), F.max(time_column)]
    if margin:
        min_seconds, max_seconds = map(wall_seconds, bound_exprs)
        bound_exprs = [
            from_wall_seconds(min_seconds - margin),
            from_wall_seconds(max_seconds + margin),
        ]
    bounds_row = df.agg(*(bound.cast("string") for bound in bound_exprs)).first()
    return [F.lit(bound).cast(df.schema[time_column].dataType) for bound in bounds_row]


def in_time_range(
    df: DataFrame, time_column: str = "obs_time_local", margin: int = 0
) -> Column:
    """Return a predicate that checks whether ``time_column`` is within the :func:`time_range` of ``df``."""
    return F.col(time_column).between(*time_range(df, time_column, margin))


def get_distinct_dates(df: DataFrame, time_column: str) -> list[str]:
    """Collect the distinct dates of a timestamp or date column as strings."""
    return [
        date
        for (date,) in df.select(F.to_date(time_column).cast("string"))
        .dropna()
        .distinct()
        .collect()
    ]


def read_station_days(
    store: BatchStore, table: Table, station_days: DataFrame
) -> DataFrame:
    """Read only the given station-days from a date-partitioned table, pruning all other partitions."""
    distinct_days = cut_lineage(station_days.distinct())
    stored_df = store.read(table, dates=get_distinct_dates(distinct_days, "obs_date"))
    with_date_df = stored_df.withColumn("obs_date", F.to_date(table.dated_by))
    return semi_join(with_date_df, distinct_days, STATION_DAY).select(
        *stored_df.columns
    )


def read_nearby_station_days(
    store: BatchStore, table: Table, df: DataFrame, margin: int = 0
) -> DataFrame:
    """Call :func:`read_station_days` for the station-days within ``margin`` seconds of any row in ``df``."""
    start_date, end_date = (
        F.to_date(from_wall_seconds(wall_seconds() + offset))
        for offset in (-margin, margin)
    )
    dates = F.explode(F.sequence(start_date, end_date)).alias("obs_date")
    return read_station_days(store, table, df.select("station_id", dates))


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    max_files = settings.STREAM_FILES_PER_BATCH.of(spark)
    return spark.readStream.options(
        maxFilesPerTrigger=max_files, maxFileAge=settings.STREAM_FILE_AGE.of(spark)
    )
