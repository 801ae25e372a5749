"""Top-N rows per group and observation deduplication.

Large groups are reduced on the map side before the shuffle, so groups of any size are supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.columns import ColumnOrName, alias_columns
from isohyet.operators.joins import semi_join, anti_join, bloom_semi_join
from isohyet.workspace import cut_lineage

OBSERVATION_KEY = ("station_id", "obs_time_local")

# An observation key is skewed if it occurs at least this many times in a sample of this fraction of the rows.
_SAMPLED_COPIES, _SAMPLED_SHARE = 10, 0.01
_PARTITIONS_PER_SPLIT = 8


def top_rows(
    df: DataFrame, keys: Sequence[str], count: int, *order_by: ColumnOrName
) -> DataFrame:
    """Return each group's first ``count`` rows sorted by ``order_by``, with a 1-based row number in ``place``.

    Spark plans this as a ``WindowGroupLimit``, which also limits each group on the map side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {count:d}")


def max_row_per_group(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the full row that sorts highest by the ``order_by`` columns in each group."""
    return top_rows(df, keys, 1, *map(F.desc, order_by)).drop("place")


def aggregate_latest(
    observations: DataFrame, *columns: str, **extra_aggs: str
) -> DataFrame:
    """Return the highest id, that row's ``columns`` and any ``extra_aggs`` per station and time.

    For a few numeric columns this hash aggregation is faster than :func:`max_row_per_group`.
    """
    latest_values = {name: f"max_by({name}, id)" for name in columns}
    return observations.groupBy(*OBSERVATION_KEY).agg(
        *alias_columns(id="max(id)", **extra_aggs, **latest_values)
    )


def latest_readings(
    observations: DataFrame, *readings: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`aggregate_latest` to rows where all ``readings`` are non-null, retaining the ``keep`` columns.

    A station-day then has at most one row per second, which makes it a safe window partition
    regardless of how often the station reports.
    """
    complete_rows = observations.where(
        " AND ".join(f"{name} IS NOT NULL" for name in readings)
    )
    return aggregate_latest(complete_rows, *readings, *keep)


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Deduplicate by station and time, keeping the full row with the highest id."""
    return _aggregate_by_observation_key(
        observations, lambda df: max_row_per_group(df, OBSERVATION_KEY, "id")
    )


def count_duplicates(observations: DataFrame, *columns: str) -> DataFrame:
    """Apply :func:`aggregate_latest`, adding each key's total (``copies``) and distinct (``versions``) row counts."""
    latest = _aggregate_by_observation_key(
        observations, lambda df: aggregate_latest(df, *columns, copies="count(*)")
    )
    latest = cut_lineage(latest)
    unique = latest.where("copies = 1").withColumn("count", F.lit(1))
    duplicated = latest.where("copies > 1")
    # Compare full rows only for keys that have duplicates.
    duplicate_rows = bloom_semi_join(
        observations, duplicated.select(*OBSERVATION_KEY), OBSERVATION_KEY
    )
    version_counts = (
        duplicate_rows.drop("id").distinct().groupBy(*OBSERVATION_KEY).count()
    )
    with_counts = duplicated.join(
        version_counts, list(OBSERVATION_KEY), "left"
    ).unionByName(unique)
    return with_counts.selectExpr(
        *OBSERVATION_KEY, "id", "copies", "coalesce(count, 1) AS versions", *columns
    )


def _aggregate_by_observation_key(
    observations: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_fn``, which groups by station and time, without holding an input split in memory.

    Most keys are unique, so their rows are shuffled into small partitions first. Only skewed keys are
    reduced before their shuffle. The sample used to detect them doesn't affect the result.
    """
    sampled = (
        observations.select(*OBSERVATION_KEY)
        .sample(_SAMPLED_SHARE, seed=0)
        .groupBy(*OBSERVATION_KEY)
        .count()
    )
    skewed_keys = cut_lineage(
        sampled.where(F.col("count") >= _SAMPLED_COPIES).select(*OBSERVATION_KEY)
    )
    num_partitions = _PARTITIONS_PER_SPLIT * max(observations.rdd.getNumPartitions(), 1)
    if skewed_keys.isEmpty():
        return agg_fn(observations.repartition(num_partitions, *OBSERVATION_KEY))
    non_skewed = anti_join(observations, skewed_keys, OBSERVATION_KEY).repartition(
        num_partitions, *OBSERVATION_KEY
    )
    return agg_fn(non_skewed).union(
        agg_fn(semi_join(observations, skewed_keys, OBSERVATION_KEY))
    )
