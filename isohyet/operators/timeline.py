"""Skew-resistant window operations over each station's time series.

A window partitioned by station would sort a skewed station's whole history in one task, so rows are
counted first. A skewed station is split into one-day *slices*; a slice that is still too large is
split by hour, minute, second and finally id quantile. Windows run per slice, and the few boundary
rows that a slice needs from its neighbors are replicated into it, flagged as ``_borrowed``. Results
match those of the unsplit window, and the only overhead for other stations is the count.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from isohyet import settings
from isohyet.functions.clock import DAY, HOUR, MINUTE, wall_seconds
from isohyet.functions.columns import alias_columns
from isohyet.operators.versions import top_rows
from isohyet.workspace import get_shuffle_partitions

# A group is oversized if it exceeds the average shuffle partition size divided by this factor.
_SLICES_PER_PARTITION = 4

_SLICE_KEY = ("station_id", "_slice_start", "_slice_part")
_WORKING_COLUMNS = ("_second", "_slice_start", "_slice_part", "_borrowed")


@dataclass(frozen=True)
class Slices:
    """All rows with their slice key, and the subset from stations that were split (None if none were)."""

    rows: DataFrame
    cut_rows: DataFrame | None


def split_into_slices(df: DataFrame) -> Slices:
    """Assign each row to a slice. Requires ``station_id``, ``_second`` and ``id`` columns.

    Within a station, ordering by ``_slice_start`` and ``_slice_part`` is consistent with ordering by second
    and id. An oversized group holds more than 1/n of all rows, so fewer than n keys are ever collected.
    """
    spark = df.sparkSession
    target_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    row_limit = settings.MIN_SLICE_ROWS.of(spark)
    df = df.selectExpr("*", "0L AS _slice_start", "0L AS _slice_part")

    def collect_oversized(counts: DataFrame) -> list[Row]:
        return (
            counts.where(F.col("count") > row_limit)
            .orderBy(F.desc("count"))
            .take(target_slices + 1)
        )

    # The rollup row with a null station_id is the grand total.
    daily = df.groupBy("station_id", F.floor(F.col("_second") / DAY)).count()
    stations = collect_oversized(
        daily.rollup("station_id").agg(
            *alias_columns(count="sum(count)", peak="max(count)")
        )
    )
    row_limit = max(
        [row_limit, *(station["count"] // target_slices for station in stations)]
    )
    skewed_stations = [
        s for s in stations if s.station_id is not None and s["count"] > row_limit
    ]
    if not skewed_stations:
        return Slices(df, None)

    is_skewed = F.col("station_id").isin(
        [station.station_id for station in skewed_stations]
    )
    slice_key = F.xxhash64("station_id", "_slice_start")
    days_within_limit = all(station.peak <= row_limit for station in skewed_stations)
    is_oversized = is_skewed
    for width in (DAY, HOUR, MINUTE, 1):
        start = F.when(is_oversized, F.expr(f"_second - pmod(_second, {width})"))
        df = df.withColumn("_slice_start", start.otherwise(F.col("_slice_start")))
        oversized = (
            []
            if days_within_limit
            else collect_oversized(df.where(is_skewed).groupBy(slice_key).count())
        )
        if not oversized:
            break
        is_oversized = is_skewed & slice_key.isin([key for key, _ in oversized])
    else:
        bucket = _id_quantile(df.where(is_oversized), 2 * target_slices)
        df = df.withColumn("_slice_part", F.when(is_oversized, bucket).otherwise(0))
    return Slices(df, df.where(is_skewed))


def _id_quantile(df: DataFrame, num_buckets: int) -> Column:
    """Return each id's quantile bucket, giving roughly equal row counts for any id distribution."""
    quantiles = F.from_json(
        F.lit(json.dumps([n / num_buckets for n in range(1, num_buckets)])),
        "array<double>",
    )
    (boundaries,) = df.agg(
        F.percentile_approx("id", quantiles, 20 * num_buckets)
    ).first()
    boundaries = F.from_json(F.lit(json.dumps(boundaries or [])), "array<bigint>")

    def bisect(bucket: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, bucket + step - 1) < F.col("id"), bucket + step
        ).otherwise(bucket)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(num_buckets.bit_length()))]),
        F.lit(0),
        bisect,
    )


def with_neighbors(observations: DataFrame, **neighbors: tuple[str, int]) -> DataFrame:
    """Add lead and lag columns per station, ordered by time and then id.

    Each keyword maps a new column name to its source column and row offset: positive for a lead,
    negative for a lag. The value is null if the station has no row at that offset.
    """
    slices = split_into_slices(observations.withColumn("_second", wall_seconds()))
    df = slices.rows.withColumn("_borrowed", F.lit(False))
    if slices.cut_rows is not None:
        required_columns = sorted(
            {"obs_time_local", "id", *(column for column, _ in neighbors.values())}
        )
        skewed_rows = slices.cut_rows.select(*_SLICE_KEY, *required_columns)
        offsets = [offset for _, offset in neighbors.values()]
        for count, direction in ((max(offsets), F.asc), (-min(offsets), F.desc)):
            if count > 0:
                order_by = [direction("obs_time_local"), direction("id")]
                df = df.unionByName(
                    _replicate_boundary_rows(skewed_rows, count, order_by),
                    allowMissingColumns=True,
                )

    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy("obs_time_local", "id")
    shifted = {
        name: F.lead(*lead_args).over(slice_window)
        for name, lead_args in neighbors.items()
    }
    return df.withColumns(shifted).where("NOT _borrowed").drop(*_WORKING_COLUMNS)


def _replicate_boundary_rows(
    df: DataFrame, count: int, order_by: list[Column]
) -> DataFrame:
    """Return, for each slice, copies of the ``count`` rows that follow it when sorted by ``order_by``."""
    boundary_rows = top_rows(df, _SLICE_KEY, count, *order_by)

    # A slice with fewer than ``count`` rows has only boundary rows, so a row may be copied to several preceding slices.
    own_slice = F.struct("_slice_start", "_slice_part")
    window = Window.partitionBy("station_id").orderBy(*order_by).rowsBetween(-count, -1)
    boundary_rows = boundary_rows.withColumn(
        "_borrowers", F.array_remove(F.collect_set(own_slice).over(window), own_slice)
    )
    value_columns = [name for name in df.columns if name not in _SLICE_KEY]
    return boundary_rows.selectExpr(
        "station_id", *value_columns, "inline(_borrowers)", "true AS _borrowed"
    )


def with_earlier_max(df: DataFrame, second: Column, **values: Column) -> DataFrame:
    """Add the running maximum of each value over the station's rows with a strictly smaller ``second``."""
    slices = split_into_slices(df.withColumns({"_second": second, **values}))
    df = slices.rows.withColumn("_borrowed", F.lit(False))

    def running_maxima(
        partition_by: tuple[str, ...], order_by: str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        preceding_window = window.rangeBetween(Window.unboundedPreceding, -1)
        return {name: F.max(name).over(preceding_window) for name in values}

    if slices.cut_rows is not None:
        slice_maxima = slices.cut_rows.groupBy(*_SLICE_KEY).agg(
            *(F.max(name).alias(name) for name in values)
        )
        seed_rows = slice_maxima.withColumns(
            running_maxima(("station_id",), "_slice_start")
        ).select("*", *alias_columns(_second="_slice_start - 1", _borrowed="true"))
        df = df.unionByName(seed_rows, allowMissingColumns=True)
    df = df.withColumns(running_maxima(_SLICE_KEY, "_second"))
    return df.where("NOT _borrowed").drop(*_WORKING_COLUMNS)


def as_of_join(
    df: DataFrame, candidates: DataFrame, min_age: int, max_age: int
) -> DataFrame:
    """Add ``match``: the station's latest candidate from ``max_age`` to ``min_age`` seconds earlier.

    Both inputs need ``station_id``, ``obs_time_local`` and ``id``. The match is a struct of the
    candidate's columns, or null; ties on time resolve to the highest id. The inputs are unioned
    and sorted once, which avoids a pairwise join.
    """
    order_by = ["obs_time_local", "id"]
    value_columns = [
        name for name in candidates.columns if name not in ("station_id", *order_by)
    ]
    shifted_candidates = candidates.select(
        "station_id",
        "id",
        *alias_columns(
            match=F.struct(*order_by, *value_columns),
            _at=wall_seconds() + (min_age - 1),
        ),
    )
    unioned = df.withColumn("_at", wall_seconds()).unionByName(
        shifted_candidates, allowMissingColumns=True
    )
    matched = with_earlier_max(unioned, F.col("_at"), match=F.col("match"))
    within_max_age = F.col("_at") - wall_seconds("match.obs_time_local") <= max_age
    return (
        matched.where("obs_time_local IS NOT NULL")
        .withColumn("match", F.when(within_max_age, F.col("match")))
        .drop("_at")
    )
