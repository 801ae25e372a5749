"""Wind direction statistics.

Only non-calm rows that passed QC are counted, because direction is meaningless without wind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.columns import alias_columns
from isohyet.functions.weather import (
    bearing,
    compass_label,
    direction_bin,
    is_windy,
    qc_passed,
    rounded_percent,
)
from isohyet.operators.enrich import with_neighborhood
from isohyet.operators.filters import nan_as_null, filter_lookback_days
from isohyet.operators.grouping import by_station_day

LOOK_BACK_DAYS = 56
BIN_WIDTH = 10
ROSE_KEY = ("cleaned_neighborhood", "obs_date_local", "avg_wind_dir_bin")

# Below this mean vector length, the prevailing direction is treated as undefined.
_MIN_STEADINESS = 1e-6


def station_bin_counts(
    observations: DataFrame, days: int | None = None, bin_width: int = BIN_WIDTH
) -> DataFrame:
    """Count rows per station, day and direction bin as ``occurrence``; null is a separate bin.

    If ``days`` is set, keep only dates within that many days of the station's latest row. That row
    may be calm or not have passed QC, so such rows are dropped only after the lookback filter.
    """
    is_valid = qc_passed() & is_windy()
    input_df = observations.where(is_valid) if days is None else observations
    direction = F.when(is_valid, direction_bin(width=bin_width)).alias(
        "avg_wind_dir_bin"
    )
    counts = by_station_day(input_df, direction, date="obs_date_local").agg(
        F.count_if(is_valid).alias("occurrence")
    )
    recent_counts = (
        counts if days is None else filter_lookback_days(counts, days, "obs_date_local")
    )
    return recent_counts.where("occurrence > 0")


def neighborhood_bin_counts(
    observations: DataFrame,
    neighborhood_names: DataFrame,
    days: int | None = None,
    bin_width: int = BIN_WIDTH,
) -> DataFrame:
    """Sum :func:`station_bin_counts` per neighborhood, grouping unmatched stations under null."""
    counts = with_neighborhood(
        station_bin_counts(observations, days, bin_width), neighborhood_names
    )
    return counts.groupBy(*ROSE_KEY).agg(F.sum("occurrence").alias("occurrence"))


def with_total(
    counts: DataFrame, keys: Sequence[str], value_col: str = "occurrence"
) -> DataFrame:
    """Add ``total``, the sum of ``value_col`` over a window partitioned by ``keys``."""
    return counts.withColumn("total", F.sum(value_col).over(Window.partitionBy(*keys)))


def with_frequency(
    counts: DataFrame, keys: Sequence[str], value_col: str = "occurrence"
) -> DataFrame:
    """Add ``total`` and ``frequency``, a rounded percentage that may not sum to 100 per group."""
    return with_total(counts, keys, value_col).withColumn(
        "frequency", rounded_percent(value_col, "total")
    )


def build_wind_rose(
    observations: DataFrame,
    neighborhood_names: DataFrame,
    days: int = LOOK_BACK_DAYS,
    bin_width: int = BIN_WIDTH,
) -> DataFrame:
    """Compute daily direction bin frequencies per neighborhood over each station's last ``days``."""
    counts = neighborhood_bin_counts(observations, neighborhood_names, days, bin_width)
    return with_frequency(counts, ROSE_KEY[:2])


def compass_rose(measurements: DataFrame) -> DataFrame:
    """Compute long-term frequency and gust statistics per station and compass point.

    Rows without a timestamp are included.
    """
    valid_df = _filter_valid_direction(
        nan_as_null(measurements.where("station_id IS NOT NULL"))
    )
    compass_stats = valid_df.groupBy(
        "station_id", compass_label().alias("compass_point")
    ).agg(
        *alias_columns(
            occurrence="count(*)",
            avg_gust="avg(wind_gust_avg)",
            max_gust="max(wind_gust_avg)",
        )
    )
    return with_total(compass_stats, ["station_id"]).selectExpr(
        "station_id",
        "compass_point",
        "occurrence",
        "100 * occurrence / total AS frequency",
        "avg_gust",
        "max_gust",
    )


def daily_prevailing(observations: DataFrame) -> DataFrame:
    """Compute the circular and arithmetic mean wind direction per station-day.

    ``steadiness`` is the length of the mean unit vector: 1 for a constant direction, 0 if the
    directions cancel out.
    """
    mean_east = F.avg(F.sin(F.radians("wind_direction_avg")))
    mean_north = F.avg(F.cos(F.radians("wind_direction_avg")))
    steadiness = F.least(F.hypot(mean_east, mean_north), F.lit(1.0))
    direction = F.round(bearing(mean_east, mean_north), 2) % 360
    return by_station_day(_filter_valid_direction(observations)).agg(
        *alias_columns(
            readings="count(*)",
            arithmetic_dir="avg(wind_direction_avg)",
            prevailing_dir=F.when(steadiness >= _MIN_STEADINESS, direction),
            steadiness=steadiness,
        )
    )


def _filter_valid_direction(df: DataFrame) -> DataFrame:
    return df.where(qc_passed() & is_windy()).where(
        "wind_direction_avg BETWEEN 0 AND 360"
    )
