"""Approximate aggregates using fixed-size, mergeable sketches, where exact results would need every value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.clock import local_date, month_start
from isohyet.functions.columns import alias_columns
from isohyet.functions.weather import is_windy
from isohyet.operators.filters import filter_valid_readings, nan_as_null
from isohyet.operators.grouping import STATION_DAY, by_station_day
from isohyet.operators.rainfall import daily_rainfall
from isohyet.operators.wind import LOOK_BACK_DAYS
from isohyet.workspace import cut_lineage

PERCENTILE_READINGS = (
    "temperature_avg",
    "heat_index_avg",
    "wind_gust_avg",
    "pressure_min",
)
PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a rank error of about 0.4%.
_KLL_SIZE = 800
# Exceedance probabilities have a resolution of 1 / _RARITY_STEPS.
_RARITY_STEPS = 200


def monthly_percentiles(measurements: DataFrame) -> DataFrame:
    """Estimate network-wide monthly percentiles of each measure, including rows with no station id."""
    valid_readings = filter_valid_readings(nan_as_null(measurements), "obs_time_local")
    unpivoted = valid_readings.withColumn("month_start", month_start()).unpivot(
        "month_start", list(PERCENTILE_READINGS), "measure", "value"
    )
    estimates = F.percentile_approx(
        "value", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        unpivoted.where("value IS NOT NULL")
        .groupBy("month_start", "measure")
        .agg(
            *alias_columns(
                readings="count(*)",
                **{name: estimates[i] for i, name in enumerate(PERCENTILES)},
            )
        )
    )


def daily_reporting_sketches(observations: DataFrame) -> DataFrame:
    """Compute each date's maximum id, row count, and HLL sketches of distinct stations and observations."""
    return observations.groupBy(local_date().alias("obs_date")).agg(
        *alias_columns(
            last_id="max(id)",
            row_count="count(*)",
            stations=F.hll_sketch_agg(F.xxhash64("station_id"), _HLL_LOG_REGISTERS),
            observations=F.hll_sketch_agg(
                F.xxhash64("station_id", "obs_time_local"), _HLL_LOG_REGISTERS
            ),
        )
    )


def reporting_counts(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct stations and observations per day, per month and overall."""
    periods = "stack(3, 'day', obs_date, 'month', trunc(obs_date, 'month'), 'all', date(NULL))"
    return (
        daily_sketches.selectExpr("*", f"{periods} AS (level, period_start)")
        .groupBy("level", "period_start")
        .agg(
            *alias_columns(
                row_count="sum(row_count)",
                station_count="hll_sketch_estimate(hll_union_agg(stations))",
                observation_count="hll_sketch_estimate(hll_union_agg(observations))",
            )
        )
    )


def rolling_gust_percentile(
    observations: DataFrame, days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Estimate each station-day's 95th percentile gust over that date and the preceding ``days``."""
    daily_sketches = by_station_day(
        filter_valid_readings(observations).where(is_windy())
    ).agg(
        *alias_columns(
            max_gust="max(wind_gust_avg)",
            readings="count(*)",
            sketch=f"kll_sketch_agg_double(wind_gust_avg, {_KLL_SIZE})",
        )
    )
    over_clause = (
        f"OVER (PARTITION BY station_id ORDER BY obs_date RANGE {days:d} PRECEDING)"
    )
    merged_sketch = f"kll_merge_agg_double(sketch, {_KLL_SIZE}) {over_clause}"
    return daily_sketches.selectExpr(
        *STATION_DAY,
        "max_gust",
        f"sum(readings) {over_clause} AS readings",
        f"kll_sketch_get_quantile_double({merged_sketch}, 0.95) AS gust_p95",
    )


def rainfall_rarity(observations: DataFrame) -> DataFrame:
    """For each wet station-day, estimate the fraction of all wet station-days with at least as much rain.

    The estimate is the fraction of evenly spaced quantiles at or above its rainfall, avoiding a global sort.
    """
    wet_days = cut_lineage(daily_rainfall(observations).where("rainfall > 0"))
    probabilities = [(step + 0.5) / _RARITY_STEPS for step in range(_RARITY_STEPS)]
    quantiles = wet_days.approxQuantile(
        "rainfall", probabilities, 1 / _PERCENTILE_ACCURACY
    )
    quantile_literals = ", ".join(f"{quantile!r}D" for quantile in quantiles)
    exceedance_count = (
        f"size(filter(array({quantile_literals}), mark -> mark >= rainfall))"
    )
    return wet_days.withColumn("exceedance", F.expr(exceedance_count) / _RARITY_STEPS)
