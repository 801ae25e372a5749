"""Temperature aggregations by day, month and time of day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.clock import (
    DAY,
    time_of_day_radians,
    local_date,
    month_start,
    wall_seconds,
)
from isohyet.functions.columns import max_with_time, min_with_time, alias_columns
from isohyet.operators.enrich import (
    with_neighborhood,
    with_normals,
    with_station_details,
)
from isohyet.operators.filters import filter_valid_readings, filter_lookback_rows
from isohyet.operators.grouping import STATION_DAY, by_station_day, by_station_hour
from isohyet.operators.joins import join_summary
from isohyet.operators.versions import latest_readings

LOOK_BACK_DAYS = 28

# Readings with a daily minimum, keyed by the short name used in output columns.
MEASURES = {
    "temp": "temperature_avg",
    "heat_index": "heat_index_avg",
    "wind_chill": "wind_chill_avg",
}

SUMMARY_COLUMNS = (
    "station_id",
    "neighborhood",
    "country",
    "latitude",
    "longitude",
    "obs_date",
    "min_temp",
    "min_temp_obs_time",
    "min_heat_index",
    "min_heat_index_obs_time",
    "min_wind_chill",
    "min_wind_chill_obs_time",
    "avg_temp",
    "avg_heat_index",
    "avg_wind_dir",
    "max_temp",
    "max_heat_index",
    "max_wind_chill",
    "cleaned_neighborhood",
    "normal_min_temp",
    "normal_max_temp",
    "normal_avg_temp",
)


def daily_stats(observations: DataFrame, days: int | None = None) -> DataFrame:
    """Compute minima with their times, means and maxima per station-day, from rows that passed QC.

    If ``days`` is set, keep only dates within that many days of the station's latest row. That row,
    and the first row matching a minimum, may have any QC status. ``avg_wind_dir`` is an arithmetic mean,
    so 350 and 10 give 180; see :func:`isohyet.operators.wind.daily_prevailing` for the true direction.
    """
    if days is not None:
        observations = filter_lookback_rows(observations, days)
    simple_aggs = {
        "avg_temp": "avg(temperature_avg)",
        "avg_heat_index": "avg(heat_index_avg)",
        "avg_wind_dir": "avg(wind_direction_avg)",
        **{
            f"max_{measure}": f"max({reading})" for measure, reading in MEASURES.items()
        },
    }
    # Compute everything in one pass. A day's rows that passed QC form one group, and its other rows
    # form one group per combination of values, since any of those may match a minimum.
    non_passing_values = (
        F.expr(f"if(qc_status = 1, NULL, {name})") for name in MEASURES.values()
    )
    groups = by_station_day(
        observations, *alias_columns(passed="qc_status <=> 1"), *non_passing_values
    ).agg(
        *alias_columns(
            **simple_aggs,
            **{
                measure: min_with_time(reading) for measure, reading in MEASURES.items()
            },
        )
    )

    def qc_passed_value(column: str) -> Column:
        return F.expr(f"max(if(passed, {column}, NULL))")

    day_window = Window.partitionBy(*STATION_DAY)
    groups = groups.withColumns(
        {f"min_{m}": qc_passed_value(f"{m}.value").over(day_window) for m in MEASURES}
    )
    min_aggs = {}
    for measure in MEASURES:
        min_aggs[f"min_{measure}"] = f"min(min_{measure})"
        min_aggs[f"min_{measure}_obs_time"] = (
            f"min({measure}.at) FILTER (WHERE {measure}.value = min_{measure})"
        )
    daily = groups.groupBy(*STATION_DAY).agg(
        *alias_columns(
            **min_aggs, **{name: qc_passed_value(name) for name in simple_aggs}
        ),
        *alias_columns(any_checked="bool_or(passed)"),
    )
    return daily.where("any_checked").drop("any_checked")


def daily_summary(
    observations: DataFrame,
    stations: DataFrame,
    neighborhood_names: DataFrame,
    monthly_normals: DataFrame,
    days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Return each station's recent :func:`daily_stats`, enriched with its location and monthly normals."""
    with_location = with_station_details(daily_stats(observations, days), stations)
    enriched = with_neighborhood(with_location, neighborhood_names)
    return with_normals(enriched, monthly_normals).selectExpr(*SUMMARY_COLUMNS)


def rows_at_daily_minimum(observations: DataFrame) -> DataFrame:
    """Return all rows, regardless of QC status, that match a daily minimum of the rows that passed QC."""
    readings = MEASURES.values()
    minima = by_station_day(filter_valid_readings(observations)).agg(
        *alias_columns(**{f"low_{name}": f"min({name})" for name in readings})
    )
    matches_minimum = " OR ".join(f"{name} = low_{name}" for name in readings)
    stack_args = ", ".join(f"'{name}', {name}, low_{name}" for name in readings)
    return (
        join_summary(
            observations.withColumn("obs_date", local_date()),
            minima,
            STATION_DAY,
            "inner",
        )
        .where(matches_minimum)
        .selectExpr(
            "*", f"stack({len(readings)}, {stack_args}) AS (measure, value, min_value)"
        )
        .where("value = min_value")
        .select(
            "id", "measure", *STATION_DAY, "obs_time_local", "qc_status", "min_value"
        )
    )


def daily_range(observations: DataFrame) -> DataFrame:
    """Compute the count, minimum, maximum and mean of valid temperatures per station-day."""
    return by_station_day(filter_valid_readings(observations, "temperature_avg")).agg(
        *alias_columns(
            readings="count(*)",
            min_temp="min(temperature_avg)",
            max_temp="max(temperature_avg)",
            avg_temp="avg(temperature_avg)",
        )
    )


def hourly_means(observations: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute the mean valid temperature per station and clock hour, plus any ``extra_aggs``."""
    grouped = by_station_hour(filter_valid_readings(observations, "temperature_avg"))
    return grouped.agg(*alias_columns(avg_temp="avg(temperature_avg)", **extra_aggs))


def anomalies(observations: DataFrame, monthly_normals: DataFrame) -> DataFrame:
    """Subtract the monthly normals from each station-day's minimum, maximum and mean temperature."""
    differences = {
        f"{k}_anomaly": f"{k}_temp - normal_{k}_temp" for k in ("min", "max", "avg")
    }
    daily = with_normals(daily_range(observations), monthly_normals)
    return daily.select(*STATION_DAY, "readings", *alias_columns(**differences))


def rolling_summary(observations: DataFrame, days: int = LOOK_BACK_DAYS) -> DataFrame:
    """Compute rolling temperature statistics per station-day, over that date and the preceding ``days`` days."""
    lookback_window = (
        Window.partitionBy("station_id")
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(-days, 0)
    )
    reading_count = F.sum("readings").over(lookback_window)
    return daily_range(observations).select(
        *STATION_DAY,
        *alias_columns(
            days_with_data=F.count("*").over(lookback_window),
            readings=reading_count,
            min_temp=F.min("min_temp").over(lookback_window),
            max_temp=F.max("max_temp").over(lookback_window),
            avg_temp=F.expr("sum(avg_temp * readings)").over(lookback_window)
            / reading_count,
            max_temp_date=F.expr("min_by(obs_date, struct(-max_temp, obs_date))").over(
                lookback_window
            ),
        ),
    )


def monthly_climate(observations: DataFrame, monthly_normals: DataFrame) -> DataFrame:
    """Return the mean daily low and high, their normals, rainfall and rain days per station and month."""
    daily = by_station_day(filter_valid_readings(observations)).agg(
        *alias_columns(
            low="min(temperature_avg)",
            high="max(temperature_avg)",
            rain="max(precipitation_total)",
        )
    )
    monthly = daily.groupBy(
        "station_id", month_start("obs_date").alias("month_start")
    ).agg(
        *alias_columns(
            days_with_data="count(*)",
            mean_low="avg(low)",
            mean_high="avg(high)",
            rainfall="sum(rain)",
            rain_days="count_if(rain > 0)",
        )
    )
    return with_normals(monthly, monthly_normals, "month_start").select(
        "station_id",
        "month_start",
        "days_with_data",
        "mean_low",
        "mean_high",
        "normal_min_temp",
        "normal_max_temp",
        "rainfall",
        "rain_days",
    )


def find_warm_spells(
    observations: DataFrame, monthly_normals: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive dates with a high above the normal high."""
    daily = with_normals(daily_range(observations), monthly_normals)
    warm_days = daily.where("max_temp > normal_max_temp")
    # Gaps and islands: the date minus the row number is constant within a run.
    row_number = F.row_number().over(
        Window.partitionBy("station_id").orderBy("obs_date")
    )
    return (
        warm_days.withColumn("spell", F.date_sub("obs_date", row_number))
        .groupBy("station_id", "spell")
        .agg(
            *alias_columns(
                start_date="min(obs_date)",
                end_date="max(obs_date)",
                day_count="int(count(*))",
                peak_temp="max(max_temp)",
                peak_date=max_with_time("max_temp", "obs_date")["at"],
            )
        )
        .where(F.col("day_count") >= min_days)
        .drop("spell")
    )


def diurnal_cycle(observations: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of temperature per station and hour of day.

    Percentiles are derived from cumulative counts of distinct values, so no group is held in memory.
    """
    keys = ["station_id", "hour_of_day"]
    counts = (
        filter_valid_readings(observations, "temperature_avg")
        .groupBy(
            "station_id",
            *alias_columns(hour_of_day="hour(obs_time_local)", value="temperature_avg"),
        )
        .count()
    )
    running_window = Window.partitionBy(*keys).orderBy("value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = counts.withColumns(
        {
            "upto": F.sum("count").over(running_window),
            "n": F.sum("count").over(full_window),
        }
    )

    def percentile(fraction: float) -> str:
        position = f"{fraction}D * (n - 1)"
        lower = f"min(value) FILTER (WHERE upto > floor({position}))"
        upper = f"min(value) FILTER (WHERE upto > ceil({position}))"
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    return counts.groupBy(*keys).agg(
        *alias_columns(
            readings="sum(count)",
            avg_temp="sum(value * count) / sum(count)",
            p10_temp=percentile(0.1),
            median_temp=percentile(0.5),
            p90_temp=percentile(0.9),
        )
    )


def fit_diurnal_cycle(observations: DataFrame, min_hours: int = 6) -> DataFrame:
    """Fit a 24-hour harmonic (one cosine and one sine term) to each station's temperature by least squares.

    The fit is derived from the station's means and covariances, so it needs only one aggregation.
    Stations with readings in fewer than ``min_hours`` distinct hours of the day are excluded.
    """
    features = filter_valid_readings(observations, "temperature_avg").select(
        "*",
        *alias_columns(
            c=F.cos(time_of_day_radians()),
            s=F.sin(time_of_day_radians()),
            t="temperature_avg",
        ),
    )
    moments = features.groupBy("station_id").agg(
        *alias_columns(
            readings="count(*)",
            hours="bit_count(bit_or(shiftleft(1, hour(obs_time_local))))",
            **{f"mean_{a}": f"avg({a})" for a in "cst"},
            **{
                a + b: f"covar_pop({a}, {b})"
                for a, b in ("cc", "cs", "ss", "ct", "st", "tt")
            },
        )
    )
    coefficients = alias_columns(
        cos_weight="try_divide(ct * ss - st * cs, cc * ss - cs * cs)",
        sin_weight="try_divide(st * cc - ct * cs, cc * ss - cs * cs)",
    )
    return (
        moments.where(F.col("hours") >= min_hours)
        .select("*", *coefficients)
        .selectExpr(
            "station_id",
            "readings",
            "mean_t - cos_weight * mean_c - sin_weight * mean_s AS intercept",
            "cos_weight",
            "sin_weight",
            "sqrt(greatest(tt - cos_weight * ct - sin_weight * st, 0)) AS rmse",
        )
    )


def heat_exposure(
    observations: DataFrame, threshold: float = 40, max_hold_seconds: int = 300
) -> DataFrame:
    """Compute the seconds per station-day with a heat index of at least ``threshold``.

    A reading applies until the next one, but for at most ``max_hold_seconds`` and never past
    midnight. This time weighting keeps frequent reporting from inflating a station's exposure.
    """
    readings = latest_readings(
        filter_valid_readings(observations), "heat_index_avg"
    ).select("*", *alias_columns(obs_date=local_date(), second=wall_seconds()))
    second = F.col("second")
    seconds_to_next = (
        F.lead(second).over(Window.partitionBy(*STATION_DAY).orderBy(second)) - second
    )
    duration = F.least(
        seconds_to_next, F.lit(max_hold_seconds), DAY - F.pmod(second, F.lit(DAY))
    )
    return (
        readings.select(
            "*", *alias_columns(held=duration, hot=F.col("heat_index_avg") >= threshold)
        )
        .groupBy(*STATION_DAY)
        .agg(
            *alias_columns(
                covered_seconds="sum(held)",
                hot_seconds="sum(if(hot, held, 0))",
                weighted_heat_index="sum(heat_index_avg * held) / sum(held)",
            )
        )
    )
