"""Estimate storm tracks and speeds from the arrival times at each station.

Times are in UTC because a storm can cross time zones. Tracks are computed per country: storm
periods apply to the whole network, but distant stations don't observe the same weather system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions import geo
from isohyet.functions.clock import HOUR, local_date
from isohyet.functions.columns import alias_columns
from isohyet.functions.weather import bearing
from isohyet.operators.enrich import with_country
from isohyet.operators.filters import filter_valid_readings
from isohyet.operators.grouping import by_station_hour
from isohyet.operators.joins import join_summary
from isohyet.operators.proximity import station_positions
from isohyet.operators.storms import join_storm_periods
from isohyet.workspace import cut_lineage

PLAUSIBLE_PRESSURE = (850, 1100)

_TRACK_KEY = ["storm_id", "storm_name", "country"]
_MIN_HOURS_PER_DAY = 20
_MAX_QUIET_DAY_PRESSURE_RANGE = 5
_WIND_SHIFT_HOURS = 6
_WIND_SHIFT_WEIGHT = 0.25
_MIN_STATIONS_FOR_MOTION = 4
_SIGNIFICANCE = 0.01


def estimate_storm_arrivals(
    observations: DataFrame, storm_periods: DataFrame, min_depth: float = 1
) -> DataFrame:
    """Estimate each storm's ``arrival`` time at each station, in epoch seconds.

    The arrival is the time of minimum pressure, adjusted slightly toward the largest wind shift in
    the surrounding hours. Pressure must be ``min_depth`` hPa higher both before and after, so that a
    station that only observed the storm's approach doesn't report its last reading as the arrival.
    ``weight`` is the confidence in the estimate, and increases with pressure depth and hours observed.
    """
    hourly = join_storm_periods(_detided_hourly_readings(observations), storm_periods)
    storm_station_window = Window.partitionBy("storm_id", "station_id")
    time_window = storm_station_window.orderBy("obs_time_local")
    wind_change = F.hypot(
        *(F.col(axis) - F.lag(axis).over(time_window) for axis in ("east", "north"))
    )
    annotated = hourly.select(
        "*",
        *alias_columns(
            low_at=F.expr("min_by(at, struct(pressure, at))").over(
                storm_station_window
            ),
            before=F.lag("at").over(time_window),
            wind_change=wind_change,
        ),
    )
    wind_shift_time = f"""max_by((at + before) / 2, struct(wind_change, -at)) FILTER (WHERE wind_change > 0
        AND at - before < {2 * HOUR} AND abs(at - low_at) <= {_WIND_SHIFT_HOURS * HOUR})"""
    surrounding_maxima = (
        f"max(pressure) FILTER (WHERE at {op} low_at)" for op in ("<=", ">=")
    )
    return (
        annotated.groupBy("storm_id", "storm_name", "station_id", "low_at")
        .agg(
            *alias_columns(
                arrival=f"low_at + {_WIND_SHIFT_WEIGHT}D * coalesce({wind_shift_time} - low_at, 0)",
                depth=f"least({', '.join(surrounding_maxima)}) - min(pressure)",
                lowest_pressure="min(lowest_pressure)",
                hours="count(*)",
            )
        )
        .where(F.col("depth") >= min_depth)
        .withColumn("weight", F.expr("depth * depth * hours"))
        .drop("low_at")
    )


def build_storm_tracks(
    observations: DataFrame,
    stations: DataFrame,
    storm_periods: DataFrame,
    step_hours: int = 6,
) -> DataFrame:
    """Build a track per storm and country, with its overall speed and heading.

    Each track point is the weighted centroid of the stations reached within one ``step_hours`` bucket.
    """
    located = estimate_storm_arrivals(observations, storm_periods).join(
        station_positions(stations), "station_id"
    )
    arrivals = cut_lineage(
        with_country(located, stations).withColumn("track", F.struct(*_TRACK_KEY))
    )
    x, y, z = (f"sum(weight * point.{axis})" for axis in geo.AXES)
    points = arrivals.groupBy(
        "track", F.floor(F.col("arrival") / (step_hours * HOUR))
    ).agg(
        *alias_columns(
            passed_at="timestamp_seconds(bigint(round(sum(weight * arrival) / sum(weight))))",
            latitude=f"degrees(atan2({z}, hypot({x}, {y})))",
            longitude=f"degrees(atan2({y}, {x}))",
            station_count="count(*)",
            lowest_pressure="min(lowest_pressure)",
        )
    )
    return points.join(_fit_storm_motion(arrivals), "track", "left").select(
        "track.*",
        F.row_number()
        .over(Window.partitionBy("track").orderBy("passed_at"))
        .alias("point_no"),
        "passed_at",
        "latitude",
        "longitude",
        "station_count",
        "lowest_pressure",
        "speed_kmh",
        "heading",
        "fit_r2",
        "fit_p_value",
        "speed_error_kmh",
    )


def _fit_storm_motion(arrivals: DataFrame) -> DataFrame:
    """Fit a weighted least-squares plane of arrival time against station position for each track.

    The gradient points in the direction of travel, and its magnitude is the inverse of the speed.
    ``fit_r2`` is the fraction of arrival time variance explained. Collinear stations produce no fit.
    ``fit_p_value`` comes from an F-test on the effective sample size, which uneven weights reduce.
    Speed, its standard error and heading are null unless the fit is statistically significant.
    """

    def weighted_mean(expr: str) -> str:
        return f"(sum(weight * {expr}) / sum(weight))"

    x, y, z = (weighted_mean(f"point.{axis}") for axis in geo.AXES)
    centroids = arrivals.groupBy("track").agg(
        *alias_columns(
            lat=f"atan2({z}, hypot({x}, {y}))",
            lon=f"atan2({y}, {x})",
            start="min(arrival)",
        )
    )
    projected = join_summary(arrivals, centroids, ["track"], "inner").select(
        "track",
        "weight",
        *alias_columns(
            e="point.y * cos(lon) - point.x * sin(lon)",
            n="point.z * cos(lat) - (point.x * cos(lon) + point.y * sin(lon)) * sin(lat)",
            t=f"(arrival - start) / {HOUR}",
        ),
    )
    moments = {
        a
        + b: f"{weighted_mean(f'{a} * {b}')} - {weighted_mean(a)} * {weighted_mean(b)}"
        for a, b in ("ee", "en", "nn", "et", "nt", "tt")
    }
    slopes = alias_columns(
        east="(et * nn - nt * en) / (ee * nn - en * en)",
        north="(nt * ee - et * en) / (ee * nn - en * en)",
    )
    fit_stats = alias_columns(
        fit_r2="least((east * et + north * nt) / tt, 1)",
        fit_p_value="if(freedom > 0, pow(1 - fit_r2, freedom / 2), 1)",
    )
    error_variance = "tt * (1 - fit_r2) / freedom"
    variance_factor = "(east * east * nn - 2 * east * north * en + north * north * ee) / (ee * nn - en * en)"
    motion = {
        "speed_kmh": F.expr("1 / hypot(east, north)"),
        "heading": bearing("east", "north"),
        "speed_error_kmh": F.expr(
            f"sqrt({error_variance} * {variance_factor}) / pow(hypot(east, north), 3)"
        ),
    }
    is_significant = F.col("fit_p_value") < _SIGNIFICANCE
    return (
        projected.groupBy("track")
        .agg(
            *alias_columns(
                stations="count(*)",
                freedom="pow(sum(weight), 2) / sum(weight * weight) - 3",
                **moments,
            )
        )
        .where(f"stations >= {_MIN_STATIONS_FOR_MOTION} AND tt > 0")
        .where("ee * nn - en * en > 1e-9 * pow(ee + nn + 1, 2)")
        .select("*", *slopes)
        .select("*", *fit_stats)
        .withColumns(
            {name: F.when(is_significant, value) for name, value in motion.items()}
        )
        .select("track", "fit_r2", "fit_p_value", *motion)
    )


def _detided_hourly_readings(observations: DataFrame) -> DataFrame:
    """Return hourly pressure and wind per station, with the network's mean atmospheric tide removed.

    In the tropics this daily pressure cycle is as large as a weak storm, and would put every minimum
    in the afternoon. It is estimated from quiet days only, so that storms don't bias it.
    """
    valid_readings = filter_valid_readings(observations, "obs_time_utc").where(
        F.col("pressure_min").between(*PLAUSIBLE_PRESSURE)
    )
    hourly = cut_lineage(
        by_station_hour(valid_readings).agg(
            *alias_columns(
                hour_of_day="hour(min(obs_time_local))",
                at="avg(unix_seconds(obs_time_utc))",
                pressure="avg(pressure_min)",
                lowest_pressure="min(pressure_min)",
                east="avg(wind_speed_avg * sin(radians(wind_direction_avg)))",
                north="avg(wind_speed_avg * cos(radians(wind_direction_avg)))",
            )
        )
    )
    day_window = Window.partitionBy("station_id", local_date("hour_start"))
    variation_columns = alias_columns(
        swing=F.col("pressure") - F.avg("pressure").over(day_window),
        hours=F.count("*").over(day_window),
        range=F.max("pressure").over(day_window) - F.min("pressure").over(day_window),
    )
    tide = (
        hourly.select("hour_of_day", *variation_columns)
        .where(
            f"hours >= {_MIN_HOURS_PER_DAY} AND range <= {_MAX_QUIET_DAY_PRESSURE_RANGE}"
        )
        .groupBy("hour_of_day")
        .agg(F.avg("swing").alias("tide"))
    )
    return (
        hourly.join(tide, "hour_of_day", "left")
        .withColumn("pressure", F.expr("round(pressure - coalesce(tide, 0), 6)"))
        .withColumnRenamed("hour_start", "obs_time_local")
    )
