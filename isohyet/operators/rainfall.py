"""Derive rainfall amounts from cumulative gauge totals, and rain events from precipitation rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions import geo
from isohyet.functions.clock import (
    HOUR,
    MINUTE,
    local_date,
    month_start,
    period_index,
    overlapping_periods,
    seconds_between,
    wall_seconds,
)
from isohyet.functions.columns import max_with_time, alias_columns, round_half_up
from isohyet.functions.weather import is_wet
from isohyet.operators.enrich import with_country, with_neighborhood
from isohyet.operators.filters import filter_valid_readings
from isohyet.operators.grouping import STATION_DAY, by_station_day, by_station_hour
from isohyet.operators.joins import join_summary
from isohyet.operators.proximity import explode_cubes_in_range
from isohyet.operators.spans import merge_spans, build_partial_spans, with_day_overlap
from isohyet.operators.storms import join_storm_periods, storm_date_predicate
from isohyet.operators.versions import latest_readings
from isohyet.workspace import cut_lineage, get_shuffle_partitions


def daily_rainfall(observations: DataFrame) -> DataFrame:
    """Compute each station-day's ``rainfall`` as the maximum of its running total."""
    readings = observations.where("precipitation_total IS NOT NULL")
    return by_station_day(readings).agg(F.max("precipitation_total").alias("rainfall"))


def rainfall_increments(observations: DataFrame) -> DataFrame:
    """Compute each reading's ``increment``: the rainfall since the previous reading.

    The running total resets at midnight. Any decrease is also treated as a counter ``reset``.
    """
    totals = latest_readings(observations, "precipitation_total").withColumn(
        "obs_date", local_date()
    )
    day_window = Window.partitionBy(*STATION_DAY).orderBy("obs_time_local")
    return (
        totals.withColumn("before", F.lag("precipitation_total").over(day_window))
        .withColumn("reset", F.expr("precipitation_total < before"))
        .withColumn(
            "increment", F.expr("precipitation_total - if(NOT reset, before, 0)")
        )
    )


def hourly(observations: DataFrame) -> DataFrame:
    """Aggregate rainfall per station and clock hour, with counts of readings and counter resets."""
    # Grouping by the date too lets the aggregation reuse the window's partitioning.
    hourly_totals = by_station_hour(rainfall_increments(observations), "obs_date").agg(
        *alias_columns(
            rainfall="sum(increment)", readings="count(*)", resets="count_if(reset)"
        )
    )
    return hourly_totals.drop("obs_date")


def peak_rainfall_by_duration(
    observations: DataFrame, minutes: Sequence[int] = (60, 180, 1440)
) -> DataFrame:
    """Find each station's peak rolling rainfall for each duration, and the end time of that window.

    Spark would rescan a sliding frame for every row, so rainfall depth is computed as the difference of
    two running sums. The sums are partitioned by day, with enough overlap to cover the lookback.
    """
    durations = {f"depth_{duration}": duration for duration in minutes}
    increments = with_day_overlap(
        rainfall_increments(observations), before=max(minutes) * MINUTE
    )
    day_window = Window.partitionBy("station_id", "_day").orderBy("second")

    def cumulative_rainfall(seconds_ago: int) -> Column:
        frame = day_window.rangeBetween(Window.unboundedPreceding, -seconds_ago)
        return F.coalesce(F.sum("increment").over(frame), F.lit(0))

    depths = (
        increments.where("_own OR increment != 0")
        .withColumn("second", wall_seconds())
        .withColumns(
            {
                name: round_half_up(
                    cumulative_rainfall(0) - cumulative_rainfall(duration * MINUTE), 2
                )
                for name, duration in durations.items()
            }
        )
        .where("_own")
    )
    peaks = depths.groupBy("station_id").agg(
        *alias_columns(**{name: max_with_time(name) for name in durations})
    )
    stack_args = ", ".join(
        f"{duration}, {name}.value, {name}.at" for name, duration in durations.items()
    )
    return peaks.selectExpr(
        "station_id",
        f"stack({len(durations)}, {stack_args}) AS (duration_minutes, peak_rainfall, end_time)",
    )


def storm_totals(observations: DataFrame, storm_periods: DataFrame) -> DataFrame:
    """Compute each station's total rainfall and wettest date within each storm period.

    Summing increments instead of daily totals excludes same-day rain from before or after the storm.
    """
    wettest = max_with_time("rainfall", "obs_date")
    return (
        join_storm_periods(
            rainfall_increments(
                observations.where(storm_date_predicate(storm_periods))
            ),
            storm_periods,
        )
        .groupBy("storm_id", "storm_name", *STATION_DAY)
        .agg(round_half_up(F.sum("increment"), 2).alias("rainfall"))
        .groupBy("storm_id", "storm_name", "station_id")
        .agg(
            *alias_columns(
                total_rainfall=round_half_up(F.sum("rainfall"), 2),
                days_with_data="count(*)",
                wettest_date=wettest["at"],
                wettest_rainfall=wettest["value"],
            )
        )
    )


def find_rain_events(observations: DataFrame, max_gap: int = 30 * MINUTE) -> DataFrame:
    """Sessionize each station's wet readings into rain events, allowing gaps of up to ``max_gap`` seconds."""
    wet_readings = observations.where(is_wet())
    spans = build_partial_spans(
        wet_readings,
        max_gap,
        wet_readings="count(*)",
        peak=max_with_time("precipitation_rate"),
    )
    events = merge_spans(
        spans, max_gap, wet_readings="sum(wet_readings)", peak="min(peak)"
    )
    previous_end = F.lag("end_time").over(
        Window.partitionBy("station_id").orderBy("start_time")
    )
    event_cols = alias_columns(
        peak_rate="peak.value",
        peak_time="peak.at",
        seconds_since_previous=seconds_between(previous_end, "start_time"),
    )
    return events.select("*", *event_cols).drop("peak")


def find_rain_onsets(observations: DataFrame, dry_seconds: int = HOUR) -> DataFrame:
    """Return the time, in seconds, of each wet reading with no other in the preceding ``dry_seconds``."""
    events = merge_spans(
        build_partial_spans(observations.where(is_wet()), dry_seconds), dry_seconds
    )
    return events.select("station_id", wall_seconds("start_time").alias("onset"))


def onset_composite(observations: DataFrame, step_minutes: int = 10) -> DataFrame:
    """Average each station's valid readings in the hour before rain onset, bucketed by lead time.

    Onsets are more than an hour apart, so each reading matches at most one.
    """
    onset = F.col("onset")
    hour_buckets = F.explode(overlapping_periods(onset - HOUR, onset, HOUR))
    lead_seconds = onset - wall_seconds()
    minutes_before = (
        F.ceil(lead_seconds / (step_minutes * MINUTE)) * step_minutes
    ).cast("int")
    return (
        filter_valid_readings(observations)
        .withColumn("hour", period_index(HOUR))
        .join(
            find_rain_onsets(observations).withColumn("hour", hour_buckets),
            ["station_id", "hour"],
        )
        .where((lead_seconds > 0) & (lead_seconds <= HOUR))
        .groupBy("station_id", minutes_before.alias("minutes_before"))
        .agg(
            *alias_columns(
                onsets="count(DISTINCT onset)",
                readings="count(*)",
                avg_temp="avg(temperature_avg)",
                avg_humidity="avg(humidity_avg)",
                avg_gust="avg(wind_gust_avg)",
                avg_solar="avg(solar_radiation_high)",
            )
        )
    )


def find_leading_stations(
    observations: DataFrame,
    positions: DataFrame,
    max_km: float = 15,
    max_lead: int = 30 * MINUTE,
    followers_per_part: int = 128,
) -> DataFrame:
    """Measure how often, and by how long, rain onset at one station precedes onset at a nearby one.

    Onsets are joined on grid cell and time bucket, so the candidate pairs are a constant multiple of
    the actual matches. A follower has at most one onset in ``max_lead`` seconds. To handle skew,
    followers in dense cells are salted across tasks and leaders are replicated for each salt value.
    """
    if not 0 < max_lead <= HOUR:
        raise ValueError(
            "max_lead must be between 1 second and the hour that separates onsets"
        )
    radius_km = geo.arc_to_chord_km(max_km)
    onset = F.col("onset")
    onsets = cut_lineage(
        find_rain_onsets(observations)
        .withColumn("onsets", F.count("*").over(Window.partitionBy("station_id")))
        .join(positions.select("station_id", "point"), "station_id")
    )
    leaders = explode_cubes_in_range(onsets, radius_km, 2 * radius_km).withColumn(
        "period", F.explode(overlapping_periods(onset + 1, onset + max_lead, max_lead))
    )
    followers = onsets.select(
        *alias_columns(
            follower_id="station_id",
            later="onset",
            other="point",
            cube=geo.grid_cell_id("point", 2 * radius_km),
            period=F.floor(onset / max_lead),
        )
    )
    bucket_keys = ["cube", "period"]
    num_partitions = get_shuffle_partitions(onsets.sparkSession)
    salt_counts = followers.groupBy(bucket_keys).agg(
        F.ceil(F.count("*") / followers_per_part).alias("parts")
    )
    all_salts = F.expr("explode(sequence(0, parts - 1))")
    follower_salt = F.expr("pmod(xxhash64(follower_id), parts)")
    leaders = join_summary(leaders, salt_counts, bucket_keys, "inner").withColumn(
        "part", all_salts
    )
    followers = join_summary(followers, salt_counts, bucket_keys, "inner").withColumn(
        "part", follower_salt
    )
    join_keys = [*bucket_keys, "part"]
    return (
        leaders.repartition(num_partitions, *join_keys)
        .join(
            followers.repartition(num_partitions, *join_keys).hint("merge"), join_keys
        )
        .where((F.col("later") - onset).between(1, max_lead))
        .where(geo.chord_distance_km("point", "other") <= radius_km)
        .groupBy(
            *alias_columns(
                leader_id="station_id",
                follower_id="follower_id",
                leader_onsets="onsets",
            )
        )
        .agg(*alias_columns(followed="count(*)", avg_lead_seconds="avg(later - onset)"))
    )


def rollup(
    observations: DataFrame, stations: DataFrame, neighborhood_names: DataFrame
) -> DataFrame:
    """Aggregate daily rainfall per month at three levels: neighborhood, country and network."""
    # With one row per station and month, counting stations needs no distinct aggregate.
    station_months = (
        daily_rainfall(observations)
        .groupBy("station_id", month_start("obs_date").alias("month_start"))
        .agg(
            *alias_columns(
                days="count(*)", total="sum(rainfall)", wettest="max(rainfall)"
            )
        )
    )
    enriched = with_neighborhood(
        with_country(station_months, stations), neighborhood_names
    )
    keys = ["month_start", "country", "cleaned_neighborhood"]
    aggregations = {
        "station_count": "count(*)",
        "station_days": "sum(days)",
        "avg_daily_rain": "sum(total) / sum(days)",
        "max_daily_rain": "max(wettest)",
    }
    level = """CASE
        WHEN grouping(country) = 1 THEN 'network'
        WHEN grouping(cleaned_neighborhood) = 1 THEN 'country'
        ELSE 'neighborhood' END"""
    return (
        enriched.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(*alias_columns(level=level, **aggregations))
        .select("month_start", "level", *keys[1:], *aggregations)
    )
