"""Generate rain alerts and confirm rain reported by live polls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.clock import (
    HOUR,
    MINUTE,
    period_index,
    overlapping_periods,
    seconds_between,
    wall_seconds,
)
from isohyet.functions.columns import alias_columns
from isohyet.functions.weather import is_wet
from isohyet.operators.filters import filter_valid_readings
from isohyet.operators.spans import build_partial_spans, with_session_number
from isohyet.operators.versions import OBSERVATION_KEY
from isohyet.workspace import cut_lineage

COOLDOWN_SECONDS = HOUR
PERIODS_PER_CHUNK = 7 * 24
CONFIRMATION_SECONDS = 5 * MINUTE


def aggregate_wet_readings(observations: DataFrame) -> DataFrame:
    """Count valid wet readings per station and timestamp, keeping the lowest id and its rain rate."""
    return (
        filter_valid_readings(observations)
        .where(is_wet())
        .groupBy(*OBSERVATION_KEY)
        .agg(
            *alias_columns(
                id="min(id)",
                precipitation_rate="min_by(precipitation_rate, id)",
                rows="count(*)",
            )
        )
    )


def throttle_alerts(
    wet_readings: DataFrame,
    cooldown: int = COOLDOWN_SECONDS,
    periods_in_a_row: int = PERIODS_PER_CHUNK,
) -> DataFrame:
    """Return alerts spaced at least ``cooldown`` seconds apart for each station.

    ``wet_readings`` is the output of :func:`aggregate_wet_readings`. ``suppressed`` counts the wet
    rows between an alert and the next one.
    """
    alert_second = F.col("alert")
    alerts = _alert_seconds(wet_readings, cooldown, periods_in_a_row).withColumn(
        "period",
        F.explode(
            overlapping_periods(alert_second, alert_second + (cooldown - 1), cooldown)
        ),
    )
    first_reading = F.min(F.struct("obs_time_local", "id", "precipitation_rate"))
    return (
        wet_readings.withColumn("period", period_index(cooldown))
        .join(alerts, ["station_id", "period"])
        .where((wall_seconds() - alert_second).between(0, cooldown - 1))
        .groupBy("station_id", "alert")
        .agg(
            *alias_columns(
                alert_time=first_reading["obs_time_local"],
                id=first_reading["id"],
                precipitation_rate=first_reading["precipitation_rate"],
                suppressed="sum(rows) - 1",
            )
        )
        .drop("alert")
    )


def _alert_seconds(
    wet_readings: DataFrame, cooldown: int, periods_in_a_row: int
) -> DataFrame:
    """Return each station's ``alert`` times in wall-clock seconds.

    Each alert depends on the previous one, but only within a continuous rain session. A session's
    timestamps are collected in chunks of at most ``periods_in_a_row`` periods. The rare session
    that spans several chunks carries its last alert over to the next iteration.
    """
    session_key = ["station_id", "spell"]
    periods = build_partial_spans(
        wet_readings, cooldown, seconds=F.collect_set(wall_seconds())
    )
    period_offset = (
        F.row_number().over(Window.partitionBy(*session_key).orderBy("start_time")) - 1
    )
    chunk_assignments = with_session_number(
        periods.drop("seconds"), cooldown
    ).withColumn("leg", F.floor(period_offset / periods_in_a_row))
    chunks = cut_lineage(
        periods.join(chunk_assignments, ["station_id", "start_time"])
        .groupBy(*session_key, "leg")
        .agg(
            *alias_columns(
                periods="sort_array(collect_list(struct(start_time, seconds))).seconds"
            )
        )
    )
    # The period length equals the cooldown, so each period contains at most one alert.
    next_alert_sql = (
        f"array_min(filter(seconds, s -> s >= element_at(raised, -1) + {cooldown}))"
    )
    alert_columns = alias_columns(
        raised=f"aggregate(periods, array(last), (raised, seconds) -> raised || array_compact(array({next_alert_sql})))"
    )
    first_chunks = chunks.where("leg = 0").withColumn(
        "last", F.expr("array_min(periods[0])")
    )
    chunk_alerts = [first_chunks.select(*session_key, *alert_columns)]
    for chunk_index in range(1, (chunks.agg(F.max("leg")).first()[0] or 0) + 1):
        carryover = chunk_alerts[-1].select(
            *session_key,
            *alias_columns(last="array_max(raised)", leg=F.lit(chunk_index)),
        )
        chunk_alerts.append(
            cut_lineage(
                chunks.join(carryover, [*session_key, "leg"]).select(
                    *session_key, *alert_columns
                )
            )
        )
    alerts = reduce(DataFrame.union, chunk_alerts)
    return alerts.select(
        "station_id", F.explode_outer("raised").alias("alert")
    ).distinct()


def aggregate_rain_readings(observations: DataFrame) -> DataFrame:
    """Count valid rain rate readings per station and timestamp, and flag whether any is wet."""
    grouped = filter_valid_readings(observations, "precipitation_rate").groupBy(
        *OBSERVATION_KEY
    )
    return grouped.agg(*alias_columns(rows="count(*)", wet=F.bool_or(is_wet())))


def match_rain_reports(
    reports: DataFrame, rain_readings: DataFrame, tolerance: int = CONFIRMATION_SECONDS
) -> DataFrame:
    """Add each report's count of ``matches`` within ``tolerance`` seconds, and whether any is wet.

    Both sides of the range join are unique by station and timestamp, which limits fan-out to one
    match per second of the tolerance window.
    """
    report_times = reports.select(
        "station_id", F.col("obs_time_local").alias("reported")
    ).distinct()
    report_second = wall_seconds("reported")
    periods = F.explode(
        overlapping_periods(
            report_second - tolerance, report_second + tolerance, 2 * tolerance
        )
    )
    matches = (
        report_times.withColumn("period", periods)
        .join(
            rain_readings.withColumn("period", period_index(2 * tolerance)),
            ["station_id", "period"],
        )
        .where(F.abs(seconds_between("reported", "obs_time_local")) <= tolerance)
        .groupBy("station_id", F.col("reported").alias("obs_time_local"))
        .agg(*alias_columns(matches="sum(rows)", confirmed="bool_or(wet)"))
    )
    return reports.join(matches, list(OBSERVATION_KEY), "left").selectExpr(
        *reports.columns, "coalesce(matches, 0) AS matches", "confirmed"
    )
