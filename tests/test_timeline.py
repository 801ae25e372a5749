"""Tests for time-series operators, checked against plain Python over the sorted rows."""

from __future__ import annotations

from itertools import accumulate

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from isohyet.functions.clock import wall_seconds
from isohyet.operators import alerts, rainfall, sensors, storms, timeline
from tests.building import make_timestamp, make_observations, reading, values

START = "2023-09-02 23:00"

few_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def timelines(*gaps: int):
    """Return a strategy for shuffled offsets from START, in seconds, spaced by values from ``gaps`` when sorted."""
    gap_lists = st.lists(st.sampled_from(gaps), min_size=40, max_size=120)
    return gap_lists.flatmap(
        lambda sampled_gaps: st.permutations(list(accumulate(sampled_gaps)))
    )


@few_examples
@given(seconds=timelines(0, 0, 1, 59, 3600, 86400, 10 * 86400))
def test_lag_and_lead_work_across_slices_of_any_size(slicing_spark, seconds):
    df = make_observations(
        slicing_spark, [reading(make_timestamp(START, s)) for s in seconds]
    )
    result_df = timeline.with_neighbors(df, back=("id", -3), ahead=("id", 6))
    ids = [n for _, n in sorted((s, n) for n, s in enumerate(seconds, 1))]
    assert values(result_df, "id", "back", "ahead") == sorted(
        zip(ids, [None] * 3 + ids, ids[6:] + [None] * 6)
    )


@few_examples
@given(seconds=timelines(0, 0, 1, 599, 600, 1800, 86400))
def test_as_of_join_matches_latest_candidate_in_range(slicing_spark, seconds):
    df = make_observations(
        slicing_spark, [reading(make_timestamp(START, s)) for s in seconds]
    )
    df = df.select("id", "station_id", "obs_time_local")
    offset_id_pairs = [(s, n) for n, s in enumerate(seconds, 1)]
    expected = [
        (
            n,
            max(
                (c for c in offset_id_pairs if 1800 <= s - c[0] <= 2400),
                default=(0, None),
            )[1],
        )
        for s, n in offset_id_pairs
    ]
    assert values(timeline.as_of_join(df, df, 1800, 2400), "id", "match.id") == expected


def test_slice_size_is_bounded_under_timestamp_skew(slicing_spark):
    df = slicing_spark.range(30_000).selectExpr(
        "if(id = 3, 50000000, id) AS id",
        "if(id % 3 < 2, 'BUSY', concat('S', id % 500)) AS station_id",
        "if(id % 3 = 0, 7200, id * 5) AS _second",
    )
    slices = timeline.split_into_slices(df)
    sizes_df = slices.rows.groupBy("station_id", "_slice_start", "_slice_part").count()
    assert sizes_df.agg(F.max("count")).first()[0] <= 30_000 / 32
    assert values(slices.cut_rows.select("station_id").distinct()) == [("BUSY",)]


def test_non_skewed_stations_are_not_split(spark):
    df = make_observations(
        spark, [reading(make_timestamp(START, n * 86400)) for n in range(5)]
    )
    assert (
        timeline.split_into_slices(df.withColumn("_second", wall_seconds())).cut_rows
        is None
    )


def test_pressure_fall_window_spans_exactly_three_hours(spark):
    rows = [
        reading(
            make_timestamp("2023-07-01 01:00", seconds), station, pressure_min=pressure
        )
        for station, gap_seconds in (("in time", 10800), ("too late", 10801))
        for seconds, pressure in ((0, 1010), (gap_seconds, 1000))
    ]
    falls_df = storms.pressure_falls(make_observations(spark, rows))
    assert values(falls_df, "station_id", "max_fall") == [
        ("in time", 10),
        ("too late", 0),
    ]


def test_rolling_rainfall_window_excludes_lower_bound(spark):
    totals = [
        ("2023-07-01 23:30", 4),
        ("2023-07-02 00:29:59", 1),
        ("2023-07-02 00:30", 3),
    ]
    df = make_observations(
        spark, [reading(time, precipitation_total=total) for time, total in totals]
    )
    assert values(
        rainfall.peak_rainfall_by_duration(df, [60, 61, 3000]).drop("station_id")
    ) == [
        (60, 5, make_timestamp("2023-07-02 00:29:59")),
        (61, 7, make_timestamp("2023-07-02 00:30")),
        (3000, 7, make_timestamp("2023-07-02 00:30")),
    ]


def test_alert_throttling_continues_when_rain_event_spans_multiple_rows(spark):
    rows = [
        reading(make_timestamp(START, minute * 60), precipitation_rate=5)
        for minute in range(0, 500, 7)
    ]
    alerts_df = alerts.throttle_alerts(
        alerts.aggregate_wet_readings(make_observations(spark, rows)),
        periods_in_a_row=2,
    )
    assert values(alerts_df, "alert_time", "suppressed") == [
        (make_timestamp(START, m * 60), 8) for m in range(0, 500, 63)
    ]


def test_station_returning_to_previous_location_starts_new_version(spark):
    locations = [
        ("07-01", 1),
        ("07-02", 1),
        ("07-02 10:00", 2),
        ("07-02 11:00", 1),
        ("07-09", 1),
    ]
    rows = [
        reading(f"2023-{time}", latitude=latitude, longitude=0)
        for time, latitude in locations
    ]
    history_df = sensors.location_history(make_observations(spark, rows))
    assert values(history_df, "version", "latitude", "valid_to", "readings") == [
        (1, 1, make_timestamp("2023-07-02 10:00"), 2),
        (2, 2, make_timestamp("2023-07-02 11:00"), 1),
        (3, 1, None, 2),
    ]
