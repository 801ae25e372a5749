"""Tests for the standard reports: hand-calculated results, output files and restarts."""

from __future__ import annotations

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from isohyet import settings
from isohyet.operators import labels, storms, wind
from isohyet.plans import reports
from tests.building import (
    make_arrow_table,
    make_timestamp,
    make_dataframe,
    make_observations,
    reading,
    values,
    write_source,
)
from tests.comparing import assert_same_rows, read_csv_export, get_expected_result


def test_daily_summary_matches_expected_values(spark, tmp_path):
    columns = (
        "qc_status",
        "temperature_avg",
        "heat_index_avg",
        "wind_chill_avg",
        "wind_direction_avg",
    )
    rows = [
        reading(time, "IMUNTI6", **dict(zip(columns, readings)))
        for time, *readings in [
            ("2023-08-31 23:55", 1, 20, 20, 20, 90),
            ("2023-09-01 03:00", 0, 10, 10, 10, 90),
            ("2023-09-01 04:00", 0, 24, 30, 30, 90),
            ("2023-09-01 05:00", 1, 24, 27, 25, 350),
            ("2023-09-01 13:00", 1, 32, 39, 23, 10),
            ("2023-09-01 14:00", 1, math.nan, None, None, None),
            ("2023-09-29 00:05", -1, 26, 28, 26, 180),
        ]
    ]
    source = write_source(
        tmp_path, measurements=[*rows, reading("2023-09-01", "OTHER")]
    )
    session = spark.newSession()
    session.conf.set(settings.MANILA_LOOKUPS.key, "true")

    (summary,) = reports.daily_temperature_summary(
        session, source, stations=["IMUNTI6"]
    ).collect()
    # The last row (not QC-checked) anchors the lookback window; the minimum first occurs in a row that failed QC.
    assert summary.obs_date == date(2023, 9, 1)
    assert (summary.min_temp, summary.avg_temp, summary.max_temp) == (24, 28, 32)
    assert summary.min_temp_obs_time == make_timestamp("2023-09-01 04:00")
    assert (summary.min_heat_index, summary.min_heat_index_obs_time) == (
        27,
        make_timestamp("2023-09-01 05:00"),
    )
    assert (summary.min_wind_chill, summary.min_wind_chill_obs_time) == (
        23,
        make_timestamp("2023-09-01 13:00"),
    )
    assert summary.avg_wind_dir == 180
    assert (summary.country, summary.cleaned_neighborhood) == (
        None,
        "Tunasan, Muntinlupa City",
    )
    assert (
        summary.normal_min_temp,
        summary.normal_max_temp,
        summary.normal_avg_temp,
    ) == (25.7, 31.2, 28.4)


def test_wind_rose_matches_expected_values(spark):
    wind_readings = [(d, 5, 1) for d in (0, 9, 19, 359, 360, None)] + [
        (90, 0, 1),
        (90, 5, 0),
    ]
    rows = [
        reading(
            "2023-09-01",
            wind_direction_avg=direction,
            wind_gust_avg=gust,
            qc_status=status,
        )
        for direction, gust, status in wind_readings
    ]
    wind_rose_df = wind.build_wind_rose(
        make_observations(spark, rows), make_dataframe(spark, "neighborhood_names", [])
    )
    assert values(
        wind_rose_df, "avg_wind_dir_bin", "occurrence", "total", "frequency"
    ) == [
        (None, 1, 6, 16.67),
        (0, 2, 6, 33.33),
        (10, 1, 6, 16.67),
        (350, 1, 6, 16.67),
        (360, 1, 6, 16.67),
    ]


def test_daily_extremes_match_expected_values(spark):
    morning, noon, night = (
        make_timestamp(f"2023-07-22 {time}") for time in ("06:00", "12:00", "23:55")
    )
    rows = [
        reading(night, precipitation_total=8.5, pressure_min=1005),
        reading(noon, temperature_avg=30, precipitation_total=8.5, pressure_min=998),
        reading(morning, temperature_avg=30, precipitation_total=1, pressure_min=1002),
    ]
    parameters = [*storms.DASHBOARD_PARAMETERS, storms.MINIMUM_PRESSURE]
    extremes_df = storms.daily_extremes(make_observations(spark, rows), parameters)
    assert values(extremes_df, "parameter", "recorded_data", "obs_time_local") == [
        ("Maximum Temperature", 30, morning),
        ("Minimum Pressure", 998, noon),
        ("Total Rainfall", 8.5, night),
    ]


def test_rain_labels_match_expected_values(spark):
    cases = [
        ("10:00:00", 0, None, 0, 0, 0),
        ("10:05:00", 0, True, 1, 0, 1),
        ("10:10:01", 2.5, False, -1, 0, 0),
        ("10:14:01", 3, True, 0, 1, 0),
        ("10:18:00", 4, False, 0, 0, 0),
        ("10:23:00", 2.4, True, 1, 0, 0),
        ("12:00:00", None, False, 0, 0, 0),
        ("12:05:00", 9, True, 0, 0, 0),
    ]
    rows = [
        reading(f"2023-09-28 {time}", precipitation_rate=rate)
        for time, rate, *_ in cases
    ]
    other_station_rows = [
        reading(make_timestamp("2023-09-28 10:00", 60 * n), "B", precipitation_rate=9)
        for n in range(9)
    ]
    labeled_df = labels.build_training_set(
        make_observations(spark, rows + other_station_rows)
    ).where("station_id = 'A'")
    columns = (
        "id",
        "is_5_minutes_interval",
        *(f"rain_in_{m}_minutes" for m in (10, 20, 30)),
    )
    assert [row[1:] for row in values(labeled_df, *columns)] == [
        case[2:] for case in cases
    ]


def test_summary_csv_is_sorted_by_date_and_preserves_free_text(
    spark, awkward_source, tmp_path
):
    summary_df = reports.daily_temperature_summary(
        spark, awkward_source, output=str(tmp_path / "csv")
    )
    header, lines = read_csv_export(tmp_path / "csv")
    assert header == summary_df.columns
    dates = [line[header.index("obs_date")] for line in lines]
    assert dates == sorted(dates)
    expected_names = [
        [station, name or ""]
        for station, name in values(summary_df, "station_id", "neighborhood")
    ]
    assert sorted(line[:2] for line in lines) == sorted(expected_names)


def test_wind_rose_csv_is_indexed_in_key_order(spark, awkward_source, tmp_path):
    wind_rose_df = reports.wind_rose(
        spark, awkward_source, output=str(tmp_path / "csv")
    )
    header, lines = read_csv_export(tmp_path / "csv")
    assert header == ["", *wind_rose_df.columns]
    indexed_rows = enumerate(values(wind_rose_df))
    assert lines == [
        ["" if v is None else str(v) for v in (n, *row)] for n, row in indexed_rows
    ]


def test_storm_bounds_are_inclusive_and_accept_datetime_tuples(spark, tmp_path):
    rows = [
        reading(make_timestamp("2023-09-03 00:30", s), precipitation_total=9 - s)
        for s in range(-1, 3)
    ]
    bounds = {"start": (2023, 9, 3, 0, 30, 0), "end": (2023, 9, 3, 0, 30, 1)}
    source = write_source(tmp_path, measurements=rows)
    reports.storm_daily_extremes(spark, source, output=str(tmp_path / "csv"), **bounds)
    assert read_csv_export(tmp_path / "csv") == (
        ["station_id", "obs_day", "obs_time_local", "recorded_data", "parameter"],
        [["A", "2023-09-03", "2023-09-03 00:30:01", "9.0", "Total Rainfall"]],
    )


def test_restart_writes_only_incomplete_reports(
    spark, awkward_source, tmp_path, monkeypatch
):
    def build_failing_report(*_, **__):
        return spark.range(0, 8, 1, 8).selectExpr(
            "assert_true(id < 7, 'disk full') IS NULL AS ok"
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(reports, "rain_training_set", build_failing_report)
        reports.run_all_reports(spark, awkward_source, output=str(tmp_path))
    assert not (tmp_path / "rain_training_set").exists()
    completed_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("[!_]*/part-*")
    }
    assert {path.parent.name for path in completed_mtimes} >= {
        "wind_rose",
        "storm_daily_extremes",
    }

    run_summary_df = reports.run_all_reports(
        spark, awkward_source, output=str(tmp_path)
    )
    assert_same_rows(
        run_summary_df, get_expected_result(awkward_source, "run_all_reports")
    )
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in completed_mtimes.items()
    )
    training_df = spark.read.parquet(str(tmp_path / "rain_training_set"))
    assert_same_rows(
        training_df, get_expected_result(awkward_source, "rain_training_set")
    )
    with pytest.raises(ValueError, match="other parameters"):
        reports.run_all_reports(
            spark, awkward_source, output=str(tmp_path), wind_days=7
        )


@pytest.mark.parametrize(
    "parameters",
    [
        {"wind_days": -1},
        {"start": (2023, 2, 30, 0, 0, 0)},
        {"start": "2024-01-01 00:00:00"},
    ],
)
def test_invalid_parameters_fail_before_any_write(
    spark, empty_source, tmp_path, parameters
):
    with pytest.raises(ValueError):
        reports.run_all_reports(
            spark, empty_source, output=str(tmp_path / "out"), **parameters
        )
    assert not list(tmp_path.iterdir())


def test_missing_column_fails_before_any_write(spark, tmp_path):
    source = write_source(tmp_path / "source")
    (file,) = (tmp_path / "source/stations.parquet").iterdir()
    pq.write_table(make_arrow_table("stations", []).drop_columns("country"), file)
    with pytest.raises(ValueError, match="stations: country is missing"):
        reports.run_all_reports(spark, source, output=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
