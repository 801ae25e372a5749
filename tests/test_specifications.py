"""Tests that compare each job's output with its reference SQL."""

from __future__ import annotations

from datetime import date

import pyarrow.compute as pc
import pytest

from isohyet.cli import discover_jobs
from isohyet.plans.sql import list_sql_jobs
from tests.comparing import to_arrow_table, assert_same_rows, get_expected_result

# Jobs that are approximate or have more than one valid result. Other test files check their quality.
NON_EXACT_JOBS = {
    "approx_rainfall_rarity",
    "approx_reading_percentiles",
    "approx_reporting_counts",
    "approx_rolling_gust_percentile",
    "qc_failure_model",
    "rain_nowcast_model",
    "solar_radiation_estimate",
    "station_temperature_bias",
    "storm_track_estimate",
    "stream_rain_scoring",
    "stream_unique_readings",
    "temperature_forecast_model",
    "thunderstorm_forecast",
    "weather_day_types",
}


@pytest.mark.parametrize("job", list_sql_jobs())
def test_matches_reference_sql_on_sample_data(spark, sample_source, overlapped, job):
    result = overlapped(
        lambda job: to_arrow_table(discover_jobs()[job](spark, sample_source))
    )
    assert_same_rows(result, get_expected_result(sample_source, job))


@pytest.mark.parametrize("job", list_sql_jobs())
def test_matches_reference_sql_on_edge_cases(
    slicing_spark, awkward_source, overlapped, job
):
    result = overlapped(
        lambda job: to_arrow_table(discover_jobs()[job](slicing_spark, awkward_source))
    )
    assert result.num_rows > 0
    assert_same_rows(result, get_expected_result(awkward_source, job))


@pytest.mark.parametrize(
    "job, order",
    [
        ("sort_by_time", ["obs_time_local", "id"]),
        (
            "sorted_wind_counts",
            ["cleaned_neighborhood", "obs_date_local", "avg_wind_dir_bin"],
        ),
        ("first_rows", ["obs_time_local", "id"]),
        ("last_rows", ["obs_time_local", "id"]),
    ],
)
def test_rows_are_sorted_with_nulls_first(spark, awkward_source, job, order):
    sort_keys = to_arrow_table(discover_jobs()[job](spark, awkward_source)).select(
        order
    )
    assert sort_keys.equals(
        sort_keys.sort_by(
            [(name, "ascending") for name in order], null_placement="at_start"
        )
    )
    assert (
        job != "sorted_wind_counts"
        or sort_keys[0].null_count
        and sort_keys[2].null_count
    )


@pytest.mark.parametrize(
    "job, column",
    [("daily_temperature_summary", "obs_date"), ("wind_rose", "obs_date_local")],
)
def test_since_filter_excludes_only_earlier_dates(spark, sample_source, job, column):
    unfiltered = get_expected_result(sample_source, job)
    expected = unfiltered.filter(pc.field(column) >= date(2023, 9, 25))
    assert 0 < expected.num_rows < unfiltered.num_rows
    assert_same_rows(
        discover_jobs()[job](spark, sample_source, since="2023-09-25"), expected
    )


# Job name -> (non-default parameters, matching text replacements in its reference SQL).
VARIATIONS = {
    "daily_temperature_summary": ({"days": 0}, {"age <= 28": "age <= 0"}),
    "wind_rose": (
        {"days": 1, "width": 45},
        {"<= 56": "<= 1", "/ 10)::BIGINT * 10": "/ 45)::BIGINT * 45"},
    ),
    "storm_daily_extremes": (
        {"include_pressure": True},
        {"<> 'Minimum Pressure'": "<> ''"},
    ),
    "rain_training_set": ({"threshold": 2.6}, {">= 2.5": ">= 2.6"}),
    "cadence_flag": ({"low": 1, "high": 299}, {"240 AND 300": "1 AND 299"}),
    "future_rain_rate": (
        {"steps": [4]},
        {"_10, target_rate_20, target_rate_30 ": "_20 "},
    ),
    "rain_ahead_labels": (
        {"steps": [2, 4, 7], "threshold": 2.6, "low": 1},
        {
            ">= 2.5": ">= 2.6",
            "240 AND": "1 AND",
            ", 6)": ", 7)",
            "_30_minutes": "_35_minutes",
        },
    ),
    "rain_label_day_audit": ({"day": date(2023, 9, 3)}, {"2023-09-28": "2023-09-03"}),
    "refresh_daily_stats": ({"loads": 7}, {}),
    "resume_backfill": ({"days_per_step": 400}, {}),
    "conditions_at_peak_gust": ({"reading": "uv_high"}, {"wind_gust_avg": "uv_high"}),
    "pressure_falls": ({"hours": 5}, {"3 HOUR": "5 HOUR"}),
    "peak_rainfall_durations": ({"minutes": [5, 4000]}, {"60, 180, 1440": "5, 4000"}),
    "station_outages": ({"max_gap_seconds": 899}, {"> 1800": "> 899"}),
    "clipped_temperature_stats": ({"deviations": 1.5}, {"> 3 *": "> 1.5 *"}),
    "filled_temperature_map": (
        {"rings": 1},
        {"step < 3": "step < 1", "step = 3": "step = 1"},
    ),
    "nearest_stations": (
        {"count": 14, "max_km": 4},
        {"<= 3": "<= 14", "25000": "4000"},
    ),
    "station_networks": ({"link_km": 0.7}, {"km <= 5": "km <= 0.7"}),
    "neighbor_temperature_check": ({"max_km": 5}, {"km <= 10": "km <= 5"}),
    "rain_lead_stations": ({"max_km": 30_000}, {"km <= 15": "km <= 30000"}),
}


@pytest.mark.parametrize("job", VARIATIONS)
def test_matches_reference_sql_with_non_default_parameters(
    spark, awkward_source, overlapped, job
):
    result = overlapped(
        lambda job: to_arrow_table(
            discover_jobs()[job](spark, awkward_source, **VARIATIONS[job][0])
        )
    )
    assert result.num_rows > 0
    assert_same_rows(
        result, get_expected_result(awkward_source, job, VARIATIONS[job][1])
    )
