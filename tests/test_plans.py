"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from isohyet.cli import discover_jobs
from isohyet.operators import labels, rainfall, storms, temperature, versions, wind
from isohyet.operators.filters import in_time_range
from isohyet.operators.proximity import station_positions
from isohyet.sources.tables import read_observations, read_table
from tests.comparing import assert_same_rows, get_expected_result


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_scan_pushes_down_station_and_time_filters_and_prunes_columns(
    spark, sample_source, plan_of
):
    df = read_observations(spark, sample_source, ["A", "B"])
    plan = plan_of(
        storms.daily_extremes(df.where(in_time_range("2023-07-22", "2023-08-03")))
    )
    assert (
        "In(station_id, [A,B])" in plan and "GreaterThanOrEqual(obs_time_local," in plan
    )
    assert "humidity" not in plan
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 1)


def test_wind_lookback_uses_single_scan_and_no_join(spark, sample_source, plan_of):
    plan = plan_of(
        wind.station_bin_counts(read_observations(spark, sample_source), days=28)
    )
    assert count_plan_nodes(plan, "Scan parquet") == 1 and "Join" not in plan


def test_temperature_lookback_filters_before_any_sort_or_shuffle(
    spark, sample_source, plan_of
):
    plan = plan_of(
        temperature.daily_stats(read_observations(spark, sample_source), days=28),
        "simple",
    )
    above_join, below_join = plan.split("BroadcastHashJoin")
    assert "Aggregate" in above_join and not re.search(
        "Aggregate|Sort|Exchange hash", below_join
    )


@pytest.mark.parametrize(
    "job, pushed",
    [
        ("filter_non_calm", "GreaterThan(wind_gust_avg,0.0)"),
        ("rain_events", "GreaterThanOrEqual(precipitation_rate,2.5)"),
        ("storm_rainfall_totals", "LessThan(obs_time_local,2023-"),
        ("storm_station_ranking", "LessThan(obs_time_local,2023-"),
        ("filter_label_on_date", "LessThan(obs_time_local,2023-09-29"),
    ],
)
def test_job_filter_is_pushed_down_to_scan(
    spark, sample_source, plan_of, monkeypatch, job, pushed
):
    for module in (labels, storms):
        monkeypatch.setattr(module, "cut_lineage", lambda df: df)
    assert pushed in plan_of(discover_jobs()[job](spark, sample_source))


def test_rain_onset_join_is_salted_for_skewed_grid_cells(spark, sample_source, plan_of):
    positions_df = station_positions(read_table(spark, sample_source, "stations"))
    pairs_df = rainfall.find_leading_stations(
        read_observations(spark, sample_source), positions_df, followers_per_part=1
    )
    assert re.search(
        r"hashpartitioning\(cube#\w+, period#\w+, part#", plan_of(pairs_df)
    )
    assert_same_rows(pairs_df, get_expected_result(sample_source, "rain_lead_stations"))


def test_hourly_neighbor_check_does_not_compute_distances(
    spark, sample_source, plan_of
):
    plan = plan_of(discover_jobs()["neighbor_temperature_check"](spark, sample_source))
    assert "SQRT" not in plan and re.search(
        r"hashpartitioning\(level#\w+, box#\w+, hour_start#", plan
    )


def test_max_row_per_group_applies_partial_limit_before_shuffle(
    spark, sample_source, plan_of
):
    df = versions.max_row_per_group(
        read_observations(spark, sample_source), ["station_id"], "id"
    )
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_of(df, "simple")
    )


@pytest.mark.parametrize(
    "job, shuffles",
    [
        ("rain_training_set", 1),
        ("rain_within_labels", 1),
        ("conditions_at_peak_gust", 1),
        ("station_diurnal_fit", 1),
        ("hourly_rainfall", 2),
        ("heat_index_exposure", 2),
        ("five_minute_grid", 2),
        ("temperature_spikes", 2),
        ("rain_events", 2),
        ("daily_completeness", 2),
        ("diurnal_temperature_cycle", 2),
    ],
)
def test_job_uses_single_scan_expected_shuffles_and_no_python_udfs(
    spark, sample_source, plan_of, job, shuffles
):
    plan = plan_of(discover_jobs()[job](spark, sample_source))
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, shuffles)
    assert not re.search("Python|Pandas|SinglePartition|Join", plan)


def test_as_of_join_merges_both_sides_in_one_shuffle(spark, sample_source, plan_of):
    plan = plan_of(discover_jobs()["half_hour_tendencies"](spark, sample_source))
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (2, 1) and "Join" not in plan


@pytest.mark.parametrize(
    "limit, join", [("10KB", "SortMergeJoin"), ("1m", "BroadcastHashJoin")]
)
def test_summary_is_broadcast_only_below_threshold(
    spark, sample_source, plan_of, limit, join
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    df = discover_jobs()["rows_at_daily_minimum"](session, sample_source)
    assert count_plan_nodes(plan_of(df), join) == 1
    assert_same_rows(df, get_expected_result(sample_source, "rows_at_daily_minimum"))


def test_payload_body_is_parsed_once(spark, sample_source, plan_of):
    plan = plan_of(discover_jobs()["read_history"](spark, sample_source))
    assert plan.count("from_json(StructField(flawed,") == 1
