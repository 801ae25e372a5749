"""Tests for maintenance job outputs, failure recovery and idempotency."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from isohyet.plans import upkeep
from isohyet.sources import archive
from isohyet.sources.batch_store import BatchStore
from isohyet.sources.tables import read_table
from tests import awkward
from tests.building import add_file, make_response_body, reading, values, write_source
from tests.comparing import assert_same_rows, get_expected_result, run_duckdb_query


def test_clean_and_quarantined_rows_add_up_to_the_input(
    spark, awkward_source, tmp_path
):
    violations_df = upkeep.validate_measurements(
        spark, awkward_source, output=str(tmp_path / "out")
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    measurements_df = read_table(spark, awkward_source, "measurements")
    assert_same_rows(output_df.drop("broken_rules", "verdict"), measurements_df)
    quarantined_df = output_df.where("verdict = 'quarantined'")
    assert_same_rows(quarantined_df.select("id"), violations_df.select("id").distinct())


def test_deduplication_preserves_full_rows_and_is_idempotent(
    spark, awkward_source, tmp_path
):
    output = str(tmp_path / "measurements.parquet")
    first_run_df = upkeep.dedupe_measurements(spark, awkward_source, output=output)
    dedupe_sql = """SELECT * FROM observations
        QUALIFY id = max(id) OVER (PARTITION BY station_id, obs_time_local)"""
    assert_same_rows(
        read_table(spark, str(tmp_path), "measurements"),
        run_duckdb_query(awkward_source, dedupe_sql),
    )
    rerun_df = upkeep.dedupe_measurements(spark, str(tmp_path))
    assert_same_rows(
        rerun_df.select("kept_id", "copies"),
        first_run_df.selectExpr("kept_id", "1L AS copies"),
    )


def test_measurement_upsert_preserves_data_on_failure_and_is_idempotent(
    spark, awkward_source, tmp_path, monkeypatch
):
    store = BatchStore(spark, str(tmp_path))

    def fail_while_writing(incoming, *_):
        return incoming.withColumn("action", F.raise_error("disk full").cast("string"))

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(upkeep.merging, "with_action", fail_while_writing)
        upkeep.upsert_measurements(spark, awkward_source, output=store.path)
    keys = run_duckdb_query(
        awkward_source, "SELECT DISTINCT station_id, obs_time_local FROM observations"
    )
    assert_same_rows(
        store.read(upkeep.MERGED_MEASUREMENTS).select(keys.column_names), keys
    )

    for _ in range(2):
        merged_df = upkeep.upsert_measurements(spark, awkward_source, output=store.path)
        assert_same_rows(
            merged_df, get_expected_result(awkward_source, "upsert_measurements")
        )
    null_key_filter = "WHERE station_id IS NULL OR obs_time_local IS NULL"
    quarantine_queries = {
        upkeep.KEYLESS_MEASUREMENTS: f"SELECT id FROM measurements {null_key_filter}",
        upkeep.KEYLESS_ELEMENTS: f"SELECT payload_id, obs_position FROM history_rows {null_key_filter}",
        upkeep.BAD_PAYLOADS: """SELECT payload_id, body FROM judged_payloads
            WHERE source = 'history' AND reason IS NOT NULL""",
    }
    for table, sql in quarantine_queries.items():
        expected = run_duckdb_query(awkward_source, sql)
        assert_same_rows(store.read(table).select(expected.column_names), expected)


def test_appending_measurements_keeps_ids_unique_and_is_idempotent(spark, tmp_path):
    source = write_source(tmp_path, **awkward.tables())
    initial_count = read_table(spark, source, "measurements").count()
    appended_count = upkeep.new_measurements(spark, source, append=True).count()
    assert (
        appended_count > 0
        and upkeep.new_measurements(spark, source, append=True).count() == 0
    )
    ids_df = read_table(spark, source, "measurements").select("id")
    assert ids_df.count() == ids_df.distinct().count() == initial_count + appended_count


def test_station_upsert_is_idempotent(spark, awkward_source, tmp_path):
    upkeep.upsert_stations(spark, awkward_source, output=str(tmp_path))
    rerun_df = upkeep.upsert_stations(spark, awkward_source, output=str(tmp_path))
    assert_same_rows(rerun_df, get_expected_result(awkward_source, "upsert_stations"))


def test_subsequent_upsert_applies_new_measurements_without_overwriting_payload_rows(
    spark, tmp_path
):
    payload_observation = {
        "stationID": "A",
        "obsTimeLocal": "2023-07-03 00:00:00",
        "uvHigh": 9,
    }
    source = write_source(
        tmp_path / "source",
        measurements=[reading("2023-07-01", uv_high=1), reading(None)],
        history_payloads=[{"body": make_response_body(payload_observation)}],
    )
    store = BatchStore(spark, str(tmp_path / "merged"))
    upkeep.upsert_measurements(spark, source, output=store.path)
    new_readings = [
        reading(f"2023-07-0{day}", id=10 + day, uv_high=2) for day in (1, 2, 3)
    ]
    add_file(source, "measurements", [*new_readings, reading(None, id=20)])
    merged_df = upkeep.upsert_measurements(spark, source, output=store.path)
    assert_same_rows(merged_df, get_expected_result(source, "upsert_measurements"))
    assert values(merged_df, "uv_high", "action") == [
        (2, "kept"),
        (2, "kept"),
        (9, "replaced"),
    ]
    assert values(store.read(upkeep.KEYLESS_MEASUREMENTS), "id") == [(2,), (20,)]


def test_subsequent_upsert_includes_newly_registered_stations(spark, tmp_path):
    payloads = [{"body": make_response_body({"stationID": "C", "lat": 1, "lon": 2})}]
    source = write_source(
        tmp_path / "source", stations=[{"station_id": "A"}], current_payloads=payloads
    )
    upkeep.upsert_stations(spark, source, output=str(tmp_path / "register"))
    add_file(
        source,
        "stations",
        [{"station_id": station, "country": "XA"} for station in "ABC"],
    )
    stations_df = upkeep.upsert_stations(
        spark, source, output=str(tmp_path / "register")
    )
    assert_same_rows(stations_df, get_expected_result(source, "upsert_stations"))


def test_refresh_applies_each_load_once_and_rewrites_only_affected_dates(
    spark, tmp_path
):
    daily_readings = [
        reading(f"2023-07-0{day}", temperature_avg=20 + day) for day in (1, 2, 3)
    ]
    source = write_source(tmp_path / "source", measurements=daily_readings)
    output = tmp_path / "stats"
    upkeep.refresh_daily_stats(spark, source, output=str(output), loads=1)
    add_file(
        source, "measurements", [reading("2023-07-01 09:00", id=50, temperature_avg=30)]
    )
    for _ in range(2):
        daily_stats_df = upkeep.refresh_daily_stats(
            spark, source, output=str(output), loads=1
        )
        assert_same_rows(
            daily_stats_df, get_expected_result(source, "refresh_daily_stats")
        )
    assert sorted(path.name for path in output.glob("batch=*")) == [
        "batch=3",
        "batch=50",
    ]
    rewritten_df = spark.read.parquet(str(output / "batch=50/daily_temperatures"))
    assert values(rewritten_df, "obs_date", "readings", "avg_temp") == [
        (date(2023, 7, 1), 2, 25.5)
    ]


def test_rearchiving_overwrites_only_dates_in_range(spark, tmp_path):
    timestamps = [
        None,
        "2023-09-02 23:59",
        "2023-09-03 00:30",
        "2023-09-04",
        "2023-09-05",
    ]
    first_source = write_source(
        tmp_path / "first", measurements=map(reading, timestamps)
    )
    second_source = write_source(
        tmp_path / "second",
        measurements=[reading(timestamps[i], id=10 + i) for i in (0, 1, 2, 4)],
    )
    output = str(tmp_path / "archive")
    upkeep.archive_measurements(spark, first_source, output=output)
    archived_df = archive.read_archive(spark, output).drop("obs_date")
    assert_same_rows(archived_df, read_table(spark, first_source, "measurements"))

    date_range = {"start": date(2023, 9, 3), "end": date(2023, 9, 4)}
    summary_df = upkeep.archive_measurements(
        spark, second_source, output=output, **date_range
    )
    assert [max_id for _, max_id in values(summary_df, "obs_date", "max_id")] == [
        1,
        2,
        12,
        5,
    ]
    summary_df = upkeep.archive_measurements(spark, second_source, output=output)
    assert_same_rows(
        summary_df, get_expected_result(second_source, "archive_measurements")
    )


def test_archive_is_not_published_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    source = write_source(tmp_path / "source", measurements=[reading("2023-07-01")] * 3)
    original_read_archive = archive.read_archive
    monkeypatch.setattr(
        archive,
        "read_archive",
        lambda *args: original_read_archive(*args).where("id > 1"),
    )
    with pytest.raises(archive.ArchiveMismatch, match="2023-07-01 is off by -1"):
        upkeep.archive_measurements(spark, source, output=str(tmp_path / "archive"))
    assert not (tmp_path / "archive").exists()
