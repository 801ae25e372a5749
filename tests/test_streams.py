"""Tests that streaming jobs match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from isohyet import settings
from isohyet.cli import discover_jobs
from isohyet.plans import live, steps
from isohyet.plans.sql import list_sql_jobs
from isohyet.sources.batch_store import BatchStore
from isohyet.sources.tables import read_table
from isohyet.streaming import arrivals, runner
from tests import awkward
from tests.building import add_file, make_timestamp, make_response_body, reading, values
from tests.comparing import (
    to_arrow_table,
    assert_same_rows,
    get_expected_result,
    run_duckdb_query,
)

STREAMED_TABLES = ("measurements", "history_payloads", "current_payloads")
NOON = "2023-09-01 12:00"


def run_in_batches(spark, base_dir: Path, job: str, num_batches: int = 3):
    """Randomly split the edge-case rows into batches and restart the job after each batch arrives."""
    rng, tables = random.Random(job), awkward.tables()
    for table, rows in tables.items():
        if table not in STREAMED_TABLES:
            add_file(base_dir / "source", table, rows)
    weights = [4**-n for n in range(num_batches)]
    assignments = {
        t: rng.choices(range(num_batches), weights, k=len(tables[t]))
        for t in STREAMED_TABLES
    }
    for batch_id in range(num_batches):
        for table in STREAMED_TABLES:
            rows = [
                row
                for row, assigned_batch in zip(tables[table], assignments[table])
                if assigned_batch == batch_id
            ]
            add_file(base_dir / "source", table, rows)
        result_df = discover_jobs()[job](
            spark, str(base_dir / "source"), output=str(base_dir / "output")
        )
    return to_arrow_table(result_df)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends one measurements file to the source, runs a job and returns its result."""
    ids = iter(range(1, 10_000))

    def append_and_run(job, rows):
        add_file(
            tmp_path / "source",
            "measurements",
            [{"id": next(ids), **row} for row in rows],
        )
        return job(spark, str(tmp_path / "source"), output=str(tmp_path / "output"))

    return append_and_run


@pytest.mark.parametrize(
    "job", [job for job in list_sql_jobs() if job.startswith("stream_")]
)
def test_stream_matches_batch_result_with_late_rows_and_restarts(
    slicing_spark, awkward_source, tmp_path_factory, overlapped, job
):
    base_dir = tmp_path_factory.getbasetemp()
    result = overlapped(lambda job: run_in_batches(slicing_spark, base_dir / job, job))
    assert_same_rows(result, get_expected_result(awkward_source, job))


def test_deduplication_keeps_one_unmodified_row_per_key(
    spark, awkward_source, tmp_path
):
    result = run_in_batches(spark, tmp_path, "stream_unique_readings")
    expected_keys = run_duckdb_query(
        awkward_source, "SELECT DISTINCT station_id, obs_time_local FROM observations"
    )
    assert_same_rows(result.select(expected_keys.column_names), expected_keys)
    source_rows_query = f"SELECT {', '.join(result.column_names)} FROM observations SEMI JOIN result USING (id)"
    assert_same_rows(
        result, run_duckdb_query(awkward_source, source_rows_query, result=result)
    )


def test_duplicate_does_not_overwrite_emitted_reading(deliver):
    deliver(live.stream_unique_readings, [reading(NOON, temperature_avg=30)])
    result_df = deliver(
        live.stream_unique_readings, [reading(NOON, temperature_avg=99)]
    )
    assert values(result_df, "id", "temperature_avg") == [(1, 30)]


def test_late_row_merges_sessions(deliver):
    separate_df = deliver(
        live.stream_online_sessions, [reading(NOON), reading(make_timestamp(NOON, 900))]
    )
    assert separate_df.count() == 2
    merged_df = deliver(live.stream_online_sessions, [reading(make_timestamp(NOON, 1))])
    assert values(merged_df, "start_time", "end_time", "readings") == [
        (make_timestamp(NOON), make_timestamp(NOON, 900), 3)
    ]


def test_late_row_shifts_and_retracts_alerts(deliver):
    def make_rain_readings(*minutes):
        return [
            reading(make_timestamp(NOON, 60 * m), precipitation_rate=5) for m in minutes
        ]

    before_df = deliver(live.stream_rain_alerts, make_rain_readings(0, 40, 60, 110))
    assert values(before_df, "alert_time", "suppressed") == [
        (make_timestamp(NOON), 1),
        (make_timestamp(NOON, 3600), 1),
    ]
    after_df = deliver(live.stream_rain_alerts, make_rain_readings(-20))
    expected = [
        (make_timestamp(NOON, -1200), 1),
        (make_timestamp(NOON, 2400), 1),
        (make_timestamp(NOON, 6600), 0),
    ]
    assert values(after_df, "alert_time", "suppressed") == expected


def test_late_row_relabels_only_neighboring_rows_across_outages(
    spark, deliver, tmp_path
):
    weekly_rows = [
        reading(make_timestamp(NOON, week * 7 * 86400), precipitation_rate=0)
        for week in range(30)
    ]
    deliver(live.stream_rain_labels, weekly_rows)
    result_df = deliver(
        live.stream_rain_labels,
        [reading(make_timestamp(NOON, 100 * 86400), precipitation_rate=9)],
    )
    assert_same_rows(
        result_df, get_expected_result(tmp_path / "source", "stream_rain_labels")
    )
    rewritten_df = spark.read.parquet(str(tmp_path / "output/batch=1/labels"))
    assert [row_id for (row_id,) in values(rewritten_df, "id")] == [
        10,
        11,
        12,
        13,
        14,
        15,
        16,
        31,
    ]


def test_late_measurement_confirms_rain_report(deliver, tmp_path):
    rain_report = {
        "stationID": "A",
        "obsTimeLocal": f"{make_timestamp(NOON)}",
        "metric": {"precipRate": 4},
    }
    add_file(
        tmp_path / "source",
        "current_payloads",
        [{"body": make_response_body(rain_report)}],
    )
    job = live.stream_confirm_rain_reports
    unmatched_df = deliver(
        job, [reading(make_timestamp(NOON, 301), precipitation_rate=9)]
    )
    assert values(unmatched_df, "matches", "confirmed") == [(0, None)]
    matched_df = deliver(
        job, [reading(make_timestamp(NOON, -300), precipitation_rate=2.5)]
    )
    assert values(matched_df, "matches", "confirmed") == [(1, True)]


@pytest.mark.parametrize("job", ["stream_wind_rose", "stream_daily_extremes"])
@pytest.mark.parametrize("committed", [False, True])
def test_output_is_exactly_once_despite_crash_before_or_after_commit(
    spark, tmp_path, monkeypatch, job, committed
):
    session = spark.newSession()
    session.conf.set(settings.STREAM_FILES_PER_BATCH.key, 1)
    session.conf.set(settings.MAX_STORE_BATCHES.key, 1)
    source = tmp_path / "source"
    output = str(tmp_path / "output")
    add_file(source, "neighborhood_names", [])
    for n in (1, 2):
        add_file(
            source,
            "measurements",
            [reading(make_timestamp(NOON, n), id=n, wind_gust_avg=n)],
        )
    original_commit = BatchStore.commit

    def crash_on_commit(store, changes, batch):
        if committed:
            original_commit(store, changes, batch)
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost the cluster"
    ):
        patch.setattr(BatchStore, "commit", crash_on_commit)
        discover_jobs()[job](session, str(source), output=output)
    assert_same_rows(
        discover_jobs()[job](session, str(source), output=output),
        get_expected_result(source, job),
    )


def test_stream_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(settings.STREAM_INTERVAL.key, "100 milliseconds")
    source = tmp_path / "source"
    output = tmp_path / "output"
    (source / "measurements.parquet").mkdir(parents=True)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            live.stream_daily_extremes, session, str(source), output=str(output)
        )
        try:
            for batch_id in (0, 1):
                add_file(
                    source,
                    "measurements",
                    [reading(NOON, id=batch_id, temperature_avg=30 + batch_id)],
                )
                deadline = time.monotonic() + 60
                while (
                    not (output / f"batch={batch_id}").exists()
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.1)
        finally:
            for stream in session.streams.active:
                stream.processAllAvailable()
                stream.stop()
    assert values(future.result(), "max_temp") == [(31,)]


def test_stream_rejects_store_written_by_another_job(deliver, tmp_path):
    (tmp_path / "output/batch=7").mkdir(parents=True)
    with pytest.raises(ValueError, match="no record of which files"):
        deliver(live.stream_online_sessions, [reading(NOON)])


def test_history_stream_ingests_landing_files_and_quarantines_bad_payloads(
    spark, awkward_source, tmp_path
):
    landing = str(tmp_path / "landing")
    output = str(tmp_path / "output")
    read_table(spark, awkward_source, "history_payloads").write.json(landing)
    result_df = live.stream_ingest_history(
        spark, awkward_source, landing=landing, output=output
    )
    assert_same_rows(
        result_df, get_expected_result(awkward_source, "stream_ingest_history")
    )
    quarantined_df = BatchStore(spark, output).read(arrivals.BAD_PAYLOADS)
    bad_payloads_query = "SELECT payload_id, body, reason FROM judged_payloads WHERE source = 'history' AND reason > ''"
    assert_same_rows(
        quarantined_df.select("payload_id", "body", "reason"),
        run_duckdb_query(awkward_source, bad_payloads_query),
    )


def test_stream_matches_batch_result_on_raw_responses(spark, tmp_path):
    landing = str(tmp_path / "landing")
    output = str(tmp_path / "output")
    multiline_json = make_response_body({"stationID": "007"}, {"lat": 1}).replace(
        ",", ",\n"
    )
    for day, body in enumerate([multiline_json, "<html>\nBusy"], 1):
        path = Path(landing, f"station_id=007/date_key=2023070{day}/response.json")
        path.parent.mkdir(parents=True)
        path.write_text(body)
        result_df = live.stream_ingest_history(
            spark, "", landing=landing, output=output
        )
    assert result_df.count() == 2
    assert_same_rows(
        result_df, steps.read_history(spark, "", landing=landing).drop("fetched_at")
    )
    quarantined_df = BatchStore(spark, output).read(arrivals.BAD_PAYLOADS)
    assert values(quarantined_df, "station_id", "date_key", "reason") == [
        ("007", "20230702", "not_json")
    ]


@pytest.mark.parametrize(
    "job",
    [
        "stream_unique_readings",
        "stream_daily_extremes",
        "stream_sliding_conditions",
        "stream_rain_labels",
        "stream_confirm_rain_reports",
    ],
)
def test_micro_batch_reads_only_affected_date_partitions(
    deliver, tmp_path, monkeypatch, job
):
    def make_rain_readings(days, offsets):
        return [
            reading(make_timestamp(NOON, day * 86400 + offset), precipitation_rate=3)
            for day in days
            for offset in offsets
        ]

    history_rows = make_rain_readings(
        [-40, -39, -30, -20, -10, -1, 0], range(0, 3000, 300)
    )
    rain_report = {"stationID": "A", "metric": {"precipRate": 4}}
    body = make_response_body(
        *(
            {**rain_report, "obsTimeLocal": str(row["obs_time_local"])}
            for row in history_rows
        )
    )
    add_file(tmp_path / "source", "current_payloads", [{"body": body}])
    deliver(discover_jobs()[job], history_rows)
    original_read = BatchStore.read
    scanned_dates = set()

    def spy_read(*args, **kwargs):
        df = original_read(*args, **kwargs)
        scanned_dates.update(
            re.findall(r"=2023-(\d\d-\d\d)/", " ".join(df.inputFiles()))
        )
        return df

    with monkeypatch.context() as patch:
        patch.setattr(BatchStore, "read", spy_read)
        patch.setattr(live, "run", lambda *args: (runner.run(*args), patch.undo()))
        deliver(discover_jobs()[job], make_rain_readings([-40, 0], [7]))
    assert {"07-23", "09-01"} <= scanned_dates <= {"07-23", "07-24", "08-31", "09-01"}
