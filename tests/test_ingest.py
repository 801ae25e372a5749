"""Tests for the ingest jobs' outputs, reports and idempotent reruns."""

from __future__ import annotations

import json
import os
import random
from datetime import UTC, date, datetime

import pytest

from isohyet.operators import observation_files, payloads
from isohyet.plans import ingest, steps
from isohyet.schema import OBSERVATION_COLUMNS
from isohyet.sources.batch_store import BatchStore
from isohyet.sources.tables import read_table
from tests.building import (
    add_file,
    make_timestamp,
    make_response_body,
    make_dataframe,
    values,
    write_source,
)
from tests.comparing import (
    assert_same_rows,
    read_csv_export,
    get_expected_result,
    run_duckdb_query,
)

FETCHED_AT = datetime(2023, 10, 1, tzinfo=UTC)


def make_history_payload(date_key: str, body: str, **overrides) -> dict:
    return {
        "station_id": "A",
        "date_key": date_key,
        "fetched_at": FETCHED_AT,
        "body": body,
        **overrides,
    }


def make_temperature_body(*temperatures: float) -> str:
    return make_response_body(
        *({"stationID": "A", "metric": {"tempAvg": t}} for t in temperatures)
    )


def test_malformed_body_validation_matches_strict_json_parser(spark):
    # These bodies are corrupted on purpose: one synthetic payload, truncated and randomly mutated.
    valid_body = '{"observations":[{"lat":1.5,"metric":{"t":-1e2,"x":[1,{"y":null}]}},{"s":"--"}],"n":true}'
    rng = random.Random(5)
    bodies = {valid_body[:length] for length in range(len(valid_body) + 1)}
    while len(bodies) < 5000:
        chars = list(valid_body)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(chars))
            chars[offset : offset + rng.choice([0, 1, 4])] = rng.choice(
                [*'{}[]",:\\ \nx1.', ""]
            )
        bodies.add("".join(chars))

    def get_expected_reason(body: str) -> str | None:
        try:
            document = json.loads(body)
        except ValueError:
            return "not_json" if body.strip() else "no_body"
        elements = document.get("observations") if isinstance(document, dict) else None
        is_valid = isinstance(elements, list) and all(
            isinstance(e, dict) for e in elements
        )
        return None if is_valid else "no_observations"

    validated_df = payloads.with_rejection_reason(
        make_dataframe(spark, "current_payloads", [{"body": b} for b in bodies])
    )
    assert dict(values(validated_df, "body", "reason")) == {
        body: get_expected_reason(body) for body in bodies
    }


def test_rejects_bodies_that_are_valid_json_only_when_wrapped(spark):
    # These bodies are corrupted on purpose.
    valid_body = make_response_body({"stationID": "A"})
    suffixes = [
        ',"x":1',
        ',"complete":true}<html>',
        ",{}",
        ",{}]}",
        '],"x":[1',
        "]}",
        "}",
        f",{valid_body}",
    ]
    rows = [
        {"body": body}
        for body in ('"a","b":2', *(valid_body + suffix for suffix in suffixes))
    ]
    validated_df = payloads.with_rejection_reason(
        make_dataframe(spark, "current_payloads", rows)
    )
    assert values(validated_df, "reason") == [("not_json",)] * len(rows)


def test_profile_fields_counts_nested_and_duplicate_fields_without_python(spark):
    nested = {"end": True, "none": {}}
    for _ in range(10):
        nested = {"a": nested}
    bodies = [
        make_response_body(nested, nested, {}),
        '{"observations":[{"n":"first","n":1,"x":null,"y":[{"z":1}]}]}',
    ]
    df = make_dataframe(spark, "current_payloads", [{"body": body} for body in bodies])
    profile_df = payloads.profile_fields(df.selectExpr("'current' AS source", "*"))
    assert values(profile_df, "field", "json_type", "occurrences", "payloads") == [
        ("a." * 10 + "end", "boolean", 2, 1),
        ("n", "number", 1, 1),
        ("x", "null", 1, 1),
        ("y", "array", 1, 1),
    ]


def test_read_history_supports_extra_fields(spark, tmp_path):
    body = make_response_body(
        {
            "tz": "Asia/Manila",
            "epoch": 2**60 + 1,
            "solar": True,
            "metric": {"soil": 2.5, "tempAvg": 30},
        },
        {"tz": 8, "epoch": "late", "solar": 1},
    )
    source = write_source(tmp_path, history_payloads=[{"body": body}])
    extra_fields = {
        "tz": "string",
        "epoch": "bigint",
        "solar": "boolean",
        "metric.soil": "double",
    }
    df = steps.read_history(spark, source, extra_fields=extra_fields)
    assert values(df, "tz", "epoch", "solar", "metric_soil", "temperature_avg") == [
        (None,) * 5,
        ("Asia/Manila", 2**60 + 1, True, 2.5, 30),
    ]
    with pytest.raises(ValueError, match="not extra"):
        steps.read_history(spark, source, extra_fields={"lat": "string"})


def test_only_requested_payloads_are_parsed(spark, tmp_path, monkeypatch):
    source = write_source(
        tmp_path / "source",
        backfill_requests=[
            {"station_id": "A", "start_date": "2023-07-01", "end_date": "2023-07-01"}
        ],
        history_payloads=[
            make_history_payload(f"2023070{day}", body)
            for day, body in enumerate(
                [make_response_body({}), make_response_body({}), "<html>"], 1
            )
        ],
    )
    original_parse = payloads.parse_history
    parsed_date_keys = []

    def parse_history_spy(df):
        parsed_date_keys.extend(values(df, "date_key"))
        return original_parse(df)

    monkeypatch.setattr(payloads, "parse_history", parse_history_spy)
    ingest.ingest_history(spark, source, output=str(tmp_path / "out"))
    assert parsed_date_keys == [("20230701",)]
    assert values(
        spark.read.parquet(str(tmp_path / "out/bad_payloads")), "date_key"
    ) == [("20230703",)]


def test_numeric_csv_fields_require_full_match(spark):
    fields = ["NaN ", "Infinity ", "78F ", "1d\t", "0x1p3", "-.5", "+2.", "1E2"]
    csv_text = "station_id,obs_time_local,uv_high\n" + "\n".join(
        f"A,2023-07-01 00:00:00,{f}" for f in fields
    )
    lines_df = observation_files.accepted_lines(
        make_dataframe(spark, "observation_files", [{"csv_text": csv_text}])
    )
    assert [uv for _, uv in values(lines_df, "line_no", "uv_high")] == [None] * 5 + [
        -0.5,
        2,
        100,
    ]


def test_shared_prefix_and_redelivered_files_each_load_once(spark, tmp_path):
    landing, delivered = tmp_path / "landing", []
    landing.mkdir()
    for names in (
        ["20230701_A", "7"],
        ["20230701_B", "20230701_C", "07"],
        ["20230701_A", "7"],
        [],
    ):
        for name in names:
            delivered.append(name)
            path = landing / f"{name}.csv"
            path.write_text(
                f"station_id,obs_time_local,uv_high\nA,2023-07-01 00:00:00,{len(delivered)}"
            )
            os.utime(path, (1_700_000_000 + len(delivered),) * 2)
        df = ingest.load_observation_files(
            spark, "", landing=str(landing), output=str(tmp_path / "out")
        )
        uv_by_file_id = dict(values(df, "file_id", "uv_high"))
        assert df.count() == len(delivered) and sorted(uv_by_file_id.values()) == list(
            range(1, len(delivered) + 1)
        )
    assert uv_by_file_id[7] == 2


def test_rejects_duplicate_file_ids(spark, tmp_path):
    for sender_id in (1, 2):
        path = tmp_path / f"landing/sender={sender_id}/7.csv"
        path.parent.mkdir(parents=True)
        path.write_text("station_id")
        os.utime(path, (1_700_000_000 + sender_id,) * 2)
    with pytest.raises(ValueError, match="the id 7"):
        ingest.load_observation_files(spark, "", landing=str(tmp_path / "landing"))


def test_type_mismatch_yields_null_without_dropping_row(spark):
    body = make_response_body(
        {
            "stationID": 7,
            "qcStatus": 1.0,
            "lat": "14.5",
            "metric": {"tempAvg": [1], "tempLow": 2},
        },
        {
            "stationID": "7",
            "qcStatus": 1.5,
            "lat": 14,
            "metric": "none",
            "obsTimeLocal": "2023",
        },
    )
    df = payloads.history_observations(
        make_dataframe(spark, "history_payloads", [{"body": body}])
    )
    columns = (
        "station_id",
        "qc_status",
        "latitude",
        "temperature_avg",
        "temperature_low",
    )
    assert values(df, *columns, "obs_time_local") == [
        (None, 1, None, None, 2, None),
        ("7", None, 14, None, None, None),
    ]


def test_history_from_response_logs_is_exported_per_request(
    spark, awkward_source, tmp_path
):
    landing = str(tmp_path / "landing")
    output = tmp_path / "output"
    read_table(spark, awkward_source, "history_payloads").write.json(landing)
    df = ingest.ingest_history(
        spark, awkward_source, landing=landing, output=str(output)
    )
    assert_same_rows(df, get_expected_result(awkward_source, "ingest_history"))

    header, lines = read_csv_export(output / "observations/request_id=1")
    assert header == ["", *OBSERVATION_COLUMNS]
    assert [int(line[0]) for line in lines] == list(
        range(df.where("request_id = 1").count())
    )
    report_queries = {
        "bad_payloads": """SELECT payload_id, reason FROM judged_payloads
            WHERE source = 'history' AND reason IS NOT NULL""",
        "unanswered_days": """SELECT request_id, obs_date FROM request_days
            ANTI JOIN chosen_payloads USING (station_id, date_key)""",
        "invalid_requests": """SELECT request_id FROM backfill_requests
            ANTI JOIN request_days USING (request_id)""",
    }
    for name, sql in report_queries.items():
        expected = run_duckdb_query(awkward_source, sql)
        assert_same_rows(
            spark.read.parquet(str(output / name)).select(expected.column_names),
            expected,
        )


def test_history_from_raw_response_files_is_filtered_by_station_and_date(
    spark, tmp_path
):
    responses = [
        ("007", "20230701", make_temperature_body(1)),
        ("007", "20230701", make_temperature_body(25, 26)),
        ("007", "20230701", "<html>Busy</html>"),
        ("007", "20230702", ""),
        ("007", "20230703", make_temperature_body(27)),
        ("007", "20230704", make_temperature_body(2)),
        ("7", "20230701", make_temperature_body(3)),
    ]
    for index, (station_id, date_key, body) in enumerate(responses):
        path = (
            tmp_path
            / f"landing/station_id={station_id}/date_key={date_key}/{index}.json"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
        os.utime(path, (1_700_000_000 + index,) * 2)
    df = ingest.ingest_history(
        spark,
        str(tmp_path),
        landing=str(tmp_path / "landing"),
        output=str(tmp_path / "output"),
        stations=["007"],
        start=date(2023, 7, 1),
        end=date(2023, 7, 3),
    )
    assert values(df, "row_index", "temperature_avg") == [(0, 25), (1, 26), (2, 27)]
    unanswered_df = spark.read.parquet(str(tmp_path / "output/unanswered_days"))
    assert values(unanswered_df, "date_key", "status") == [("20230702", "missing")]


def test_interrupted_backfill_resumes_and_retries_failed_and_missing_days(
    spark, tmp_path, monkeypatch
):
    source = write_source(
        tmp_path / "source",
        backfill_requests=[
            {"station_id": "A", "start_date": "2023-07-01", "end_date": "2023-07-04"}
        ],
        history_payloads=[
            make_history_payload("20230701", make_temperature_body(21, 22)),
            make_history_payload("20230702", "<html>"),
            make_history_payload("20230703", make_temperature_body(23)),
        ],
    )
    output = str(tmp_path / "output")
    original_commit = BatchStore.commit

    def read_state():
        store = BatchStore(spark, output)
        statuses = [
            status
            for _, status in values(store.read(ingest.LEDGER), "obs_date", "status")
        ]
        return statuses, [
            t for (t,) in values(store.read(ingest.OBSERVATIONS), "temperature_avg")
        ]

    def commit_then_interrupt(store, changes):
        original_commit(store, changes)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchStore, "commit", commit_then_interrupt)
        ingest.resume_backfill(spark, source, output=output, days_per_step=2)
    assert read_state() == (["loaded", "failed"], [21, 22])

    assert_same_rows(
        ingest.resume_backfill(spark, source, output=output),
        get_expected_result(source, "resume_backfill"),
    )
    assert read_state() == (["loaded", "failed", "loaded", "missing"], [21, 22, 23])

    refetched = [("20230701", [99]), ("20230702", [24]), ("20230704", [])]
    new_payloads = [
        make_history_payload(key, make_temperature_body(*temps), payload_id=int(key))
        for key, temps in refetched
    ]
    add_file(source, "history_payloads", new_payloads)
    ingest.resume_backfill(spark, source, output=output)
    assert read_state() == (["loaded", "loaded", "loaded", "empty"], [21, 22, 23, 24])


def test_files_are_parsed_with_per_file_headers_and_loaded_once(spark, tmp_path):
    landing = tmp_path / "landing"
    output = str(tmp_path / "output")
    landing.mkdir()

    def load():
        return ingest.load_observation_files(
            spark, str(tmp_path), landing=str(landing), output=output
        )

    (landing / "1.csv").write_bytes(
        "\N{BOM}station_id,obs_time_local,uv_high\r\nA,2023-07-01 00:00:00,3\r\n\r\nA,2023\r\n".encode()
    )
    assert load().count() == 1
    (landing / "2.csv").write_text(
        ",uv_high,obs_time_local,station_id\n0,--,2023-07-02 00:00:00,B\n1,1,noon,B\n2,1,noon,"
    )
    load()
    assert values(
        load(), "file_id", "line_no", "station_id", "obs_time_local", "uv_high"
    ) == [
        (1, 2, "A", make_timestamp("2023-07-01"), 3),
        (2, 2, "B", make_timestamp("2023-07-02"), None),
    ]
    rejected_df = BatchStore(spark, output).read(ingest.REJECTED_LINES)
    assert values(rejected_df, "file_id", "line_no", "line", "problem") == [
        (1, 3, "", "blank_line"),
        (1, 4, "A,2023", "field_count"),
        (2, 3, "1,1,noon,B", "bad_time"),
        (2, 4, "2,1,noon,", "no_station"),
    ]


def test_snapshot_exports_selected_reading_and_reports_skipped_stations(
    spark, tmp_path
):
    valid_body = make_response_body(
        {"stationID": "A", "lat": 1, "lon": 2, "humidity": 80}
    )
    polls = [
        ("A", valid_body),
        ("B", valid_body),
        ("B", "<html>"),
        ("C", make_response_body()),
    ]
    source = write_source(
        tmp_path / "source",
        current_payloads=[
            {"station_id": s, "fetched_at": FETCHED_AT, "body": b} for s, b in polls
        ],
    )
    output = tmp_path / "output"
    ingest.rainfall_snapshot(
        spark,
        source,
        output=str(output),
        station_lists=["B, A, C, D", "A"],
        reading="humidity",
    )
    assert read_csv_export(output / "points/list_id=1")[1] == [
        ["1", "0", "A", "1.0", "2.0", "80.0", "5"]
    ]
    assert len(read_csv_export(output / "points/list_id=2")[1]) == 1
    skipped_df = spark.read.parquet(str(output / "skipped_stations"))
    expected_reasons = [("B", "not_json"), ("C", "empty"), ("D", "never_polled")]
    assert values(skipped_df, "station_id", "reason") == expected_reasons


def test_rejected_and_accepted_bodies_are_written_unchanged_to_separate_partitions(
    spark, awkward_source, tmp_path
):
    ingest.rejected_payloads(spark, awkward_source, output=str(tmp_path / "out"))
    for verdict, predicate in (("accepted", "IS NULL"), ("rejected", "IS NOT NULL")):
        partition_df = spark.read.parquet(str(tmp_path / f"out/verdict={verdict}"))
        expected_sql = f"SELECT source, payload_id, body FROM judged_payloads WHERE reason {predicate}"
        assert_same_rows(
            partition_df.select("source", "payload_id", "body"),
            run_duckdb_query(awkward_source, expected_sql),
        )
