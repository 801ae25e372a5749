"""Tests for the command-line interface and the shared working directory used by jobs."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest

from isohyet import cli, workspace
from tests.building import make_timestamp, reading, values, write_source


def test_options_are_parsed_by_type():
    def parse_options(command_line: str) -> dict:
        options = vars(cli.build_parser().parse_args(command_line.split()))
        return {
            name: value
            for name, value in options.items()
            if name not in ("job", "source", "save")
        }

    assert parse_options("wind_rose data") == {}
    assert parse_options("wind_rose data --days 7 --stations A B") == {
        "days": 7,
        "stations": ["A", "B"],
    }
    assert parse_options("archive_measurements data --end 2023-07-01") == {
        "end": date(2023, 7, 1)
    }
    assert parse_options('read_sql_query data --parameters {"days":3}') == {
        "parameters": {"days": 3}
    }
    assert parse_options(
        "storm_daily_extremes data --start 2023-07-01T06:00 --include-pressure"
    ) == {
        "start": make_timestamp("2023-07-01 06:00"),
        "include_pressure": True,
    }


def test_runs_job_and_saves_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)
    rows = [reading(make_timestamp("2023-07-01", seconds)) for seconds in (0, 60, 200)]
    source_path = write_source(tmp_path / "source", measurements=rows)
    output_path = str(tmp_path / "saved")
    cli.main(
        [
            "station_outages",
            source_path,
            "--max-gap-seconds",
            "60",
            "--save",
            output_path,
        ]
    )
    assert values(spark.read.parquet(output_path), "gap_seconds") == [(140,)]


def test_each_run_gets_unique_folder_under_configured_checkpoint_dir():
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"},
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: "hdfs:///shared/app"),
    )
    first, second = (
        workspace.resolve_output_folder(session, None, "job") for _ in range(2)
    )
    assert first.startswith("hdfs:///shared/isohyet/job-") and first != second


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
