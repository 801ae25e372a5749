"""Tests that no job sorts an entire input split, since measurement rows are wide and use a lot of memory."""

from __future__ import annotations

import re

from pyspark.sql import DataFrameWriter

from isohyet.operators import joins, storms, versions
from isohyet.plans import steps, upkeep
from isohyet.plans.storms import conditions_at_peak_gust
from isohyet.sources.tables import write_table
from tests.building import make_timestamp, reading, values, write_source


def get_last_write_plan(spark) -> str:
    """Return the executed physical plan of the latest write, with parent nodes above their children."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(n).physicalPlanDescription()
        for n in reversed(range(executions.size()))
    )
    return re.split(
        "== Initial Plan|\n\n", next(plan for plan in plans if "WriteFiles" in plan)
    )[0]


def test_clean_and_quarantined_rows_are_written_without_sorting(spark, tmp_path):
    source = write_source(
        tmp_path,
        measurements=[reading("2023-07-01", qc_status=n % 2) for n in range(4)],
    )
    upkeep.validate_measurements(spark, source, output=f"{tmp_path}/out")
    assert "Sort" not in get_last_write_plan(spark)
    written_rows = values(spark.read.parquet(f"{tmp_path}/out"), "id", "verdict")
    assert written_rows == [
        (1, "quarantined"),
        (2, "clean"),
        (3, "quarantined"),
        (4, "clean"),
    ]


def test_unsorted_write_uses_session_config_without_modifying_it(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    captured_configs = []
    original_write = DataFrameWriter.parquet
    session.conf.set("spark.sql.parquet.compression.codec", "gzip")

    def spy_write(*args, **kwargs):
        captured_configs.append(session.conf.getAll)
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    write_table(
        session.range(1).selectExpr("id", "'a' AS part"), f"{tmp_path}/out", "part"
    )
    assert captured_configs == [session.conf.getAll]
    assert len(list(tmp_path.glob("out/part=a/*.gz.parquet"))) == 1


def capture_sort_input_ids(monkeypatch) -> list[tuple]:
    ids = []

    def spy_top_rows(df, *args):
        ids.extend(values(df, "id"))
        return versions.top_rows(df, *args)

    monkeypatch.setattr(storms, "top_rows", spy_top_rows)
    return ids


def test_sorts_only_rows_matching_daily_peak_gust(spark, tmp_path, monkeypatch):
    rows = [
        reading(make_timestamp("2023-07-01", 60 - n), wind_gust_avg=min(n, 18))
        for n in range(20)
    ]
    sort_input_ids = capture_sort_input_ids(monkeypatch)
    assert values(
        conditions_at_peak_gust(spark, write_source(tmp_path, measurements=rows)), "id"
    ) == [(20,)]
    assert sort_input_ids == [(19,), (20,)]


def test_row_at_maximum_handles_saturated_filter_null_keys_and_signed_zeros(
    spark, monkeypatch
):
    rows = [(n, str(n // 2), 0, float(n % 2)) for n in range(200)]
    rows += [(200, None, 0, -0.0), (201, None, 1, 0.0)]
    df = spark.createDataFrame(
        rows[::-1], "id bigint, area string, obs_time_local int, gust double"
    )
    for max_filter_words in (1, 1000):
        monkeypatch.setattr(joins, "_MAX_FILTER_WORDS", max_filter_words)
        actual_ids = values(storms.row_at_maximum(df, ["area"], "gust"), "id")
        assert actual_ids == [(n,) for n in [*range(1, 200, 2), 200]]


def test_deduplication_sorts_only_after_shuffle(spark, tmp_path):
    times = ["2023-07-01"] * 3 + ["2023-07-02"] * 2 + ["2023-07-03"]
    source = write_source(tmp_path, measurements=map(reading, times))
    upkeep.dedupe_measurements(spark, source, output=f"{tmp_path}/out")
    post_shuffle_plan, pre_shuffle_plan = get_last_write_plan(spark).split(
        "Exchange", 1
    )
    assert "Sort" in post_shuffle_plan and "Sort" not in pre_shuffle_plan
    assert values(spark.read.parquet(f"{tmp_path}/out"), "id") == [(3,), (5,), (6,)]


def test_deduplication_limits_rows_for_skewed_keys_before_shuffle(spark, tmp_path):
    rows = [
        *(reading("2023-07-01", uv_high=n % 3) for n in range(5000)),
        reading("2023-07-02"),
    ]
    source = write_source(tmp_path, measurements=rows)
    counts_df = upkeep.dedupe_measurements(spark, source, output=f"{tmp_path}/out")
    assert re.search(r"Exchange .*\n.*WindowGroupLimit", get_last_write_plan(spark))
    assert values(counts_df, "kept_id", "copies", "versions") == [
        (5000, 5000, 3),
        (5001, 1, 1),
    ]
    assert values(spark.read.parquet(f"{tmp_path}/out"), "id") == [(5000,), (5001,)]


def test_sorts_only_rows_matching_station_record_high(spark, tmp_path, monkeypatch):
    rows = [
        reading(make_timestamp("2023-07-01", 86400 * n), "AB"[n % 2], temperature_avg=n)
        for n in range(20)
    ]
    sort_input_ids = capture_sort_input_ids(monkeypatch)
    records_df = steps.station_records(spark, write_source(tmp_path, measurements=rows))
    assert values(records_df, "id") == sort_input_ids == [(19,), (20,)]
