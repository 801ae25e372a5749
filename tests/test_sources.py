"""Tests for file, catalog and JDBC sources, CSV round trips and the batch store."""

from __future__ import annotations

import math
import sys
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from isohyet.operators.ordering import with_row_index
from isohyet.plans import climate, extracts
from isohyet.settings import JDBC_PREFIX
from isohyet.sources import folders
from isohyet.sources.batch_store import BatchStore, Table
from isohyet.sources.csv_export import read_csv, write_csv
from isohyet.sources.tables import read_raw_table, read_table
from tests.building import make_timestamp, make_dataframe, reading, values
from tests.comparing import (
    assert_same_rows,
    read_csv_export,
    get_expected_result,
    run_duckdb_query,
)

# In-memory database on Spark's embedded Derby engine, so no server or open port is needed.
JDBC_URL = "jdbc:derby:memory:weather"

DST_GAP_TIME = "2023-09-03 00:30"


@pytest.fixture(scope="module")
def stored_rows(spark, tmp_path_factory):
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark.sparkContext.setSystemProperty("derby.stream.error.file", str(log_path))
    rows = [
        reading(
            make_timestamp(DST_GAP_TIME, n * 86400),
            "AB"[n % 2],
            obs_time_utc=make_timestamp(DST_GAP_TIME, n).replace(tzinfo=UTC),
            wind_gust_avg=n % 3,
        )
        for n in range(100)
    ]
    measurements_df = make_dataframe(spark, "measurements", rows)
    utc_ntz_expr = (
        "timestampadd(SECOND, unix_seconds(obs_time_utc), TIMESTAMP_NTZ'1970-01-01')"
    )
    jdbc_df = measurements_df.withColumn("obs_time_utc", F.expr(utc_ntz_expr))
    jdbc_df = jdbc_df.toDF(*map(str.upper, jdbc_df.columns))
    options = {"createTableColumnTypes": "STATION_ID VARCHAR(20)"}
    jdbc_df.coalesce(1).write.options(**options).jdbc(
        f"{JDBC_URL};create=true", "measurements"
    )
    return measurements_df


def test_partitioned_jdbc_read_returns_all_rows(spark, stored_rows):
    df = read_table(spark, JDBC_URL, "measurements")
    assert df.rdd.getNumPartitions() == 8
    assert_same_rows(df, stored_rows)


def test_jdbc_options_come_from_session_config(spark, stored_rows):
    session = spark.newSession()
    session.conf.set(f"{JDBC_PREFIX}numPartitions", "3")
    assert read_raw_table(session, JDBC_URL, "measurements").rdd.getNumPartitions() == 3


def test_sql_query_runs_on_jdbc_source(spark, stored_rows):
    df = extracts.read_sql_query(spark, JDBC_URL, parameters={"days": 2})
    assert values(df, "station_id", "obs_date_local") == [
        ("A", date(2023, 12, 10)),
        ("B", date(2023, 12, 9)),
    ]


def test_pushdown_query_supports_native_sql_dialect(spark, stored_rows):
    query = "SELECT id FROM measurements ORDER BY id DESC FETCH FIRST 2 ROWS ONLY"
    assert values(
        extracts.read_sql_query(spark, JDBC_URL, query=query, in_database=True)
    ) == [(99,), (100,)]


def test_pushdown_query_binds_and_validates_parameters(spark, stored_rows):
    query = """SELECT COUNT(*) AS n, ':kept' AS marker FROM measurements /* :unused */
        WHERE station_id IN (:station, :hostile) AND obs_time_local >= :since AND id-:shift > :least"""
    parameters = {
        "station": "A",
        "hostile": "' OR ''='",
        "since": make_timestamp("2023-12-01"),
    }
    parameters |= {"shift": -1, "least": 95.5}
    df = extracts.read_sql_query(
        spark, JDBC_URL, query=query, parameters=parameters, in_database=True
    )
    assert values(df) == [(3, ":kept")]
    for invalid_parameters in ({"station": "A"}, parameters | {"hostile": "\\"}):
        with pytest.raises(ValueError, match="parameter"):
            extracts.read_sql_query(
                spark,
                JDBC_URL,
                query=query,
                parameters=invalid_parameters,
                in_database=True,
            )


def test_reads_time_range_from_jdbc_source(spark, stored_rows):
    df = extracts.read_table_range(
        spark, JDBC_URL, start=DST_GAP_TIME, end="2023-09-04 00:30"
    )
    assert values(df, "obs_time_local") == [
        (make_timestamp(DST_GAP_TIME),),
        (make_timestamp("2023-09-04 00:30"),),
    ]


# The passwords in these URLs are dummy test values.
@pytest.mark.parametrize(
    "url, table",
    [
        ("jdbc:postgresql://host/db?user=me&password=made-up", "measurements"),
        ("jdbc:mysql://me:made-up@host/db", "measurements"),
        (JDBC_URL, "measurements; DROP TABLE stations"),
    ],
)
def test_rejects_passwords_in_urls_and_sql_injection_in_table_names(spark, url, table):
    with pytest.raises(ValueError) as exc_info:
        read_raw_table(spark, url, table)
    assert "made-up" not in str(exc_info.value)


def test_jobs_run_on_catalog_source(spark, awkward_source):
    spark.sql("CREATE DATABASE weather")
    read_table(spark, awkward_source, "measurements").write.saveAsTable(
        "weather.measurements"
    )
    wind_rose_df = climate.compass_wind_rose(spark, "catalog:weather")
    assert_same_rows(
        wind_rose_df, get_expected_result(awkward_source, "compass_wind_rose")
    )


def test_custom_query_binds_parameters_and_leaves_no_temp_views(spark, awkward_source):
    query = """
        WITH recent AS (SELECT * FROM measurements WHERE obs_time_local >= :since)
        SELECT id, '{x}' AS braces FROM recent JOIN stations USING (station_id)
        WHERE station_id IN (:station, :hostile) ORDER BY id DESC; """
    parameters = {
        "since": make_timestamp(DST_GAP_TIME),
        "station": "",
        "hostile": "' OR ''='",
    }
    df = extracts.read_sql_query(
        spark,
        awkward_source,
        query=query,
        parameters=parameters,
        tables=["measurements", "stations"],
    )
    reference_query = f"SELECT id FROM cleaned WHERE obs_time_local >= '{DST_GAP_TIME}' AND station_id = ''"
    expected_ids = sorted(
        run_duckdb_query(awkward_source, reference_query)["id"].to_pylist(),
        reverse=True,
    )
    assert expected_ids and [tuple(row) for row in df.collect()] == [
        (n, "{x}") for n in expected_ids
    ]
    assert not spark.catalog.tableExists("measurements")


def test_csv_round_trip_preserves_values(spark, tmp_path):
    strings = [
        None,
        "",
        " a ",
        '"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        '\\"',
        "#a",
        "null",
        "ñ☂",
    ]
    numbers = [None, 0.1 + 0.2, -0.0, 1e-300, sys.float_info.max, 2.0**53 + 2]
    times = [
        None,
        make_timestamp(DST_GAP_TIME),
        make_timestamp(DST_GAP_TIME, 0.000001),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    rows = [reading(None, text) for text in strings] + [
        reading(None, uv_high=n) for n in numbers
    ]
    rows += [
        reading(time, obs_time_utc=time and time.replace(tzinfo=UTC)) for time in times
    ]
    columns = ("station_id", "id", "uv_high", "obs_time_local", "obs_time_utc")
    df = make_dataframe(spark, "measurements", rows).select(*columns)
    write_csv(df, str(tmp_path / "csv"))
    assert_same_rows(read_csv(spark, str(tmp_path / "csv"), df.schema), df, tolerance=0)


def test_nan_is_written_as_empty_field(spark, tmp_path):
    df = make_dataframe(spark, "measurements", [{"uv_high": math.nan}]).select(
        "id", "uv_high"
    )
    write_csv(df, str(tmp_path / "csv"))
    assert read_csv_export(tmp_path / "csv")[1] == [["1", ""]]


def test_csv_part_files_sorted_by_name_preserve_index_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    indexed_df = with_row_index(
        session.range(1000).selectExpr("id * 7 % 1000 AS n"), "n"
    )
    write_csv(indexed_df, str(tmp_path / "csv"), index="row_index")
    assert len(list(tmp_path.glob("csv/*.csv"))) == 8
    assert read_csv_export(tmp_path / "csv") == (
        ["", "n"],
        [[str(n)] * 2 for n in range(1000)],
    )


def test_existing_output_is_not_overwritten(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert folders.list_directory(spark, str(tmp_path)) == ["precious.txt"]


def test_batch_store_upserts_deletes_appends_and_compacts(spark, tmp_path):
    keyed_table = Table("keyed", "k string, v int", key=("k",))
    log_table = Table("log", "k string, v int")
    store = BatchStore(spark, str(tmp_path), keyed_table, log_table)

    def make_df(values_sql):
        return spark.sql(f"SELECT string(k), v FROM VALUES {values_sql} AS t(k, v)")

    assert store.is_empty() and store.read(keyed_table).count() == 0
    store.commit(
        {
            keyed_table: make_df("('a', 1), ('b', 1), (NULL, 1)"),
            log_table: make_df("('a', 1)"),
        }
    )
    store.commit(
        {
            keyed_table: keyed_table.replacing(
                make_df("('a', 1), ('b', 1)"), make_df("('a', 2), (NULL, 2)")
            )
        }
    )
    store.commit(
        {keyed_table: make_df("('a', 3)"), log_table: make_df("('a', 1)")}, batch=10
    )
    store.commit({keyed_table: make_df("('a', 99)")}, batch=10)
    assert values(store.read(keyed_table)) == [(None, 2), ("a", 3)]
    assert values(store.read(keyed_table, F.col("k") < "c")) == [("a", 3)]

    with pytest.raises(ValueError, match="leave out"):
        BatchStore(spark, store.path, keyed_table).compact()
    store.compact()
    assert all("snapshot=10" in name for name in store.read(keyed_table).inputFiles())
    store.commit({keyed_table: make_df("('b', 4)")})
    assert store.last_batch() == 11
    assert values(store.read(keyed_table)) == [(None, 2), ("a", 3), ("b", 4)]
    assert values(store.read(log_table)) == [("a", 1), ("a", 1)]


def test_repeated_compaction_rewrites_only_changed_data(spark, tmp_path):
    daily_table = Table("days", "d date, v int", key=("d",), dated_by="d")
    log_table = Table("log", "d date, v int")
    store = BatchStore(spark, str(tmp_path), daily_table, log_table)

    def make_df(value, *days):
        return spark.createDataFrame(
            [(date(2023, 7, day), value) for day in days], daily_table.schema
        )

    store.commit({daily_table: make_df(1, 1, 2, 3), log_table: make_df(1, 1)})
    store.compact()
    store.commit(
        {
            daily_table: daily_table.replacing(make_df(1, 2, 3), make_df(2, 2)),
            log_table: make_df(2, 1),
        }
    )
    store.compact()
    assert values(store.read(daily_table)) == [
        (date(2023, 7, 1), 1),
        (date(2023, 7, 2), 2),
    ]
    assert values(store.read(daily_table, dates=["2023-07-02", "2023-07-09"]), "v") == [
        (2,)
    ]
    assert values(store.read(log_table), "v") == [(1,), (2,)]
    assert not list(tmp_path.glob("snapshot=1/days/*=2023-07-01"))
    assert spark.read.parquet(str(tmp_path / "snapshot=1/log")).count() == 1
