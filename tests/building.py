"""Helpers for building small input tables from Python rows. Omitted columns default to null."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from isohyet.operators.filters import filter_usable
from isohyet.schema import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_timestamp(text: str, offset_seconds: float = 0) -> datetime:
    return datetime.fromisoformat(text) + timedelta(seconds=offset_seconds)


def reading(time: datetime | str | None, station: str | None = "A", **values) -> dict:
    """Build a measurement that passed QC. Its id defaults to its row number in the table."""
    local_time = make_timestamp(time) if isinstance(time, str) else time
    return {
        "station_id": station,
        "obs_time_local": local_time,
        "qc_status": 1,
        **values,
    }


def make_response_body(*observations: object) -> str:
    return json.dumps({"observations": observations})


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. An omitted leading bigint key is numbered from 1."""
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(", ")]
    key, key_type = columns[0]
    if key_type == "bigint":
        rows = ({key: row_number, **row} for row_number, row in enumerate(rows, 1))
    schema = pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in columns)
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_observations(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return filter_usable(make_dataframe(spark, "measurements", rows))


def add_file(folder: Path | str, table_name: str, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet file to a source table, so streams never read a partial file."""
    path = Path(folder) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path / "_arriving")
    (path / "_arriving").rename(path / f"{uuid.uuid4().hex}.parquet")


def write_source(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a source folder with the given tables; all other tables are empty."""
    for table_name in TABLE_SCHEMAS:
        add_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
