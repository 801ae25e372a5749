"""Helpers for comparing job output with reference SQL run over the same tables."""

from __future__ import annotations

import csv
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from isohyet.plans.sql import load_job_sql, with_shared_views


def connect_duckdb(source: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a source folder."""
    connection = duckdb.connect()
    for table_path in Path(source).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table, casting timezone-aware timestamps to naive UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def run_duckdb_query(
    source: str | Path, sql: str, **results: DataFrame | pa.Table
) -> pa.Table:
    """Run SQL over a source's tables, the shared views and any named results."""
    with connect_duckdb(source) as connection:
        for name, data in results.items():
            connection.register(name, to_arrow_table(data))
        return to_arrow_table(pa.table(connection.sql(with_shared_views(sql))))


def get_expected_result(
    source: str | Path, job_name: str, replacements: dict[str, str] | None = None
) -> pa.Table:
    """Run a job's reference SQL after applying any string ``replacements``."""
    sql = load_job_sql(job_name)
    for old, new in (replacements or {}).items():
        assert old in sql
        sql = sql.replace(old, new)
    with connect_duckdb(source) as connection:
        return to_arrow_table(pa.table(connection.sql(sql)))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles may differ by ``tolerance``."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"got\n{actual.schema}\nwanted\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, wanted {expected.num_rows}"
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for field in expected.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                tolerance,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        first_mismatch = int(np.argmin(matches))
        assert matches.all(), (
            f"{field.name} differs in {np.sum(~matches)} rows, first in\n"
            f"got    {actual.slice(first_mismatch, 1).to_pylist()}\nwanted {expected.slice(first_mismatch, 1).to_pylist()}"
        )


def read_csv_export(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Return the header and data rows of a CSV export, reading its files in name order."""
    header, rows = None, []
    for path in sorted(folder.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *file_rows = csv.reader(file)
        rows += file_rows
    return header, rows


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
