"""Read and write named tables in a data source.

A *source* is a string that identifies where the tables are stored:

* a directory, in which table ``name`` is the Parquet file or directory ``name.parquet``;
* ``catalog:<database>``, for tables in the session catalog;
* a ``jdbc:`` URL, for tables in a SQL database.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isohyet.functions.columns import quoted
from isohyet.lookups import get_builtin_lookup
from isohyet.operators.filters import filter_by_stations, nan_as_null, filter_usable
from isohyet.schema import TABLE_SCHEMAS
from isohyet.sources.database import read_database_table
from isohyet.sources.folders import (
    list_directory,
    make_staging_path,
    is_file,
    move_path,
    publishing,
)
from isohyet.workspace import with_own_setting

_CATALOG_PREFIX = "catalog:"
_JDBC_PREFIX = "jdbc:"

# Below this many output partitions, a task writes them concurrently and skips Spark's default pre-write sort.
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters", "4"


def is_folder(source: str) -> bool:
    return not source.startswith((_CATALOG_PREFIX, _JDBC_PREFIX))


def table_path(base_path: str, table: str) -> str:
    return f"{base_path.rstrip('/')}/{table}.parquet"


def read_raw_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read any table from a source, keeping the source's column names and types."""
    if (lookup_df := get_builtin_lookup(spark, table)) is not None:
        return lookup_df
    if source.startswith(_JDBC_PREFIX):
        return read_database_table(spark, source, table)
    if source.startswith(_CATALOG_PREFIX):
        return spark.table(
            ".".join(filter(None, [source.removeprefix(_CATALOG_PREFIX), table]))
        )
    return spark.read.parquet(table_path(source, table))


def read_table(
    spark: SparkSession, source: str, table: str, *, like: str = ""
) -> DataFrame:
    """Read a table with its declared schema, or with the schema of the table named by ``like``."""
    schema = TABLE_SCHEMAS[like or table]
    if is_folder(source) and get_builtin_lookup(spark, table) is None:
        return spark.read.schema(schema).parquet(table_path(source, table))
    return _conform_to_schema(
        read_raw_table(spark, source, table), StructType.fromDDL(schema)
    )


def read_observations(
    spark: SparkSession,
    source: str,
    stations: Sequence[str] | None = None,
    table: str = "measurements",
    *,
    where: Column | None = None,
) -> DataFrame:
    """Read measurements that have a station ID and a local timestamp, converting NaN to null.

    ``where``, a comparison on readings, is also applied before the conversion to allow predicate pushdown.
    """
    df = filter_by_stations(
        read_table(spark, source, table, like="measurements"), stations
    )
    return (
        filter_usable(df)
        if where is None
        else filter_usable(df.where(where)).where(where)
    )


def check_schema(spark: SparkSession, source: str, table: str) -> None:
    """Raise ValueError if a declared column is missing or, for Parquet sources, has the wrong type."""
    actual_types = dict(read_raw_table(spark, source, table).dtypes)
    errors = []
    for field in StructType.fromDDL(TABLE_SCHEMAS[table]):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif is_folder(source) and actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise ValueError(f"table {table}: {'; '.join(errors)}")


def run_query(
    spark: SparkSession,
    source: str,
    query: str,
    parameters: Mapping[str, object] | None = None,
    tables: Iterable[str] = ("measurements",),
) -> DataFrame:
    """Run Spark SQL over a source's ``tables``, binding ``parameters`` to ``:name`` markers.

    The tables are exposed as CTEs scoped to this query, with NaN converted to null. Naive datetimes
    are bound as ``TIMESTAMP_NTZ``.
    """
    table_dfs, ctes = {}, []
    for index, table in enumerate(tables):
        table_dfs[f"table{index}"] = nan_as_null(read_raw_table(spark, source, table))
        ctes.append(f"{quoted(table)} AS (SELECT * FROM {{table{index}}})")
    bind_values = {
        name: _to_bind_value(value) for name, value in (parameters or {}).items()
    }
    sql = query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {', '.join(ctes)} (\n{sql}\n)", args=bind_values, **table_dfs
    )


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Atomically write ``df`` to a new Parquet directory and return a DataFrame that reads from it."""
    spark = df.sparkSession
    write_context = (
        with_own_setting(df, *_MAX_FILE_WRITERS_CONF)
        if partition_by
        else nullcontext(df)
    )
    with publishing(spark, path) as staging_path, write_context as output_df:
        output_df.write.parquet(staging_path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


def append_to_table(df: DataFrame, source: str, table: str) -> None:
    """Append rows to a table stored as a Parquet directory. Each file is added atomically."""
    spark = df.sparkSession
    path = table_path(source, table)
    if not is_folder(source) or is_file(spark, path):
        raise ValueError(
            f"rows can be appended to {table} only if it is a folder of Parquet files"
        )
    staging_path = make_staging_path(path)
    df.write.parquet(staging_path)
    for name in list_directory(spark, staging_path):
        move_path(spark, f"{staging_path}/{name}", f"{path}/{name}")


def _to_bind_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo is None:
        return F.expr(f"TIMESTAMP_NTZ'{value.isoformat()}'")
    return value


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    actual_types = dict(df.dtypes)
    select_exprs = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        source_expr = field.name
        if (
            expected_type == "timestamp"
            and actual_types.get(field.name) == "timestamp_ntz"
        ):
            # Databases often store UTC timestamps without a time zone.
            source_expr = f"concat({field.name}, 'Z')"
        select_exprs.append(f"cast({source_expr} AS {expected_type}) AS {field.name}")
    return df.selectExpr(*select_exprs)
