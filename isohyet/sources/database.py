"""JDBC readers for SQL databases.

Credentials come from the session config, where Spark redacts them. URLs containing a password are
rejected because URLs end up in logs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from isohyet.settings import JDBC_PREFIX
from isohyet.workspace import get_shuffle_partitions

DEFAULT_CONNECTIONS = 16

_DEFAULT_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}
_TABLE_NAME_PATTERN = re.compile(r'(\w+|"[^"]+")(\.(\w+|"[^"]+"))*')
_QUOTED_OR_PARAMETER_PATTERN = re.compile(
    r"""'[^']*'|"[^"]*"|`[^`]*`|(\$\w*\$).*?\1|--[^\n]*|/\*.*?\*/|::|:(?P<name>[A-Za-z_]\w*)""",
    re.DOTALL,
)
_CREDENTIALS_PATTERN = re.compile(r"(?i)[?&;:](password|pwd)=|//[^/?;]*:[^/?;]*@")


def read_database_table(spark: SparkSession, url: str, table: str) -> DataFrame:
    """Read a JDBC table, partitioning the read on the first column if it is an integer.

    Spark pushes filters and column pruning down to the database.
    """
    if not _TABLE_NAME_PATTERN.fullmatch(table):
        raise ValueError(f"not a table name: {table!r}")
    df = _read_jdbc(spark, url, dbtable=table)
    key, key_type = df.dtypes[0]
    if key_type not in ("bigint", "int") or not key.isidentifier():
        return df
    bounds_query = (
        f"SELECT MIN({key}) AS first_key, MAX({key}) AS last_key FROM {table}"
    )
    min_key, max_key = read_database_query(spark, url, bounds_query).first()
    if min_key is None:
        return df
    num_partitions = min(DEFAULT_CONNECTIONS, get_shuffle_partitions(spark))
    partition_options = {
        "partitionColumn": key,
        "lowerBound": min_key,
        "upperBound": max_key,
        "numPartitions": num_partitions,
    }
    return _read_jdbc(spark, url, dbtable=table, **partition_options)


def read_database_query(
    spark: SparkSession,
    url: str,
    query: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a query in the database's native SQL dialect and read the result over a single connection.

    Spark can't bind JDBC parameters, so each ``:name`` outside quotes and comments becomes a typed literal.
    """

    def substitute_parameter(token: re.Match) -> str:
        if token["name"] is None:
            return token[0]
        if token["name"] not in parameters:
            raise ValueError(f"no value for the parameter {token[0]}")
        return _to_sql_literal(parameters[token["name"]])

    sql = query.strip().removesuffix(";")
    return _read_jdbc(
        spark,
        url,
        query=(
            _QUOTED_OR_PARAMETER_PATTERN.sub(substitute_parameter, sql)
            if parameters
            else sql
        ),
    )


def _to_sql_literal(value: object) -> str:
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).upper()
        case int() | float() | Decimal() if math.isfinite(value):
            return f"({value})" if value < 0 else str(value)
        case datetime(tzinfo=None):
            return f"{{ts '{value.isoformat(' ')}'}}"
        case date() if not isinstance(value, datetime):
            return f"{{d '{value.isoformat()}'}}"
        # Backslash handling varies by SQL dialect, so there is no safe, portable way to escape it.
        case str() if "\\" not in value and "\0" not in value:
            return "'" + value.replace("'", "''") + "'"
    raise ValueError(
        f"a database can't safely be given this {type(value).__name__} as a parameter"
    )


def _read_jdbc(spark: SparkSession, url: str, **read_options: object) -> DataFrame:
    if _CREDENTIALS_PATTERN.search(url):
        raise ValueError(
            f"take the password out of the URL and set {JDBC_PREFIX}password"
        )
    session_options = {
        key.removeprefix(JDBC_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_PREFIX)
    }
    options = {**_DEFAULT_OPTIONS, **read_options, **session_options, "url": url}
    df = spark.read.format("jdbc").options(**options).load()
    return df.toDF(*(name.lower() for name in df.columns))
