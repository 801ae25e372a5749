"""Readers for files that fetchers and uploaders write to a landing directory.

Each reader returns the schema of the matching table (``history_payloads``, ``current_payloads``
or ``observation_files``), so jobs can use landed files and tables interchangeably.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from isohyet.functions.columns import alias_columns
from isohyet.operators.joins import choose_join_strategy
from isohyet.schema import TABLE_SCHEMAS
from isohyet.sources.folders import has_glob_match
from isohyet.sources.tables import read_table
from isohyet.workspace import repartition_for_parsing


def read_payloads(
    spark: SparkSession, source: str, table: str, landing_path: str | None = None
) -> DataFrame:
    """Read payloads from ``landing_path`` if given, else the source table, and repartition for parsing."""
    if landing_path is None:
        return repartition_for_parsing(read_table(spark, source, table))
    return repartition_for_parsing(
        read_responses(spark, spark.read, landing_path, table)
    )


def read_responses(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    table: str,
) -> DataFrame:
    """Read responses from a directory as a batch or a stream. Two layouts are supported.

    * One raw body per file, under ``station_id=<id>/`` and, for history, ``date_key=<yyyyMMdd>/``.
      The file modification time is used as the fetch time. Spark skips empty files, so their dates
      appear as never fetched.
    * JSON Lines files with one response per line: the request, its time and the body as a string.
      Malformed bodies pass through, but a malformed line indicates a corrupt log and fails the read.
    """
    if not has_glob_match(spark, f"{path}/station_id=*"):
        return reader.schema(TABLE_SCHEMAS[table]).json(path, mode="FAILFAST")
    schema = ", ".join(
        f"{name} string" for name in ("value", *_get_request_columns(table))
    )
    payload_columns = alias_columns(
        payload_id="xxhash64(_metadata.file_path)",
        fetched_at="_metadata.file_modification_time",
        http_status="cast(NULL AS int)",
        body="value",
    )
    files = reader.schema(schema).text(path, wholetext=True)
    return files.select("*", *payload_columns).select(
        *StructType.fromDDL(TABLE_SCHEMAS[table]).names
    )


def has_responses(spark: SparkSession, path: str, table: str) -> bool:
    """Return whether any response file has landed. At least one is needed to detect the layout."""
    is_raw_layout = has_glob_match(spark, f"{path}/station_id=*")
    partition_globs = (
        [f"{name}=*" for name in _get_request_columns(table)] if is_raw_layout else []
    )
    return has_glob_match(spark, "/".join([path, *partition_globs, "[!_.]*"]))


def read_observation_files(
    spark: SparkSession, path: str, loaded_files: DataFrame
) -> DataFrame:
    """Return one row per CSV file in a directory. Files are opened only if ``csv_text`` is used.

    A numeric file name, such as ``17.csv``, supplies the file ID unless ``loaded_files`` has a different
    version with that ID. Otherwise the ID is a hash of the path, modification time and size, so a
    re-uploaded file is treated as new.
    """
    files = spark.read.load(path, format="binaryFile", pathGlobFilter="*.csv").select(
        *alias_columns(
            number=r"try_cast(regexp_extract(_metadata.file_name, r'^(0|-?[1-9]\d*)\.csv$') AS bigint)",
            version="xxhash64(_metadata.file_path, _metadata.file_modification_time, _metadata.file_size)",
            file_name="_metadata.file_name",
            received_at="_metadata.file_modification_time",
            csv_text="cast(content AS string)",
        )
    )
    existing_ids = loaded_files.selectExpr(
        "file_id AS number", "received_at AS taken_at"
    )
    file_id_expr = (
        "if(taken_at != received_at, version, coalesce(number, version)) AS file_id"
    )
    return files.join(
        existing_ids.hint(choose_join_strategy(existing_ids)), "number", "left"
    ).selectExpr(file_id_expr, "file_name", "received_at", "csv_text")


def _get_request_columns(table: str) -> list[str]:
    return ["station_id", "date_key"] if table == "history_payloads" else ["station_id"]
