"""Parse observation CSV files using each file's own header.

Spark's CSV reader applies one header to all files in a read. Column order varies between these
files, so each header is converted to field positions that are attached to that file's lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.columns import alias_columns, evaluate_once
from isohyet.functions.parsing import cast_text
from isohyet.schema import OBSERVATION_COLUMNS, READINGS, column_type

_NON_READING_COLUMNS = [name for name in OBSERVATION_COLUMNS if name not in READINGS]


def accepted_lines(files: DataFrame) -> DataFrame:
    """Return typed observations with ``file_id`` and ``line_no``. Unparseable fields become null."""
    # Casting each reading separately would generate a method too large for the JVM to compile.
    readings_expr = f"transform(_reading_positions, at -> {cast_text('get(_fields, at)', 'double')})"
    column_exprs = {
        name: (
            f"_readings[{READINGS.index(name)}]"
            if name in READINGS
            else _value_expr(name)
        )
        for name in OBSERVATION_COLUMNS
    }
    return (
        _validate_lines(files)
        .where("problem IS NULL")
        .withColumn("_readings", F.expr(readings_expr))
        .select("file_id", "line_no", *alias_columns(**column_exprs))
    )


def rejected_lines(files: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with the rejection reason in ``problem``."""
    invalid_lines = _validate_lines(files).where("problem IS NOT NULL")
    return invalid_lines.select("file_id", "file_name", "line_no", "line", "problem")


def _validate_lines(files: DataFrame) -> DataFrame:
    text = F.regexp_replace("csv_text", r"\A\x{FEFF}|\r?\n\z", "")
    header_layout = alias_columns(
        _width="size(_header)",
        _reading_positions=_header_positions_expr(READINGS),
        _single_positions=_header_positions_expr(_NON_READING_COLUMNS),
    )
    rejection_reason = f"""CASE
        WHEN line = '' THEN 'blank_line'
        WHEN size(_fields) != _width THEN 'field_count'
        WHEN {_value_expr("station_id")} IS NULL THEN 'no_station'
        WHEN {_value_expr("obs_time_local")} IS NULL THEN 'bad_time' END"""
    return (
        files.select("file_id", "file_name", F.split(text, r"\r?\n").alias("_lines"))
        .withColumn("_header", F.expr("split(_lines[0], ',')"))
        .select("*", *header_layout)
        .select("*", F.posexplode_outer("_lines").alias("_index", "line"))
        .where("_index > 0")
        .withColumn("_fields", evaluate_once(F.split("line", ",")))
        .select("*", *alias_columns(line_no="_index + 1L", problem=rejection_reason))
    )


def _header_positions_expr(columns: Sequence[str]) -> str:
    """Build SQL for the zero-based header position of each of ``columns``, or -1 if missing."""
    names = ", ".join(f"'{name}'" for name in columns)
    return f"transform(array({names}), name -> int(array_position(_header, name)) - 1)"


def _value_expr(column: str) -> str:
    field = f"get(_fields, _single_positions[{_NON_READING_COLUMNS.index(column)}])"
    return cast_text(field, column_type(column))
