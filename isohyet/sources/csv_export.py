"""CSV exports that work with spreadsheets and dashboards and round-trip losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from isohyet.functions.columns import quoted
from isohyet.sources.folders import publishing

# Use RFC 4180 quoting. By default, Spark escapes with backslashes and trims whitespace on write.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Output expression per data type. Casting to string includes fractional seconds only when nonzero.
_FORMAT_EXPRESSIONS = {
    "double": "nanvl({column}, NULL)",
    "timestamp_ntz": "cast({column} AS string)",
    "timestamp": (
        "replace(cast(timestampadd(MICROSECOND, unix_micros({column}), "
        "TIMESTAMP_NTZ'1970-01-01 00:00:00') AS string), ' ', 'T') || 'Z'"
    ),
}


def write_csv(
    df: DataFrame, path: str, *, index: str | None = None, folder_per: str | None = None
) -> None:
    """Atomically write a new directory of UTF-8 CSVs with headers. File name order preserves row order.

    The ``index`` column is written first, with an empty header. ``folder_per`` partitions the output
    by that column. Null and NaN are written as empty fields, and empty strings as ``""``.
    """
    columns = sorted(df.dtypes, key=lambda column: column[0] != index)
    select_exprs = [
        _FORMAT_EXPRESSIONS.get(sql_type, "{column}").format(column=quoted(name))
        + f" AS {quoted('' if name == index else name)}"
        for name, sql_type in columns
    ]
    writer = df.selectExpr(*select_exprs).write.options(**_CSV_OPTIONS)
    with publishing(df.sparkSession, path) as staging_path:
        (writer.partitionBy(folder_per) if folder_per else writer).csv(staging_path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export by column position, failing on any record that doesn't match ``schema``."""
    # Use a null sentinel that never occurs in the data, so only unquoted empty fields become null.
    options = {"multiLine": "true", "mode": "FAILFAST", "nullValue": "\uffff"}
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(path)
