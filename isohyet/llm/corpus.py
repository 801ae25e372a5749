"""Helpers for reading the documents table, building document keys and applying Arrow batch kernels."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isohyet.functions.columns import quoted
from isohyet.llm.arrays import from_binary, flatten_list_array, slice_by_size
from isohyet.sources.tables import read_raw_table
from isohyet.workspace import repartition_for_parsing

# Kernel output: one NumPy array, Arrow array or list per column of the output schema.
Columns = Sequence[np.ndarray | pa.Array | list]

BATCH_BYTES = 1 << 20

# Document key layout: a null flag and an 8-byte id, followed by a prefix of the text's SHA-256 digest.
_ID_BYTES, _DIGEST_BYTES = 9, 16


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read a source's ``documents`` table with enough partitions to use every core."""
    return repartition_for_parsing(read_raw_table(spark, source, "documents"))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def document_key() -> Column:
    """Build a non-null binary key that sorts by ``doc_id`` (nulls last), then by text digest.

    Rows with the same id and text share a key and are treated as one document.
    """
    unsigned_id = F.col("doc_id").cast("bigint").bitwiseXOR(F.lit(-(1 << 63)))
    id_hex = F.coalesce(
        F.lpad(F.hex(unsigned_id), 2 * _ID_BYTES, "0"), F.lit("FF" * _ID_BYTES)
    )
    digest = F.substring(F.sha2(text_bytes(), 256), 1, 2 * _DIGEST_BYTES)
    # A non-nullable key stops Spark from adding a null filter to joins, which would hash every text twice.
    return F.coalesce(F.unhex(F.concat(id_hex, digest)), F.lit(b""))


def text_digest(key_col: str) -> Column:
    """Extract the text digest from a document key. Identical texts have the same digest."""
    return F.substring(key_col, _ID_BYTES + 1, _DIGEST_BYTES)


def other_columns_hash(docs: DataFrame) -> Column:
    """Hash all columns except ``text``, as a tiebreaker for rows with the same document key."""
    return F.xxhash64(
        F.to_json(F.struct(*(quoted(name) for name in docs.columns if name != "text")))
    )


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``; false for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), func)[0]


def replace_text(df: DataFrame, text: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, replacing ``text`` and updating ``n_chars`` if present."""
    row = F.col("row").withField("text", F.col("text"))
    for field in df.schema["row"].dataType:
        if field.name == "n_chars":
            row = row.withField("n_chars", F.length("text").cast(field.dataType))
    return df.select("row", text.alias("text")).select(row.alias("row")).select("row.*")


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields plain columns."""
    arrow_schema = _arrow_schema(df, schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in kernel(batches)
        )
        _release_arrow_memory()

    return df.mapInArrow(apply_kernel, schema)


def map_groups(
    df: DataFrame, key_col: str, kernel: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a kernel that returns plain columns. The caller must limit group sizes."""
    arrow_schema = _arrow_schema(df, schema)

    def apply_kernel(group):
        return pa.Table.from_batches([_to_record_batch(kernel(group), arrow_schema)])

    return df.groupBy(key_col).applyInArrow(apply_kernel, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the last column has at most ``limit`` bytes or list elements.

    An oversized row gets its own batch.
    """
    for batch in batches:
        last_column = batch.columns[-1]
        is_list = pa.types.is_list(last_column.type)
        _, offsets = (
            flatten_list_array(last_column) if is_list else from_binary(last_column)
        )
        for row_slice in slice_by_size(np.diff(offsets), limit):
            yield batch[row_slice]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    """Iterate over rows as lists of Python values. Intended for tables where each row is a large work item."""
    return (
        [scalar.as_py() for scalar in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def annotate(
    docs: DataFrame,
    kernel: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str],
    *,
    of: Column | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to the text (or ``of``), returning each row's ``keep`` columns followed by its output."""
    arrow_schema = _arrow_schema(docs, schema)
    passthrough_names = [
        name for name in dict.fromkeys(keep) if name.lower() not in arrow_schema.names
    ]
    passthrough_cols = [
        F.col(quoted(name)).alias(f"_{index}")
        for index, name in enumerate(passthrough_names)
    ]
    input_df = docs.select(
        *passthrough_cols, (text_bytes() if of is None else of).alias("_input")
    )
    output_schema = StructType([*input_df.schema[:-1], *StructType.fromDDL(schema)])
    names = output_schema.names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, batch_bytes):
            *passthrough, inputs = batch.columns
            yield pa.record_batch(
                [*passthrough, *_to_record_batch(kernel(inputs), arrow_schema).columns],
                names=names,
            )
        _release_arrow_memory()

    return input_df.mapInArrow(apply_kernel, output_schema).toDF(
        *passthrough_names, *arrow_schema.names
    )


def _release_arrow_memory() -> None:
    """Release unused Arrow memory, which the pool would otherwise retain in reused Python workers."""
    pa.default_memory_pool().release_unused()


def _arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(arrow_type)
            if isinstance(column, pa.Array)
            else pa.array(column, arrow_type)
        )
        for column, arrow_type in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)
