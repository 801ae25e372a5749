"""Shuffle large numbers of small records as binary blocks, one per map-side chunk and target partition."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from isohyet.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    run_starts_to_offsets,
    run_start_mask,
    stable_lexsort,
    to_binary,
)
from isohyet.llm.corpus import Columns, map_batches, map_groups, split_batches
from isohyet.workspace import get_shuffle_partitions

# Approximate number of records a task holds in memory at a time.
BUCKET_RECORDS = 1 << 19

# Key prefix length in bits: enough to distinguish a task's records while still sorting in a single pass.
_SORTED_BITS = 40


def partition_records(
    partition_ids: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct non-negative partition ids and each one's serialized records, in input order."""
    order = stable_lexsort(partition_ids)
    offsets = run_starts_to_offsets(run_start_mask(partition_ids[order]))
    return partition_ids[order[offsets[:-1]]].astype(np.int64), to_binary(
        records.take(order, axis=0), offsets
    )


def find_duplicate_key_records(
    df: DataFrame,
    extract_records: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    record_dtype: np.dtype,
    estimated_count: int,
) -> DataFrame:
    """Return the records that share their hash ``key`` with a different record, as rows of bigints.

    ``estimated_count`` is the approximate total number of records. A record may be returned more than once,
    and false positives are possible but very rare. To avoid skew from hot keys, duplicates within a
    map-side chunk go to a salted bucket, and only one representative goes to the key's unsalted bucket.
    A retried task must receive the rows of ``df`` in the same order.
    """
    num_buckets = max(
        2 * get_shuffle_partitions(df.sparkSession), estimated_count // BUCKET_RECORDS
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for records in _coalesce_chunks(
            chunk
            for batch in split_batches(batches)
            for chunk in extract_records(batch)
        ):
            records, is_first, is_duplicate = _sort_and_flag_duplicates(records)
            duplicates = records.take(np.flatnonzero(is_duplicate))
            representatives = records.take(np.flatnonzero(is_first))
            yield partition_records(
                (duplicates["key"] + records["key"].sum()) % num_buckets, duplicates
            )
            yield partition_records(
                representatives["key"] % num_buckets, representatives
            )

    def find_bucket_duplicates(bucket: pa.Table) -> Columns:
        records, _, is_duplicate = _sort_and_flag_duplicates(
            from_binary(bucket["parcel"], record_dtype)[0]
        )
        return [
            records[name][is_duplicate].astype(np.int64) for name in record_dtype.names
        ]

    bucketed_df = map_batches(df, assign_buckets, "bucket bigint, parcel binary")
    return map_groups(
        bucketed_df,
        "bucket",
        find_bucket_duplicates,
        ", ".join(f"{name} bigint" for name in record_dtype.names),
    )


def _coalesce_chunks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_records = [], 0
    for chunk in chunks:
        buffer.append(chunk.view(np.uint8))
        num_records += len(chunk)
        if num_records >= BUCKET_RECORDS:
            yield np.concatenate(buffer).view(chunk.dtype)
            buffer, num_records = [], 0
    if num_records:
        yield np.concatenate(buffer).view(chunk.dtype)


def _sort_and_flag_duplicates(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the records sorted by key prefix, a mask of key run starts and a duplicate-key mask.

    The duplicate-key mask excludes records that are identical to the preceding record.
    """
    key_prefixes = records["key"] >> (64 - _SORTED_BITS)
    order = stable_lexsort(key_prefixes)
    records, offsets = records.take(order), run_starts_to_offsets(
        run_start_mask(key_prefixes.take(order))
    )
    is_new_record = run_start_mask(*(records[name] for name in records.dtype.names))
    distinct_counts = np.diff(lengths_to_offsets(is_new_record)[offsets])
    return (
        records,
        run_start_mask(records["key"]),
        is_new_record & np.repeat(distinct_counts > 1, np.diff(offsets)),
    )
