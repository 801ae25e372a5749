"""Distributed sample sort of many small records, returning a value per record to its bounded-size source block.

Each block first deduplicates and sorts its records locally. As a result, even a frequent record is shuffled
at most once per block, each bucket receives one contiguous slice of a block, and responses can be matched to
records by position alone. Records are materialized from their block just before the shuffle, one range of
buckets at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.llm.arrays import from_binary, scatter, to_binary
from isohyet.llm.corpus import Columns, map_batches, map_groups, iter_rows
from isohyet.llm.scratch import ScratchDir
from isohyet.workspace import get_shuffle_partitions

# Wide records are shuffled in several passes to limit shuffle files to this many bytes per record.
# Fewer than RECORDS_PER_PASS records don't justify an extra pass.
_SHUFFLE_BYTES_PER_RECORD = 25
RECORDS_PER_PASS = 1 << 22

_BUCKET_RECORDS = 1 << 18
_SAMPLES_PER_BUCKET = 32

# Limits the size of the sample that the driver sorts and of the splitters that it broadcasts.
_MAX_BUCKETS = 1 << 17


class SortSpec(Protocol):
    """Defines a sort's records, ordering and output. *Cells* are a block's binary columns; an *index* identifies a record."""

    layout: np.dtype

    def shortlist(self, cells: Sequence[bytes]) -> tuple[np.ndarray, bytes]:
        """Return the indices of a block's distinct records in sorted order, and state for :meth:`result`."""

    def records(self, cells: Sequence[bytes], indices: np.ndarray) -> np.ndarray:
        """Return a block's records at the given indices."""

    def order(self, records: np.ndarray) -> np.ndarray:
        """Return the permutation that sorts the records."""

    def at_most(self, records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return whether each record belongs to the bucket ending at its splitter, or to an earlier one."""

    def answers(self, records: np.ndarray, bucket: int, num_buckets: int) -> np.ndarray:
        """Compute one response value for each of a bucket's sorted records."""

    def result(self, indices: np.ndarray, responses: bytes, state: bytes) -> bytes:
        """Build a block's result from the responses for the records selected by :meth:`shortlist`."""


def sample_sort(
    blocks: DataFrame,
    sorting: SortSpec,
    size: int,
    scratch: ScratchDir,
    spent: Sequence[DataFrame] = (),
) -> DataFrame:
    """Sort up to ``size`` records and materialize the ``result`` for each ``block``.

    ``blocks`` has a ``block`` column followed by the cells. The ``spent`` tables are released once it has
    been read. Splitters are chosen from a sample and affect only how balanced the buckets are.
    """
    spark = blocks.sparkSession

    def choose_num_buckets(num_records: float) -> int:
        return min(
            max(get_shuffle_partitions(spark), int(num_records // _BUCKET_RECORDS)),
            _MAX_BUCKETS,
        )

    fraction = min(1, _SAMPLES_PER_BUCKET * choose_num_buckets(size) / max(size, 1))
    sorted_blocks = scratch.store(_sort_and_sample_blocks(blocks, sorting, fraction))
    scratch.release(*spent)

    sample_rows = sorted_blocks.select("sample").where(F.length("sample") > 0).collect()
    sample = np.frombuffer(b"".join(row.sample for row in sample_rows), sorting.layout)
    num_buckets = min(choose_num_buckets(len(sample) / fraction), len(sample) + 1)
    splitter_indices = sorting.order(sample)[
        np.arange(1, num_buckets) * len(sample) // num_buckets
    ]
    splitters_bc = spark.sparkContext.broadcast(sample[splitter_indices].tobytes())

    target_passes = -(-sorting.layout.itemsize // _SHUFFLE_BYTES_PER_RECORD)
    num_passes = min(target_passes, 1 + size // RECORDS_PER_PASS, num_buckets)
    pass_bounds = np.arange(num_passes + 1) * num_buckets // num_passes
    source_blocks = sorted_blocks.select("indices", *blocks.columns)
    responses = [
        scratch.store(
            _run_sort_pass(source_blocks, sorting, splitters_bc, pass_bounds, i)
        )
        for i in range(num_passes)
    ]
    results = scratch.store(
        _gather_block_results(
            sorted_blocks, reduce(DataFrame.union, responses), sorting
        )
    )
    scratch.release(sorted_blocks, *responses)
    return results


def _sort_and_sample_blocks(
    blocks: DataFrame, sorting: SortSpec, fraction: float
) -> DataFrame:
    """Add each block's sorted ``indices``, its state as ``memo``, and a ``fraction`` of its records as ``sample``."""

    def sort_and_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block_id, *cells in iter_rows(batches):
            (indices, state), rng = sorting.shortlist(cells), np.random.default_rng(
                block_id
            )
            sample_indices = rng.choice(
                indices, rng.binomial(len(indices), fraction), replace=False
            )
            sample = sorting.records(cells, sample_indices).tobytes()
            yield [
                [value]
                for value in (block_id, *cells, _pack_indices(indices), state, sample)
            ]

    binary_fields = (
        f"{name} binary" for name in [*blocks.columns[1:], "indices", "memo", "sample"]
    )
    return map_batches(
        blocks, sort_and_sample, ", ".join(["block bigint", *binary_fields])
    )


def _run_sort_pass(
    source_blocks: DataFrame,
    sorting: SortSpec,
    splitters_bc: Broadcast,
    pass_bounds: np.ndarray,
    number: int,
) -> DataFrame:
    """Shuffle and sort the buckets of pass ``number``, returning one response payload per block and bucket."""
    start_bucket = int(pass_bounds[number])
    stop_bucket = int(pass_bounds[number + 1])
    num_buckets = int(pass_bounds[-1])

    def partition_block(
        indices: np.ndarray, block_id: int, cells: Sequence[bytes]
    ) -> Columns:
        splitters = np.frombuffer(splitters_bc.value, sorting.layout)
        pass_splitters = splitters[pass_bounds[1:-1] - 1]
        pass_offsets = _find_bucket_offsets(
            sorting,
            len(indices),
            lambda pos: sorting.records(cells, indices[pos]),
            pass_splitters,
        )
        records = sorting.records(
            cells, indices[pass_offsets[number] : pass_offsets[number + 1]]
        )
        bucket_offsets = _find_bucket_offsets(
            sorting,
            len(records),
            records.take,
            splitters[start_bucket : stop_bucket - 1],
        )
        nonempty = np.flatnonzero(np.diff(bucket_offsets))
        return (
            start_bucket + nonempty,
            np.full(len(nonempty), block_id),
            to_binary(records, np.unique(bucket_offsets)),
        )

    def partition_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for indices, block_id, *cells in iter_rows(batches):
            yield partition_block(_unpack_indices(indices), block_id, cells)

    def sort_bucket(bucket: pa.Table) -> Columns:
        # Sort by source block so that a retried task breaks ties the same way as the first attempt.
        bucket_ids, block_ids, payloads = bucket.sort_by("block").columns
        records, offsets = from_binary(payloads, sorting.layout)
        order = sorting.order(records)
        responses = sorting.answers(
            records.take(order), bucket_ids[0].as_py(), num_buckets
        )
        return (
            bucket_ids.to_numpy(),
            block_ids.to_numpy(),
            to_binary(scatter(order, responses), offsets),
        )

    schema = "bucket bigint, block bigint, parcel binary"
    return map_groups(
        map_batches(source_blocks, partition_batches, schema),
        "bucket",
        sort_bucket,
        schema,
    )


def _find_bucket_offsets(
    sorting: SortSpec,
    count: int,
    get_records: Callable[[np.ndarray], np.ndarray],
    splitters: np.ndarray,
) -> np.ndarray:
    """Binary search for the offsets at which ``splitters`` partition ``count`` sorted records."""
    low = np.zeros(len(splitters), np.int64)
    high = np.full(len(splitters), count)
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        in_left = sorting.at_most(get_records(middle), splitters.take(active))
        low[active[in_left]], high[active[~in_left]] = (
            middle[in_left] + 1,
            middle[~in_left],
        )
    return np.concatenate([[0], np.maximum.accumulate(low), [count]])


def _gather_block_results(
    sorted_blocks: DataFrame, responses: DataFrame, sorting: SortSpec
) -> DataFrame:
    """Build each block's result from its indices, its state, and its responses in bucket order."""

    def build_result(parts: pa.Table) -> Columns:
        indices, state, *payloads = parts.sort_by("bucket")["parcel"].to_pylist()
        return [parts["block"][0].as_py()], [
            sorting.result(_unpack_indices(indices), b"".join(payloads), state)
        ]

    block_metadata = sorted_blocks.selectExpr(
        "block", "stack(2, -2L, indices, -1L, memo) AS (bucket, parcel)"
    )
    return map_groups(
        responses.unionByName(block_metadata),
        "block",
        build_result,
        "block bigint, result binary",
    )


def _pack_indices(indices: np.ndarray) -> bytes:
    """Serialize indices with byte stream split encoding, so that the high-order bytes compress well."""
    return np.ascontiguousarray(
        indices.astype("<u4").view(np.uint8).reshape(-1, 4).T
    ).tobytes()


def _unpack_indices(cell: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(cell, np.uint8).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<u4")[:, 0].astype(np.int64)
