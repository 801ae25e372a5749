"""Pack tokenized documents into fixed-length training sequences, stored as binary matrices.

Best-fit-decreasing packing (Ding et al., "Fewer truncations improve language modeling", 2024) splits only
documents that are longer than a sequence. Each task packs its own partition in pools of bounded size, so
tokens never go through a shuffle.
"""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from isohyet.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    to_binary,
)
from isohyet.llm.corpus import Columns, map_batches, split_batches, text_bytes
from isohyet.llm.pieces import ENCODING_BATCH_BYTES, Encoder
from isohyet.llm.scratch import LARGE_CELL_WRITE_OPTIONS
from isohyet.llm.vocabulary import Vocabulary
from isohyet.sources.folders import publishing

PADDING = -1

_MATRIX_TOKENS = 1 << 17
_MATRICES = (
    "matrix_id bigint, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<bigint>, doc_offsets array<bigint>"
)
_SEGMENTS = "doc_id bigint, doc_offset bigint, n_tokens int, matrix_id bigint, sequence int, start int, ids binary"


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    sequence_length: int = 2048,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenize each text, append an EOS token, and pack into sequences. Return one row per matrix:

    * ``input_ids`` and ``position_ids``: ``.npy`` files of shape (sequences, ``sequence_length``);
    * ``cu_seqlens``: segment offsets in the flattened matrix. Position ids restart at each segment;
    * ``doc_ids`` and ``doc_offsets``: each segment's document id and token offset within that document.
      Sequences are padded with a segment of EOS tokens whose offset is :data:`PADDING`.

    No token is dropped or duplicated. A null or empty text produces only the EOS token, and rows with null
    or duplicate ids are packed normally. Segments of equal length are placed in input order.
    """
    if not 0 < sequence_length < 1 << 31:
        raise ValueError("sequence_length must be a positive 32-bit number")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        matrix_ids = count(TaskContext.get().partitionId() << 32)
        for pool in _iter_token_pools(batches, vocabulary, pool_tokens):
            for matrix in _pack_pool(*pool, sequence_length, vocabulary.end_id):
                yield [[value] for value in (next(matrix_ids), *matrix)]

    return map_batches(docs.select("doc_id", text_bytes()), pack_partition, _MATRICES)


def write_packed(matrices: DataFrame, path: str) -> DataFrame:
    """Write the matrices to a new Parquet directory and return a DataFrame that reads from it."""
    spark = matrices.sparkSession
    with publishing(spark, path) as staging_path:
        matrices.write.options(**LARGE_CELL_WRITE_OPTIONS).parquet(staging_path)
    return spark.read.schema(matrices.schema).parquet(path)


def load_matrix(npy_bytes: bytes) -> np.ndarray:
    return np.load(io.BytesIO(npy_bytes))


def unpack(matrices: DataFrame) -> DataFrame:
    """Return one row per document segment, with its location and token ``ids`` as little-endian integers."""

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            for matrix in batch.to_pylist():
                ids = load_matrix(matrix["input_ids"])
                offsets = np.array(matrix["cu_seqlens"])
                seq_ids, starts = np.divmod(offsets[:-1], ids.shape[1])
                doc_cols = matrix["doc_ids"], matrix["doc_offsets"], np.diff(offsets)
                location_cols = [matrix["matrix_id"]] * len(starts), seq_ids, starts
                yield *doc_cols, *location_cols, to_binary(ids.ravel(), offsets)

    projected = matrices.select(
        "matrix_id", "cu_seqlens", "doc_ids", "doc_offsets", "input_ids"
    )
    return map_batches(projected, unpack_partition, _SEGMENTS).where(
        f"doc_offset != {PADDING}"
    )


class FreeCapacityTree:
    """Max segment tree that indexes partially filled sequences by remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def add(self, seq_id: int, remaining: int) -> None:
        self._sequences[remaining].append(seq_id)
        self._set(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence and return its id and remaining capacity, or None if nothing fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        seq_id = self._sequences[remaining].pop()
        if not self._sequences[remaining]:
            self._set(remaining, 0)
        return seq_id, remaining

    def _set(self, leaf_index: int, value: int) -> None:
        node = self._leaves + leaf_index
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node = node // 2


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each segment's sequence id, placing segments longest first in the fullest sequence they fit."""
    tree = FreeCapacityTree(capacity)
    id_counter = count()
    seq_ids = np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for segment, length in zip(order.tolist(), lengths[order].tolist()):
        seq_id, remaining = tree.take_tightest(length) or (next(id_counter), capacity)
        seq_ids[segment] = seq_id
        if remaining > length:
            tree.add(seq_id, remaining - length)
    return seq_ids


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, pool_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, concatenated tokens and per-document token counts for each pool."""
    encoder = Encoder(vocabulary)
    doc_ids = []
    tokens = []
    doc_lengths = []
    for batch in split_batches(batches, ENCODING_BATCH_BYTES):
        ids, offsets = encoder.encode(batch[1])
        doc_ids.append(batch[0])
        tokens.append(np.insert(ids, offsets[1:], vocabulary.end_id))
        doc_lengths.append(np.diff(offsets) + 1)
        if sum(map(len, tokens)) >= pool_tokens:
            yield pa.concat_arrays(doc_ids), np.concatenate(tokens), np.concatenate(
                doc_lengths
            )
            doc_ids, tokens, doc_lengths = [], [], []
    if doc_ids:
        yield pa.concat_arrays(doc_ids), np.concatenate(tokens), np.concatenate(
            doc_lengths
        )


def _pack_pool(
    doc_ids: pa.Array,
    tokens: np.ndarray,
    doc_lengths: np.ndarray,
    seq_len: int,
    pad_id: int,
) -> Iterator[tuple]:
    """Split a pool's documents into segments, pack them, and yield the column values for each matrix."""
    segment_counts = -(-doc_lengths // seq_len)
    doc_idx = offsets_to_segment_ids(lengths_to_offsets(segment_counts))
    offsets = concat_ranges(np.zeros_like(segment_counts), segment_counts) * seq_len
    lengths = np.minimum(doc_lengths[doc_idx] - offsets, seq_len)
    seq_ids = best_fit_decreasing(lengths, seq_len)

    # Padding segments read from a sentinel document with a null id.
    pad_lengths = seq_len - segment_sums(
        lengths[np.argsort(seq_ids)], lengths_to_offsets(np.bincount(seq_ids))
    )
    padded_seq_ids = np.flatnonzero(pad_lengths)
    padding = np.broadcast_arrays(
        padded_seq_ids, len(doc_ids), PADDING, len(tokens), pad_lengths[padded_seq_ids]
    )
    segments = np.hstack(
        [
            np.stack(
                [
                    seq_ids,
                    doc_idx,
                    offsets,
                    lengths_to_offsets(doc_lengths)[doc_idx] + offsets,
                    lengths,
                ]
            ),
            padding,
        ]
    )
    segments = segments[:, np.argsort(segments[0], kind="stable")]
    doc_ids = pa.concat_arrays([doc_ids, pa.nulls(1, doc_ids.type)])
    tokens = np.append(tokens, np.full(seq_len, pad_id, tokens.dtype))

    max_rows = max(1, _MATRIX_TOKENS // seq_len)
    for chunk in np.hsplit(
        segments,
        np.searchsorted(segments[0], np.arange(max_rows, len(pad_lengths), max_rows)),
    ):
        _, doc_idx, offsets, token_starts, lengths = chunk
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        ids = tokens[positions + np.repeat(token_starts, lengths)]
        positions = positions.astype("<u2" if seq_len <= 1 << 16 else "<u4")
        yield _to_npy_bytes(ids, seq_len), _to_npy_bytes(
            positions, seq_len
        ), lengths_to_offsets(lengths), doc_ids.take(doc_idx).to_pylist(), offsets


def _to_npy_bytes(values: np.ndarray, seq_len: int) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values.reshape(-1, seq_len))
    return buffer.getvalue()
