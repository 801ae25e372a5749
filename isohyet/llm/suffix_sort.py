"""Distributed suffix sorting using the difference-cover algorithm (DC3).

Based on Kärkkäinen and Sanders, "Simple linear work suffix array construction" (2003), and Kulla and
Sanders, "Scalable parallel suffix array construction" (2007):

1. Sort the triples at the sampled positions (1 and 2 modulo 3) and use each rank as a lexicographic name.
2. Recurse on the strings of names to rank the sampled suffixes.
3. Merge in the remaining suffixes. Comparing any two takes at most two symbols and one rank.

The text is stored in *blocks* of bounded size, and every sort is a sample sort across all blocks. Only
fixed-length prefixes matter here, so the recursion stops once a triple spans that length. Text symbols are
overlapping 12-byte windows, one per byte offset. Similar strings are co-located and phase-aligned, so most
duplicate records fall in the same block and are deduplicated before the shuffle.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.llm.arrays import (
    from_binary,
    run_starts_to_offsets,
    fast_window_hashes,
    concat_ranges,
    run_start_mask,
    pack_hash_positions,
)
from isohyet.llm.corpus import Columns, annotate, map_batches, iter_rows, split_batches
from isohyet.llm.sample_sort import SortSpec, sample_sort
from isohyet.llm.scratch import ScratchDir
from isohyet.llm.suffix_orders import (
    STRINGS,
    SymbolLayout,
    SuffixSort,
    TripleSort,
    WindowSort,
)

# Below this text size, 32-bit ranks let every bucket grow to eight times its expected size.
NARROW_RANK_BYTES = 1 << 29

_TEXT_LAYOUT = SymbolLayout(rings=12, width=12, step=1)
_HASH_BATCH_BYTES = 1 << 15

Blocks = TypeVar("Blocks")


def first_occurrences(
    strings: DataFrame, length: int, scratch: ScratchDir, block_bytes: int = 1 << 19
) -> DataFrame:
    """Return runs (``key``, ``start``, ``count``) of positions where a ``length``-byte window first occurs.

    Each row of ``strings`` holds at least ``length`` bytes of ``content`` from offset ``start`` of document
    ``key``. Positions are ordered by key and start. Prefix fingerprints are compared only between adjacent
    suffixes in sorted order, so the collision probability grows only linearly with the text size.
    """
    depth = -(-length // _TEXT_LAYOUT.width)
    numbered = scratch.store(_with_number_and_pivot(strings, length))
    blocks = scratch.store(_pack_into_blocks(numbered, depth, block_bytes))
    scratch.release(numbered)
    size = blocks.agg(F.sum("size")).first()[0] or 0
    sorter = _TableSorter(
        np.dtype(">u4" if size < NARROW_RANK_BYTES else ">u8"), scratch, size
    )

    ranks = sorter.rank_samples(blocks.select("block", "symbols"), _TEXT_LAYOUT, depth)
    text = sorter.beside(blocks, ranks).select("block", "symbols", "ranks", "strings")
    bitmaps = sample_sort(
        text,
        WindowSort(SuffixSort(_TEXT_LAYOUT, sorter.rank), length),
        size,
        scratch,
        [ranks],
    )
    return _bitmaps_to_runs(
        blocks.select("block", "keys", "starts", "strings").join(
            bitmaps.hint("merge"), "block"
        )
    )


def first_occurrences_in_block(
    strings: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return runs (row, offset, count) of positions where a ``length``-byte window first occurs in a block.

    ``strings`` needs ``content`` and ``pivot`` columns. All adjacent prefixes are compared byte by byte.
    """
    depth = -(-length // _TEXT_LAYOUT.width)
    sorter = _BlockSorter(np.dtype(">u4"))
    text, layout = _build_block_text(strings, np.arange(len(strings)), depth)
    (ranks,) = sorter.rank_samples([text], _TEXT_LAYOUT, depth)
    positions, _ = WindowSort(SuffixSort(_TEXT_LAYOUT, sorter.rank), length).shortlist(
        [text, ranks, layout.tobytes()]
    )
    return _positions_to_runs(np.sort(positions), layout["place"])


@dataclass(frozen=True)
class _Sorter(ABC, Generic[Blocks]):
    """Base class for the DC3 recursion. Each input and output block holds a single symbol buffer."""

    rank: np.dtype

    def rank_samples(self, blocks: Blocks, level: SymbolLayout, depth: int) -> Blocks:
        """Rank the sampled suffixes of a level by their first ``depth`` symbols."""
        names = self._sort(blocks, TripleSort(level, self.rank, sampled=True))
        return self._rank_suffixes(names, level.of_names(self.rank), -(-depth // 3))

    def _rank_suffixes(self, names: Blocks, level: SymbolLayout, depth: int) -> Blocks:
        if depth <= 3:
            return self._sort(names, TripleSort(level, self.rank, sampled=False), names)
        ranks = self.rank_samples(names, level, depth)
        return self._sort(
            self.beside(names, ranks), SuffixSort(level, self.rank), names, ranks
        )

    @abstractmethod
    def beside(self, blocks: Blocks, ranks: Blocks) -> Blocks: ...

    @abstractmethod
    def _sort(self, blocks: Blocks, spec: SortSpec, *to_release: Blocks) -> Blocks: ...


@dataclass(frozen=True)
class _TableSorter(_Sorter[DataFrame]):
    """Distributed sorter for a DataFrame in which each row holds a ``block`` ID and its buffers."""

    scratch: ScratchDir
    size: int

    def beside(self, blocks: DataFrame, ranks: DataFrame) -> DataFrame:
        return blocks.join(ranks.toDF("block", "ranks").hint("merge"), "block")

    def _sort(
        self, blocks: DataFrame, spec: SortSpec, *to_release: DataFrame
    ) -> DataFrame:
        return sample_sort(blocks, spec, self.size, self.scratch, to_release)


class _BlockSorter(_Sorter[list[bytes]]):
    """In-memory sorter for a single block, where ``shortlist`` already gives the full sort order."""

    def beside(self, blocks: list[bytes], ranks: list[bytes]) -> list[bytes]:
        return blocks + ranks

    def _sort(
        self, blocks: list[bytes], spec: SortSpec, *to_release: list[bytes]
    ) -> list[bytes]:
        indices, state = spec.shortlist(blocks)
        return [
            spec.result(
                indices, np.arange(len(indices)).astype(self.rank).tobytes(), state
            )
        ]


def _with_number_and_pivot(strings: DataFrame, length: int) -> DataFrame:
    """Add a row ID (``number``), the minimum substring hash (``least``) and its offset (``pivot``).

    IDs increase with key and start. Strings that mostly overlap tend to share the same minimum hash.
    """
    minimizer_width = -(-length // 3)

    def find_minimizers(contents: pa.Array) -> Columns:
        data, bounds = from_binary(contents)
        hashes = pack_hash_positions(fast_window_hashes(data, minimizer_width))
        reduce_bounds = np.column_stack(
            [bounds[:-1], bounds[1:] - minimizer_width + 1]
        ).ravel()[:-1]
        min_hashes, positions = np.divmod(
            np.minimum.reduceat(hashes, reduce_bounds)[::2], 1 << 32
        )
        return min_hashes.astype(np.int64), positions.astype(np.int64) - bounds[:-1]

    ordered = strings.orderBy("key", "start").withColumn(
        "number", F.monotonically_increasing_id()
    )
    keep_cols = ["number", "key", "start", "content"]
    schema = "least bigint, pivot bigint"
    return annotate(
        ordered,
        find_minimizers,
        schema,
        keep_cols,
        of=F.col("content"),
        batch_bytes=_HASH_BATCH_BYTES,
    )


def _build_block_text(
    rows: pa.Table | pa.RecordBatch, string_ids: np.ndarray, depth: int
) -> tuple[bytes, np.ndarray]:
    """Return a block's text buffer and the layout of its strings.

    Padding phase-aligns the pivots and keeps ring lengths divisible by three at every recursion level.
    """
    period = 3 * _TEXT_LAYOUT.width
    while (depth := -(-depth // 3)) > 3:
        period *= 3
    data, bounds = from_binary(rows["content"])
    sizes = np.diff(bounds)
    pivots = bounds[:-1] + rows["pivot"].to_numpy()
    starts = bounds[:-1] + np.cumsum(-np.diff(pivots, prepend=0) % period)
    text = np.zeros(-(-(starts[-1] + sizes[-1]) // period) * period, np.uint8)
    text[concat_ranges(starts, sizes)] = data
    return text.tobytes(), np.rec.fromarrays([string_ids, starts, sizes], STRINGS)


def _pack_into_blocks(numbered: DataFrame, depth: int, block_bytes: int) -> DataFrame:
    """Pack strings into blocks, co-locating similar strings."""

    def build_block(batch: pa.RecordBatch) -> list:
        text, layout = _build_block_text(batch, batch["number"].to_numpy(), depth)
        source_locations = batch["key"].to_pylist(), batch["start"].to_pylist()
        return [len(text), *source_locations, layout.tobytes(), text]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for block_id, batch in zip(block_ids, split_batches(batches, block_bytes)):
            yield [
                [value] for value in (block_id, *build_block(batch.sort_by("number")))
            ]

    clustered = numbered.orderBy("least", "number").select(
        "number", "key", "start", "pivot", "content"
    )
    metadata_schema = "keys array<binary>, starts array<bigint>, strings binary"
    return map_batches(
        clustered,
        pack_partition,
        f"block bigint, size bigint, {metadata_schema}, symbols binary",
    )


def _bitmaps_to_runs(block_bitmaps: DataFrame) -> DataFrame:
    """Convert each block's position bitmap to runs of offsets in the source documents."""

    def decode_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, keys, starts, layout, bitmap in iter_rows(batches):
            positions = np.flatnonzero(
                np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
            )
            string_indices, offsets, counts = _positions_to_runs(
                positions, np.frombuffer(layout, STRINGS)["place"]
            )
            yield [keys[i] for i in string_indices], offsets + np.array(starts)[
                string_indices
            ], counts

    return map_batches(
        block_bitmaps, decode_bitmaps, "key binary, start bigint, count bigint"
    )


def _positions_to_runs(
    positions: np.ndarray, string_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run-length encode sorted positions as (string index, offset, count), relative to ``string_starts``."""
    string_indices = np.searchsorted(string_starts, positions, "right") - 1
    runs = run_starts_to_offsets(
        run_start_mask(positions - np.arange(len(positions)), string_indices)
    )
    string_indices = string_indices[runs[:-1]]
    return (
        string_indices,
        positions[runs[:-1]] - string_starts[string_indices],
        np.diff(runs),
    )
