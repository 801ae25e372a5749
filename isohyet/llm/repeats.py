"""Exact substring deduplication with a suffix array.

Based on Lee et al., "Deduplicating training data makes language models better" (2022). A byte is repeated if
it is covered by a window of ``length`` bytes that also occurs earlier: in a document with a smaller id, or at
a smaller offset in the same document.

Sorting shuffles tens of bytes per suffix, so two lossless prefilters reduce the input. First, identical texts
and identical segments are deduplicated, keeping the earliest. Second, each window gets an *anchor* (a
minimizer): the substring of about two thirds of its length whose prefix has the smallest hash. Equal windows
have equal anchors, so a window with a unique anchor is itself unique. The remaining windows are resolved by
the suffix array in :mod:`~isohyet.llm.suffix_shards`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.columns import alias_columns
from isohyet.llm.arrays import (
    HASH_BASE,
    from_binary,
    run_starts_to_offsets,
    offsets_to_segment_ids,
    fast_window_hashes_at,
    run_start_mask,
    sliding_min,
    sliding_byte_view,
)
from isohyet.llm.corpus import (
    Columns,
    document_key,
    bind_once,
    map_batches,
    text_bytes,
    text_digest,
    replace_text,
)
from isohyet.llm.exchange import find_duplicate_key_records
from isohyet.llm.scratch import ScratchDir
from isohyet.llm.suffix_shards import sharded_first_occurrences
from isohyet.llm.words import WORD

# A run of consecutive windows in one text that share an anchor, beginning at ``start``.
_ANCHOR = np.dtype(
    [("key", "<u8"), ("text", "<i8"), ("start", "<u4"), ("count", "<u2")]
)
_WINDOW_BATCH_SIZE = 1 << 15


def with_repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Add ``spans``, each row's sorted, maximal (``start``, ``stop``) ranges of repeated UTF-8 bytes.

    Null text is treated as empty, and matches never cross document boundaries. Null ids sort last, and
    different texts with the same id are ordered by digest. Rows with the same id and text count as one
    document and get the same spans.
    """
    if length < 1:
        raise ValueError("length must be positive")
    scratch = ScratchDir(docs.sparkSession, "repeats")
    texts = docs.select(
        *alias_columns(
            key=document_key(), text=F.xxhash64("text"), content=text_bytes()
        )
    )
    text_sizes = scratch.store(
        texts.withColumn("content", F.length("content")).toDF("key", "text", "size")
    )
    text_sizes = text_sizes.where(F.col("size") >= length)
    unique_texts = text_sizes.groupBy(text_digest("key"), "text", "size").agg(
        F.min("key").alias("key")
    )
    unique_texts = scratch.store(unique_texts.select("key", "text"))

    total_bytes = text_sizes.agg(F.sum("size")).first()[0] or 0
    candidates = scratch.store(
        _find_candidate_windows(texts, length, total_bytes)
        .join(unique_texts, "text")
        .drop("text")
    )
    segments = scratch.store(
        _extract_candidate_segments(texts.select("key", "content"), candidates, length)
    )
    scratch.release(candidates)
    first_occurrences = sharded_first_occurrences(segments, length, scratch)

    duplicates = (
        text_sizes.join(unique_texts, "key", "anti")
        .selectExpr("key", "0L", f"size - {length - 1}")
        .distinct()
    )
    candidate_runs = segments.select("key", "start", "count").union(duplicates)
    spans = scratch.store(
        _compute_duplicate_spans(candidate_runs, first_occurrences, length)
    )
    scratch.release(segments)
    keyed_docs = docs.select(*alias_columns(key=document_key(), row=F.struct("*")))
    row_with_spans = F.col("row").withField("spans", F.coalesce("spans", F.array()))
    return (
        keyed_docs.join(spans.hint("merge"), "key", "left")
        .select(row_with_spans.alias("row"))
        .select("row.*")
    )


def bytes_outside_spans() -> Column:
    """Concatenate the bytes of ``text`` that lie outside its ``spans``."""
    return F.array_join(_parts_outside_spans(), "").cast("binary")


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove repeated bytes from each document, along with any partial UTF-8 characters this leaves.

    Rows without repeats are unchanged. Rows left with no words after removal are dropped.
    """
    annotated = with_repeated_spans(
        docs.select("doc_id", "text", F.struct("*").alias("row")), length
    )
    valid_parts = F.transform(
        _parts_outside_spans(),
        lambda part: F.btrim(F.make_valid_utf8(part), F.lit("�")),
    )
    is_unchanged = F.size("spans") == 0
    deduplicated = annotated.withColumn(
        "text",
        F.when(is_unchanged, F.col("text")).otherwise(F.array_join(valid_parts, "")),
    )
    return replace_text(
        deduplicated.where(is_unchanged | F.col("text").rlike(WORD)), F.col("text")
    )


def _parts_outside_spans() -> Column:
    """Return the substrings outside the spans. They may begin or end inside a multibyte character."""

    def extract_parts(data: Column) -> Column:
        starts = F.array_prepend("spans.stop", F.lit(0))
        stops = F.array_append("spans.start", F.length(data))
        return F.zip_with(
            starts, stops, lambda start, stop: data.substr(start + 1, stop - start)
        )

    return bind_once(text_bytes(), extract_parts).cast("array<string>")


def _find_candidate_windows(
    texts: DataFrame, length: int, total_bytes: int
) -> DataFrame:
    """Return, for each ``text`` hash, the ``runs`` of windows whose anchor also occurs elsewhere."""
    anchor_length = max(1, length * 2 // 3)

    def extract_anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        (data, offsets), text_hashes = (
            from_binary(batch["content"]),
            batch["text"].to_numpy(),
        )
        for base in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
            chunk = data[base : base + _WINDOW_BATCH_SIZE + length - 1]
            text_ids, starts, counts, positions = _group_windows_by_anchor(
                chunk, offsets - base, length, anchor_length
            )
            fields = (
                fast_window_hashes_at(chunk, positions, anchor_length),
                text_hashes[text_ids],
                base + starts - offsets[text_ids],
                counts,
            )
            yield np.asarray(np.rec.fromarrays(fields, _ANCHOR)).view(_ANCHOR)

    sorted_texts = texts.select("text", "content").sortWithinPartitions("text")
    duplicate_anchors = find_duplicate_key_records(
        sorted_texts,
        extract_anchors,
        _ANCHOR,
        2 * total_bytes // (length - anchor_length + 2),
    )
    return duplicate_anchors.groupBy("text").agg(
        F.expr("sort_array(collect_set(start << 32 | count)) AS runs")
    )


def _group_windows_by_anchor(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return (text index, start, count, anchor position) for each run of windows sharing an anchor position.

    Substrings are ranked by a short hash of their first eight bytes, so only the anchors need a full hash.
    """
    num_candidates = length - anchor_length + 1
    prefix_length = min(anchor_length, 8)
    position_mask = np.uint32(
        (1 << (_WINDOW_BATCH_SIZE + num_candidates).bit_length()) - 1
    )
    prefixes = sliding_byte_view(data.tobytes() + bytes(8), "<u8")[
        : len(data) - anchor_length + 1
    ]
    hashes = (prefixes * (HASH_BASE << 8 * (8 - prefix_length)) >> 32).astype(
        np.uint32
    ) & ~position_mask
    positions = (
        sliding_min(hashes | np.arange(len(hashes), dtype=np.uint32), num_candidates)
        & position_mask
    )

    is_run_start = run_start_mask(positions)
    boundaries = np.concatenate([offsets, offsets - length + 1])
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]] = (
        True
    )
    run_offsets = run_starts_to_offsets(is_run_start)
    text_ids = offsets_to_segment_ids(np.searchsorted(run_offsets[:-1], offsets))
    valid_runs = np.flatnonzero(run_offsets[:-1] + length <= offsets[1:][text_ids])
    return (
        text_ids[valid_runs],
        run_offsets[valid_runs],
        np.diff(run_offsets)[valid_runs],
        positions[run_offsets[valid_runs]],
    )


def _extract_candidate_segments(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Extract the ``content`` covered by each run of ``count`` candidate windows, splitting long runs."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            segments = []
            for key, content, runs in zip(*batch.columns):
                key, content = key.as_py(), content.as_py()
                starts, counts = np.divmod(runs.values.to_numpy(), 1 << 32)
                for run_start, run_stop in zip(
                    *_merge_intervals(starts, starts + counts)
                ):
                    for start in range(run_start, run_stop, _WINDOW_BATCH_SIZE):
                        count = min(run_stop - start, _WINDOW_BATCH_SIZE)
                        segments.append(
                            (
                                key,
                                start,
                                count,
                                content[start : start + count + length - 1],
                            )
                        )
            yield list(zip(*segments))

    candidate_texts = texts.join(candidates.hint("merge"), "key").dropDuplicates(
        ["key"]
    )
    return map_batches(
        candidate_texts,
        extract_segments,
        "key binary, start bigint, count bigint, content binary",
    )


def _compute_duplicate_spans(
    candidate_runs: DataFrame, first_occurrences: DataFrame, length: int
) -> DataFrame:
    """Return the byte spans covered by candidate windows that are not first occurrences."""

    def build_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            spans = []
            for endpoints in batch["edges"]:
                # First occurrences lie within candidate runs, so each endpoint starts or ends a run of repeats.
                starts, stops = np.sort(endpoints.values.to_numpy()).reshape(-1, 2).T
                spans.append(
                    list(
                        zip(
                            *_merge_intervals(
                                starts[starts < stops],
                                stops[starts < stops] + length - 1,
                            )
                        )
                    )
                )
            yield batch["key"], spans

    endpoints = F.flatten(F.collect_list(F.expr("array(start, start + count)"))).alias(
        "edges"
    )
    endpoints_by_doc = (
        candidate_runs.union(first_occurrences).groupBy("key").agg(endpoints)
    )
    return map_batches(
        endpoints_by_doc,
        build_spans,
        "key binary, spans array<struct<start int, stop int>>",
    )


def _merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[list[int], list[int]]:
    """Merge adjacent or overlapping intervals. Both ``starts`` and ``stops`` must be in ascending order."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    return starts[is_boundary[:-1]].tolist(), stops[is_boundary[1:]].tolist()
