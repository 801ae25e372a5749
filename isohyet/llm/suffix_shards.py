"""Sharded suffix array. Equal windows always land in the same shard, so the text is shuffled only once.

Equal windows share a minimizer (``label``): the minimum hash over substrings one fifth of the window length.
Strings are split into segments where the minimizer changes, and segments are hash-partitioned into shards by
minimizer. Each shard's suffixes are sorted block by block with the difference-cover algorithm in
:mod:`~isohyet.llm.suffix_sort`. Only skewed labels that are too large for one block need the distributed
sort, which shuffles tens of bytes per input byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.llm.arrays import (
    from_binary,
    run_starts_to_offsets,
    duplicate_mask,
    sliding_argmin,
    slice_by_size,
    fast_window_hashes,
    concat_ranges,
    run_start_mask,
    segment_sums,
    to_list_array,
)
from isohyet.llm.corpus import Columns, annotate, map_groups
from isohyet.llm.scratch import ScratchDir
from isohyet.llm.suffix_sort import first_occurrences, first_occurrences_in_block
from isohyet.operators.joins import choose_join_strategy
from isohyet.workspace import get_shuffle_partitions

# Skew threshold: a label whose segments exceed this total size is sorted across multiple tasks.
CROWDED_BYTES = 1 << 20

_SHARD_BYTES = 1 << 21
_BLOCK_BYTES = 1 << 17
_HASH_BATCH_BYTES = 1 << 16


def sharded_first_occurrences(
    strings: DataFrame, length: int, scratch: ScratchDir
) -> DataFrame:
    """Sharded version of :func:`~isohyet.llm.suffix_sort.first_occurrences`. Adjacent runs may be unmerged."""
    segmented = scratch.store(_with_cuts(strings, length))
    segments = segmented.select("*", F.inline("cuts")).selectExpr(
        "label",
        "key",
        "start + offset AS start",
        "pivot",
        "size",
        "substring(content, offset + 1, size) AS content",
    )
    total_bytes = segments.agg(F.sum("size")).first()[0] or 0
    num_shards = max(
        get_shuffle_partitions(strings.sparkSession), total_bytes // _SHARD_BYTES
    )
    skewed_labels = scratch.store(_find_skewed_labels(segments))
    if skewed_labels.isEmpty():
        return _find_first_occurrences_in_shards(segments, length, num_shards)

    # Most skew comes from copies of a common passage, which fit in one block after deduplication.
    skewed_labels = skewed_labels.hint(choose_join_strategy(skewed_labels))
    grouped = segments.join(skewed_labels, "label", "semi").groupBy(
        "label", "pivot", "size", "content"
    )
    deduped = grouped.agg(F.expr("min(struct(key, start)) AS place"))
    deduped = scratch.store(
        deduped.select("label", "place.*", "pivot", "size", "content")
    )
    still_skewed = scratch.store(_find_skewed_labels(deduped))
    non_skewed = segments.join(skewed_labels, "label", "anti").union(
        deduped.join(still_skewed, "label", "anti")
    )
    first_runs = _find_first_occurrences_in_shards(non_skewed, length, num_shards)
    if still_skewed.isEmpty():
        return first_runs
    return first_runs.union(
        first_occurrences(deduped.join(still_skewed, "label", "semi"), length, scratch)
    )


def _find_skewed_labels(segments: DataFrame) -> DataFrame:
    sizes = segments.groupBy("label").agg(F.sum("size").alias("size"))
    return sizes.where(F.col("size") > CROWDED_BYTES).select("label")


def _with_cuts(strings: DataFrame, length: int) -> DataFrame:
    """Add ``cuts``: each segment's ``label``, ``offset``, ``size`` and minimizer position (``pivot``)."""
    minimizer_width = -(-length // 5)

    def compute_cuts(contents: pa.Array) -> Columns:
        data, bounds = from_binary(contents)
        window_starts = concat_ranges(bounds[:-1], np.diff(bounds) - length + 1)
        hashes = fast_window_hashes(data, minimizer_width)
        pivots = sliding_argmin(hashes, length - minimizer_width + 1).take(
            window_starts
        )
        labels = hashes.take(pivots).view(np.int64)
        is_run_start = run_start_mask(labels)
        is_run_start[np.searchsorted(window_starts, bounds[:-1])] = True
        runs = run_starts_to_offsets(is_run_start)
        starts = window_starts[runs[:-1]]
        offsets = starts - bounds[np.searchsorted(bounds, starts, "right") - 1]
        fields = (
            labels[runs[:-1]],
            offsets,
            np.diff(runs) + length - 1,
            pivots[runs[:-1]] - starts,
        )
        cuts = pa.StructArray.from_arrays(fields, ["label", "offset", "size", "pivot"])
        return [to_list_array(cuts, np.searchsorted(starts, bounds))]

    keep_cols = ["key", "start", "content"]
    schema = "cuts array<struct<label bigint, offset int, size int, pivot int>>"
    return annotate(
        strings,
        compute_cuts,
        schema,
        keep_cols,
        of=F.col("content"),
        batch_bytes=_HASH_BATCH_BYTES,
    )


def _find_first_occurrences_in_shards(
    segments: DataFrame, length: int, num_shards: int
) -> DataFrame:
    """Return the runs of first occurrences, keeping only the earliest of any duplicate segments.

    Equal windows have their minimizer at the same offset. After deduplication, a segment therefore needs no
    suffix comparisons if its label is unique and all of its windows cover its pivot.
    """

    def process_shard(shard: pa.Table) -> Columns:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("label", "key", "start")]
        )
        codes = shard["content"].combine_chunks().dictionary_encode().indices.to_numpy()
        shard = shard.take(np.unique(codes, return_index=True)[1])
        window_counts = shard["size"].to_numpy() - length + 1
        may_repeat = duplicate_mask(run_start_mask(shard["label"].to_numpy()))
        may_repeat |= shard["pivot"].to_numpy() < window_counts - 1
        unique = np.flatnonzero(~may_repeat)
        to_compare = np.flatnonzero(may_repeat)
        candidates = shard.take(to_compare)
        results = [(unique, np.zeros_like(unique), window_counts[unique])]
        label_bounds = run_starts_to_offsets(
            run_start_mask(candidates["label"].to_numpy())
        )
        for block in slice_by_size(
            segment_sums(candidates["size"].to_numpy(), label_bounds), _BLOCK_BYTES
        ):
            start = label_bounds[block.start]
            stop = label_bounds[block.stop]
            rows, offsets, counts = first_occurrences_in_block(
                candidates[start:stop], length
            )
            results.append((to_compare[start + rows], offsets, counts))
        rows, offsets, counts = np.concatenate(results, axis=1)
        return (
            shard["key"].take(rows).combine_chunks(),
            shard["start"].to_numpy()[rows] + offsets,
            counts,
        )

    sharded = segments.withColumn("shard", F.pmod(F.hash("label"), F.lit(num_shards)))
    return map_groups(
        sharded, "shard", process_shard, "key binary, start bigint, count bigint"
    )
