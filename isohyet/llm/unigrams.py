"""Unigram word-frequency baseline for language model scores."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.llm.arrays import from_binary, segment_sums, to_list_array
from isohyet.llm.corpus import Columns, annotate, map_batches, split_batches, text_bytes
from isohyet.llm.lexicon import Lexicon
from isohyet.llm.scratch import ScratchDir
from isohyet.llm.words import ascii_lower, is_word_byte, word_spans

_BATCH_BYTES = 8 << 20
_COMMON_WORD_BYTES = 32
_REMEMBERED_BYTES = 16 << 20


def unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    *,
    keep: Sequence[str] = ("doc_id",),
    common_words: int = 1 << 19,
) -> DataFrame:
    """Score each document with an add-one smoothed unigram model trained on ``train_docs``.

    ``n_tokens`` counts a text's ASCII-lowercased words plus an end token; a null text has only the end token.
    ``n_known`` counts those seen in training, and ``train_tokens`` is the total number of training tokens.
    ``base_score`` sums log10((count + 1) / (train_tokens + vocabulary size + 1)).
    Counts for up to ``common_words`` short words are sent to every task; the rest are looked up with a join.
    """
    scratch = ScratchDir(docs.sparkSession, "unigrams")
    counts = scratch.store(_word_counts(train_docs))
    num_end_tokens = train_docs.count()
    num_distinct, num_words = counts.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    scorer = _CommonWordScorer(_most_common(counts, common_words))
    schema = "n_tokens bigint, n_known bigint, base_score double, _rare array<binary>"
    scored = annotate(docs, scorer.score, schema, keep, batch_bytes=_BATCH_BYTES)
    scored = scratch.store(scored.withColumn("_row", F.monotonically_increasing_id()))
    rare_words = scored.select("_row", F.explode("_rare").alias("word")).join(
        counts.hint("merge"), "word"
    )
    rare_scores = rare_words.groupBy("_row").agg(
        F.count("*").alias("_known"), F.expr("sum(log10(count + 1)) AS _logs")
    )
    denominator = num_words + num_end_tokens + num_distinct + (num_end_tokens > 0) + 1
    log_count_sum = F.col("base_score") + F.col("_logs") + np.log10(num_end_tokens + 1)
    totals = {
        "n_known": F.col("n_known") + F.col("_known") + int(num_end_tokens > 0),
        "train_tokens": F.lit(num_words + num_end_tokens).cast("bigint"),
        "base_score": log_count_sum - F.col("n_tokens") * np.log10(denominator),
    }
    joined = scored.join(rare_scores, "_row", "left").fillna(0, ["_known", "_logs"])
    return joined.withColumns(totals).drop("_row", "_rare", "_known", "_logs")


class _CommonWordScorer:
    """Scores a task's batches using common-word counts, with a bounded cache of other words."""

    def __init__(self, common_counts: pa.Table):
        self._spellings = common_counts["word"].cast(pa.large_binary()).combine_chunks()
        self._logs = np.log10(np.append(common_counts["count"].to_numpy(), 0) + 1)
        self._lexicon: Lexicon | None = None

    def score(self, texts: pa.Array) -> Columns:
        """Return each text's token count, common-word count, summed log10(count + 1) and unscored words."""
        if (
            self._lexicon is None
            or self._lexicon.words.nbytes > self._spellings.nbytes + _REMEMBERED_BYTES
        ):
            self._lexicon = Lexicon()
            self._lexicon.extend(self._spellings)
        word_ids, bounds = _encode_words(texts, self._lexicon)
        rare_indices = np.flatnonzero(word_ids >= len(self._spellings))
        rare_bounds = np.searchsorted(rare_indices, bounds)
        rare_words = to_list_array(
            self._lexicon.words.take(word_ids[rare_indices]), rare_bounds
        )
        log_count_sums = segment_sums(self._logs.take(word_ids, mode="clip"), bounds)
        return (
            np.diff(bounds) + 1,
            np.diff(bounds - rare_bounds),
            log_count_sums,
            rare_words,
        )


def _encode_words(texts: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs of the ASCII-lowercased words and each text's offsets into them."""
    data, text_bounds = from_binary(ascii_lower(texts))
    starts, ends = word_spans(is_word_byte(data), text_bounds)
    return lexicon.numbers(data, starts, ends - starts), np.searchsorted(
        starts, text_bounds
    )


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial word counts, flushing at the memory limit and at the end of the partition."""
    lexicon, counts = Lexicon(), np.zeros(0, np.int64)
    for batch in split_batches(batches, _BATCH_BYTES):
        if lexicon.words.nbytes > _REMEMBERED_BYTES:
            yield lexicon.words, counts
            lexicon, counts = Lexicon(), counts[:0]
        word_ids, _ = _encode_words(batch[0], lexicon)
        counts = np.pad(counts, (0, len(lexicon) - len(counts)))
        np.add.at(counts, word_ids, 1)
    yield lexicon.words, counts


def _word_counts(docs: DataFrame) -> DataFrame:
    partial = map_batches(
        docs.select(text_bytes()), _partial_counts, "word binary, count bigint"
    )
    # Counts are already aggregated per task, so repartition first to skip Spark's map-side aggregation.
    return (
        partial.repartition("word").groupBy("word").agg(F.sum("count").alias("count"))
    )


def _most_common(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short words, using a histogram to pick the count threshold."""
    short_words = counts.where(F.length("word") <= _COMMON_WORD_BYTES)
    short_words = short_words.withColumn("bin", F.floor(4 * F.log2("count")))
    histogram = sorted(short_words.groupBy("bin").count().collect(), reverse=True)
    running_totals = np.cumsum([size for _, size in histogram])
    excluded_bins = [
        row.bin for row, total in zip(histogram, running_totals) if total > limit
    ]
    return (
        short_words.where(F.col("bin") > max(excluded_bins, default=-1))
        .drop("bin")
        .toArrow()
    )
