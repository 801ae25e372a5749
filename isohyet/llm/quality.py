"""Rule-based quality filtering as a short-circuit cascade.

Every rule is profiled on a sample. The rules then run in descending order of rejections per second, and each
evaluates only the documents that passed all earlier rules. The order affects runtime and which rule is
reported as the rejection reason, never whether a document is kept.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from isohyet.llm.arrays import (
    from_binary,
    duplicate_mask,
    offsets_to_segment_ids,
    run_start_mask,
    segment_sums,
    stable_lexsort,
)
from isohyet.llm.corpus import Columns, annotate, map_batches, split_batches, text_bytes
from isohyet.llm.words import Words, is_capital, is_character_start, is_word_byte

_log = logging.getLogger(__name__)


def _make_byte_counter(
    predicate: Callable[[np.ndarray], np.ndarray],
) -> Callable[[pa.Array], np.ndarray]:
    def count_bytes(texts: pa.Array) -> np.ndarray:
        data, offsets = from_binary(texts)
        return segment_sums(predicate(data), offsets)

    return count_bytes


def _make_character_counter(characters: bytes) -> Callable[[pa.Array], np.ndarray]:
    return _make_byte_counter(np.isin(np.arange(256), list(characters)).take)


def _count_words(texts: pa.Array) -> np.ndarray:
    data, offsets = from_binary(texts)
    in_word = is_word_byte(data)
    prev_in_word = np.append(False, in_word)
    prev_in_word[offsets] = False
    return segment_sums(in_word & ~prev_in_word[:-1], offsets)


def _encode_nonblank_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and dictionary code of each line that contains a word."""
    data, _ = from_binary(texts)
    lines = Words.of(texts, inside=data != ord("\n"))
    has_word = np.logical_or.reduceat(is_word_byte(data), lines.starts)
    return offsets_to_segment_ids(lines.bounds)[has_word], lines.codes[has_word]


def _count_lines(texts: pa.Array) -> np.ndarray:
    return np.bincount(_encode_nonblank_lines(texts)[0], minlength=len(texts))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    text_ids, line_codes = _encode_nonblank_lines(texts)
    order = stable_lexsort(line_codes)
    return np.bincount(
        text_ids[order[~run_start_mask(line_codes[order], text_ids[order])]],
        minlength=len(texts),
    )


def _count_repeated_words(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    text_ids = offsets_to_segment_ids(words.bounds)
    codes = words.codes.astype(np.int64)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigrams = codes[starts] * len(words.vocabulary) + codes[starts + 1]
    third_words = codes[starts + 2]
    order = stable_lexsort(bigrams, third_words)
    starts = starts[order]
    repeated_starts = starts[
        duplicate_mask(
            run_start_mask(bigrams[order], third_words[order], text_ids[starts])
        )
    ]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return segment_sums(is_repeated, words.bounds)


METRICS: dict[str, Callable[[pa.Array], np.ndarray]] = {
    "n_words": _count_words,
    # Code points inside words.
    "word_chars": _make_byte_counter(
        lambda data: is_word_byte(data) & is_character_start(data)
    ),
    "n_symbols": _make_character_counter(b"#*$%&|<>"),
    "n_digits": _make_character_counter(b"0123456789"),
    "n_capitals": _make_byte_counter(is_capital),
    # Lines that contain a word, and how many of those duplicate an earlier line.
    "n_lines": _count_lines,
    "n_dup_lines": _count_duplicate_lines,
    # Words covered by a trigram that occurs more than once in the text, including its first occurrence.
    "n_repeat_words": _count_repeated_words,
}


class LazyMetrics(dict):
    """The :data:`METRICS` for a batch of ``texts``, keyed by name and computed on first access."""

    def __init__(self, texts: pa.Array):
        super().__init__()
        self.texts = texts

    def __missing__(self, name: str) -> np.ndarray:
        self[name] = METRICS[name](self.texts)
        return self[name]

    def where(self, mask: np.ndarray) -> LazyMetrics:
        filtered = LazyMetrics(self.texts.filter(mask))
        filtered.update((name, values[mask]) for name, values in self.items())
        return filtered


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[LazyMetrics], np.ndarray]


MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

RULES = (
    Rule("too_short", lambda m: m["n_words"] < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda m: 100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"],
    ),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("tiny_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    Rule("huge_words", lambda m: m["word_chars"] > 15 * m["n_words"]),
    Rule("mostly_capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule("mostly_digits", lambda m: 2 * m["n_digits"] > m["word_chars"]),
)


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    keep: Sequence[str] = ("doc_id",),
    sample_rows: int = 2_000,
) -> DataFrame:
    """Annotate each row with the metrics named in ``report``, a ``kept`` flag, and the ``rejected_by`` rule.

    Null text is treated as empty, and so is too short. Rows are evaluated independently, regardless of id.
    If several rules fail, the first to run is reported. A sample of about ``sample_rows`` rows sets the order.
    """
    cascade = plan_cascade(docs, rules, sample_rows)

    def evaluate_batch(texts: pa.Array) -> Columns:
        metrics, remaining = LazyMetrics(texts), np.arange(len(texts))
        report_columns = [metrics[name] for name in report]
        is_kept = np.ones(len(texts), bool)
        rejected_by = np.full(len(texts), None)
        for rule in cascade:
            is_rejected = rule.rejects(metrics)
            is_kept[remaining[is_rejected]], rejected_by[remaining[is_rejected]] = (
                False,
                rule.name,
            )
            if is_rejected.all():
                break
            if is_rejected.any():
                metrics, remaining = (
                    metrics.where(~is_rejected),
                    remaining[~is_rejected],
                )
        return *report_columns, is_kept, rejected_by

    schema = ", ".join(
        [*(f"{name} bigint" for name in report), "kept boolean, rejected_by string"]
    )
    return annotate(docs, evaluate_batch, schema, keep)


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass every rule, with all columns unchanged."""
    evaluated = evaluate_rules(
        docs.selectExpr("struct(*) AS row", "text"), rules, keep=["row"]
    )
    return evaluated.where("kept").select("row.*")


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int
) -> list[Rule]:
    """Profile each rule independently on a sample, on the executors, and order the rules by efficiency."""

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            seconds, rejection_masks = [], []
            for rule in rules:
                start_time = time.thread_time()
                rejection_masks.append(rule.rejects(LazyMetrics(batch[0])).tolist())
                seconds.append(time.thread_time() - start_time)
            yield [seconds], [rejection_masks]

    sample = docs.select(text_bytes()).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    profiles = map_batches(
        sample, profile_rules, "seconds array<double>, rejected array<array<boolean>>"
    ).collect()
    if not profiles or not rules:
        return list(rules)
    costs = np.sum([profile.seconds for profile in profiles], axis=0)
    cascade = [
        rules[i]
        for i in order_rules_by_efficiency(
            costs, np.hstack([profile.rejected for profile in profiles])
        )
    ]
    _log.info(
        "quality rules run in the order %s", ", ".join(rule.name for rule in cascade)
    )
    return cascade


def order_rules_by_efficiency(
    costs: np.ndarray, rejection_masks: np.ndarray
) -> list[int]:
    """Greedily order rules by rejections per unit cost, given a rules-by-documents rejection matrix.

    Only documents that pass the rules already selected are counted, so a rule gets no credit for overlap
    with an earlier one. Ties go to the cheaper rule.
    """
    order = []
    remaining = sorted(range(len(costs)), key=costs.__getitem__)
    while remaining:
        best = max(
            remaining, key=lambda i: rejection_masks[i].sum() / max(costs[i], 1e-9)
        )
        remaining.remove(best)
        order.append(best)
        rejection_masks = rejection_masks[:, ~rejection_masks[best]]
    return order
