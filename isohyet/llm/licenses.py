"""Detect license texts and notices using the Dice coefficient of word bigrams.

A license is usually a small part of a document, so each template is scored against its best-matching
passage. For a threshold t, a passage can match a template of n distinct bigrams only if it has between
n * t / (2 - t) and n * (2 - t) / t distinct bigrams, and the overlap reaches the lower bound. These size
bounds prune nearly all templates before any passage is scored, and limit the passages scored for the rest.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.llm.arrays import (
    lengths_to_offsets,
    find_sorted_indices,
    from_binary,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from isohyet.llm.corpus import annotate
from isohyet.llm.license_templates import LicenseTemplate, get_builtin_templates
from isohyet.llm.words import Words, ascii_lower

# Spelling variants mapped to their canonical form.
_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "https": "http",
}
_WORD_BYTES = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz0123456789"))
_START_BATCH_SIZE = 128
_EPSILON = 1e-9


class Match(NamedTuple):
    license: str
    dice: float
    shared_bigrams: int
    start_byte: int
    end_byte: int


def detect_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    *,
    threshold: float = 0.85,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``matches`` in each row's full text, plus the ``license`` and ``dice`` of the best match.

    Case, punctuation, line breaks and non-ASCII characters are ignored. Matches are ranked by Dice times
    shared bigrams, descending, with ties broken by template order. Each license is listed at most once, and
    matches that overlap a higher-ranked one are dropped. Null texts and texts without matches get an empty
    list and a null ``license`` and ``dice``. Rows are scanned independently, regardless of their ids.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    index = TemplateIndex(
        get_builtin_templates() if templates is None else templates, threshold
    )
    match_schema = "license string, dice double, shared_bigrams int, start_byte bigint, end_byte bigint"
    matches_df = annotate(
        docs,
        lambda texts: [index.search(texts)],
        f"matches array<struct<{match_schema}>>",
        keep,
    )
    return matches_df.withColumns(
        {name: F.get("matches", 0)[name] for name in ("license", "dice")}
    )


def normalised_words(text: str) -> list[str]:
    return [
        _SPELLINGS.get(word.lower(), word.lower())
        for word in re.findall("[A-Za-z0-9]+", text)
    ]


class TemplateIndex:
    """Per-template bigram sets, with an inverted index from bigrams to templates."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        words = sorted(
            {word for template in templates for word in normalised_words(template.text)}
        )
        word_to_id = {word: word_id for word_id, word in enumerate(words)}
        word_to_id |= {
            variant: word_to_id[word]
            for variant, word in _SPELLINGS.items()
            if word in word_to_id
        }
        self._spellings = pa.array(list(word_to_id), pa.large_binary())
        self._numbers = np.array([*word_to_id.values(), -1])
        self._base = len(words)

        def encode_bigrams(*phrases: str) -> np.ndarray:
            encoded = (
                [word_to_id[word] for word in normalised_words(phrase)]
                for phrase in phrases
            )
            return np.unique(
                [a * self._base + b for ids in encoded for a, b in zip(ids, ids[1:])]
            ).astype(int)

        bigram_sets = [encode_bigrams(template.text) for template in templates]
        sizes = np.array([len(bigrams) for bigrams in bigram_sets], int)
        if not len(sizes) or not sizes.all():
            raise ValueError(
                "there must be templates, and each needs two words at least"
            )
        self._bigrams, bigram_ids = np.unique(
            np.concatenate(bigram_sets), return_inverse=True
        )
        self._sets = np.split(bigram_ids, lengths_to_offsets(sizes)[1:-1])
        self._required = [
            find_sorted_indices(self._bigrams, encode_bigrams(*template.required))
            for template in templates
        ]
        self._postings = offsets_to_segment_ids(lengths_to_offsets(sizes))[
            np.argsort(bigram_ids, kind="stable")
        ]
        self._posting_bounds = lengths_to_offsets(np.bincount(bigram_ids))
        self._licenses = [template.license for template in templates]
        self._threshold = threshold
        self._fewest = sizes * threshold / (2 - threshold) - _EPSILON
        self._most = sizes * (2 - threshold) / threshold + _EPSILON

    def search(self, texts: pa.Array) -> list[list[Match]]:
        lowercased = ascii_lower(texts)
        words = Words.of(
            lowercased, inside=_WORD_BYTES.take(from_binary(lowercased)[0])
        )
        vocab_ids = self._numbers[
            pc.index_in(words.vocabulary, self._spellings).fill_null(-1).to_numpy()
        ]
        word_ids = np.where(
            vocab_ids >= 0, vocab_ids, self._base + np.arange(len(vocab_ids))
        )[words.codes]
        row_indices = offsets_to_segment_ids(words.bounds)
        is_known = word_ids < self._base
        starts = np.flatnonzero(
            is_known[:-1] & is_known[1:] & (row_indices[:-1] == row_indices[1:])
        )
        bigram_ids = np.full(len(word_ids), -1)
        bigram_ids[starts] = find_sorted_indices(
            self._bigrams, word_ids[starts] * self._base + word_ids[starts + 1]
        )

        matches = [[] for _ in range(len(texts))]
        for row_idx, template_idx in self._candidates(
            row_indices[bigram_ids >= 0], bigram_ids[bigram_ids >= 0]
        ):
            row_slice = slice(*words.bounds[row_idx : row_idx + 2])
            dice, overlap, first, last = self._best_passage(
                template_idx, word_ids[row_slice], bigram_ids[row_slice][:-1]
            )
            if dice >= self._threshold:
                byte_range = int(words.starts[row_slice][first]), int(
                    words.ends[row_slice][last + 1]
                )
                text_start = int(from_binary(texts)[1][row_idx])
                start, end = (offset - text_start for offset in byte_range)
                matches[row_idx].append(
                    Match(self._licenses[template_idx], dice, overlap, start, end)
                )
        return [_select_best_matches(row_matches) for row_matches in matches]

    def _candidates(
        self, row_indices: np.ndarray, bigram_ids: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the (row, template) index pairs that share enough distinct bigrams to possibly match."""
        row_indices, bigram_ids = np.divmod(
            np.unique(row_indices * len(self._bigrams) + bigram_ids), len(self._bigrams)
        )
        counts = np.diff(self._posting_bounds)[bigram_ids]
        template_indices = self._postings[
            concat_ranges(self._posting_bounds[bigram_ids], counts)
        ]
        pairs, overlaps = np.unique(
            np.repeat(row_indices, counts) * len(self._sets) + template_indices,
            return_counts=True,
        )
        candidate_pairs = pairs[overlaps >= self._fewest[pairs % len(self._sets)]]
        return [divmod(pair, len(self._sets)) for pair in candidate_pairs.tolist()]

    def _best_passage(
        self, template_idx: int, word_ids: np.ndarray, bigram_ids: np.ndarray
    ) -> tuple[float, int, int, int]:
        """Find the highest-scoring passage that contains the template's required phrases.

        Return its Dice coefficient, shared bigram count, and first and last bigram positions.
        """
        best = (0.0, 0, 0, 0)
        num_bigrams = len(bigram_ids)
        in_template = find_sorted_indices(self._sets[template_idx], bigram_ids) >= 0
        starts = min_ends = np.flatnonzero(in_template)
        for required_id in self._required[template_idx]:
            positions = np.append(
                np.flatnonzero(bigram_ids == required_id), num_bigrams
            )
            min_ends = np.maximum(
                min_ends, positions[np.searchsorted(positions, starts)]
            )
            if min_ends[0] == num_bigrams:
                return best

        # Count a bigram only if its previous occurrence is outside the passage.
        order = np.lexsort((word_ids[:-1], word_ids[1:]))
        prev_positions = np.empty(num_bigrams, int)
        prev_positions[order] = np.where(
            run_start_mask(word_ids[:-1][order], word_ids[1:][order]),
            -1,
            np.roll(order, 1),
        )
        for batch in np.split(
            np.arange(len(starts)),
            np.flatnonzero(np.diff(starts // _START_BATCH_SIZE)) + 1,
        ):
            batch_starts = starts[batch, None]
            min_start = starts[batch[0]]
            max_start = starts[batch[-1]]
            # After the last start, only distinct bigrams can end a passage; the size bound caps their number.
            tail_ends = (
                max_start
                + np.flatnonzero(prev_positions[max_start:] < max_start)[
                    : int(self._most[template_idx])
                ]
            )
            ends = np.append(np.arange(min_start, max_start), tail_ends)
            is_new = (prev_positions[ends] < batch_starts) & (ends >= batch_starts)
            sizes = is_new.cumsum(axis=1)
            overlaps = (is_new & in_template[ends]).cumsum(axis=1)
            dice = (
                (ends >= min_ends[batch, None])
                * 2
                * overlaps
                / (sizes + len(self._sets[template_idx]))
            )
            start_idx, end_idx = best_idx = np.unravel_index(dice.argmax(), dice.shape)
            if dice[best_idx] > best[0]:
                best = (
                    float(dice[best_idx]),
                    int(overlaps[best_idx]),
                    batch_starts[start_idx, 0],
                    ends[end_idx],
                )
            if best[0] == 1:
                break
        return best


def _select_best_matches(matches: list[Match]) -> list[Match]:
    def has_conflict(a: Match, b: Match) -> bool:
        return a.license == b.license or (
            a.start_byte < b.end_byte and b.start_byte < a.end_byte
        )

    selected = []
    for match in sorted(matches, key=lambda match: -match.dice * match.shared_bigrams):
        if not any(has_conflict(match, other) for other in selected):
            selected.append(match)
    return selected
