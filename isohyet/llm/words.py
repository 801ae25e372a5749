"""Split batches of UTF-8 text into words without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from isohyet.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    segment_sums,
    splitmix64,
    to_binary,
)

# A word is a run of anything but ASCII whitespace. Use this regex in Spark and ``is_word_byte`` in NumPy.
WORD = r"[^\x20\x09-\x0D]+"


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def is_character_start(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def is_capital(data: np.ndarray) -> np.ndarray:
    return (data >= ord("A")) & (data <= ord("Z"))


def ascii_lower(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    data, bounds = from_binary(texts)
    return to_binary(data | (is_capital(data).view(np.uint8) << 5), bounds)


def word_spans(
    inside: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run in the ``inside`` mask. Runs never cross text boundaries."""
    continues_word = np.zeros(len(inside) + 1, bool)
    continues_word[1:-1] = inside[1:] & inside[:-1]
    continues_word[text_bounds] = False
    return (
        np.flatnonzero(inside & ~continues_word[:-1]),
        np.flatnonzero(inside & ~continues_word[1:]) + 1,
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, in their original order."""

    codes: np.ndarray
    vocabulary: pa.Array  # the word for each code
    bounds: np.ndarray  # each text's offsets into codes
    starts: np.ndarray  # each word's byte offset in the batch
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, inside: np.ndarray | None = None) -> Words:
        """Split on whitespace, or use the ``inside`` mask of word bytes if provided."""
        data, text_bounds = from_binary(texts)
        inside = is_word_byte(data) if inside is None else inside
        starts, ends = word_spans(inside, text_bounds)
        encoded = to_binary(
            data[inside], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        bounds = np.searchsorted(starts, text_bounds)
        return cls(encoded.indices.to_numpy(), encoded.dictionary, bounds, starts, ends)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        data, bounds = from_binary(self.vocabulary)
        lengths = np.diff(bounds)
        indexed_bytes = (
            concat_ranges(np.ones_like(lengths), lengths) << 8 | data
        ).view(np.uint64)
        sums = segment_sums(splitmix64(indexed_bytes).view(np.int64), bounds)
        return splitmix64(sums.view(np.uint64))[self.codes]
