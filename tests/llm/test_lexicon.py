from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from isohyet.llm import lexicon
from isohyet.llm.arrays import from_binary


def lookup_word_ids(word_index: lexicon.Lexicon, words: list[bytes]) -> list[int]:
    data, offsets = from_binary(pa.array(words, pa.binary()))
    return word_index.numbers(data, offsets[:-1], np.diff(offsets)).tolist()


@pytest.mark.parametrize("slot_bits", [1, 6, 21])
def test_similar_words_get_stable_unique_ids_despite_hash_collisions(
    monkeypatch, slot_bits
):
    monkeypatch.setattr(lexicon, "_SLOT_BITS", slot_bits)
    monkeypatch.setattr(lexicon, "_OPENING_WORDS", 20)
    monkeypatch.setattr(lexicon, "_WORDS_AT_ONCE", 7)
    fragments = [b"", b"a", b"\x00", b"\x0f", b"\x10", b"\xff"]
    similar_words = [
        byte * count + suffix
        for byte in fragments
        for count in range(20)
        for suffix in fragments
    ]
    rng = random.Random(0)
    word_index = lexicon.Lexicon()
    expected_ids = {}
    for batch_size in (0, 300, 1, 0, 2000, 2000):
        words = rng.choices(similar_words, k=batch_size)
        assert lookup_word_ids(word_index, words) == [
            expected_ids.setdefault(word, len(expected_ids)) for word in words
        ]
        assert word_index.words.to_pylist() == list(expected_ids)


def test_cached_short_words_skip_lookup(monkeypatch):
    word_index = lexicon.Lexicon()
    assert lookup_word_ids(word_index, [b"rain", b"wind", b"rain"]) == [0, 1, 0]
    monkeypatch.delattr(lexicon.Lexicon, "_looked_up")
    assert lookup_word_ids(word_index, [b"wind", b"rain"]) == [1, 0]
