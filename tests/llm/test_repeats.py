from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from isohyet.llm import jobs, repeats, sample_sort, suffix_shards, suffix_sort
from isohyet.llm.arrays import lengths_to_offsets, fast_window_hashes_at
from isohyet.llm.scratch import ScratchDir
from isohyet.llm.suffix_orders import SymbolLayout, TripleSort
from tests.building import values
from tests.llm.brute_force import find_repeated_spans, remove_spans
from tests.llm.corpora import documents, generate_text, read_texts_by_id


def test_repeated_passage_removal_matches_brute_force(spark, small_corpus):
    texts = read_texts_by_id(small_corpus)
    expected = []
    for (doc_id, text), spans in zip(
        texts.items(), find_repeated_spans(texts.values(), 100)
    ):
        size = len((text or "").encode())
        remaining_bytes = b"".join(remove_spans(text, spans))
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining_bytes),
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert values(jobs.repeated_passages(spark, small_corpus)) == expected


def find_first_occurrences(spark, length: int) -> tuple[set, set]:
    """Return each window's first occurrence according to the suffix sort and a dictionary-based reference.

    The generated input strings share long, periodic and mutated passages.
    """
    rng = random.Random(length)
    base = bytes(rng.choices(b"\x00\xffa", k=3 * length + 20))
    strings = [pattern * length * 2 for pattern in (b"\x00", b"ab", b"abc", b"\x00")]
    for _ in range(60):
        data = bytearray(
            base[rng.randrange(length) :][: length + rng.randrange(length + 20)]
        )
        data[rng.randrange(len(data))] = rng.randrange(256)
        strings.append(bytes(data))
    rows = [(bytes([n]), 7, data) for n, data in enumerate(strings)]
    first_occurrences = {}
    for key, start, data in rows:
        for offset in range(len(data) - length + 1):
            first_occurrences.setdefault(
                data[offset : offset + length], (key, start + offset)
            )
    strings_df = spark.createDataFrame(rows, "key binary, start bigint, content binary")
    runs = values(
        suffix_sort.first_occurrences(
            strings_df, length, ScratchDir(spark, "test"), 12 * length
        )
    )
    return {(key, start + n) for key, start, count in runs for n in range(count)}, set(
        first_occurrences.values()
    )


@pytest.mark.parametrize("length", [1, 2, 37, 108, 150, 400])
def test_suffix_sort_finds_first_occurrences_at_every_recursion_depth(
    spark, overlapped, length
):
    actual, expected = overlapped(lambda length: find_first_occurrences(spark, length))
    assert actual == expected


@pytest.mark.parametrize("length", [2, 100, 150])
def test_multi_pass_suffix_sort_with_wide_ranks_matches_reference(
    spark, monkeypatch, length
):
    monkeypatch.setattr(suffix_sort, "NARROW_RANK_BYTES", 0)
    monkeypatch.setattr(sample_sort, "RECORDS_PER_PASS", 50 * length + 500)
    actual, expected = find_first_occurrences(spark, length)
    assert actual == expected


def make_overlapping_texts(length: int) -> list[str]:
    """Generate synthetic texts that share long, periodic and deliberately mutated passages."""
    rng = random.Random(length)
    base = "".join(rng.choices("\x00éab", k=4 * length + 20))
    texts = [pattern * length * 2 for pattern in ("\x00", "ab", "abc", "ba")]
    for _ in range(60):
        chars = list(
            base[rng.randrange(length) :][: length + rng.randrange(2 * length + 20)]
        )
        chars[rng.randrange(len(chars))] = chr(rng.randrange(128))
        texts.append("".join(chars))
    return texts


def assert_spans_are_exact(spark, texts: list[str], length: int) -> None:
    spans_df = repeats.with_repeated_spans(
        documents(spark, list(enumerate(texts))), length
    )
    spans = [
        list(map(tuple, row.spans)) for row in spans_df.orderBy("doc_id").collect()
    ]
    assert spans == [
        list(map(tuple, expected)) for expected in find_repeated_spans(texts, length)
    ]


@pytest.mark.parametrize("length", [1, 100, 400])
def test_shards_are_sorted_without_further_shuffles(spark, monkeypatch, length):
    monkeypatch.delattr(suffix_sort, "sample_sort")
    assert_spans_are_exact(spark, make_overlapping_texts(length), length)


def test_skewed_shard_key_falls_back_to_distributed_sort(spark, monkeypatch):
    sort_calls = []
    original_sort = suffix_sort.sample_sort
    monkeypatch.setattr(
        suffix_sort,
        "sample_sort",
        lambda *args: sort_calls.append(1) or original_sort(*args),
    )
    monkeypatch.setattr(suffix_shards, "CROWDED_BYTES", 2000)
    assert_spans_are_exact(spark, make_overlapping_texts(100), 100)
    assert len(sort_calls) == 3


def test_finds_repeats_within_segment_with_unique_shard_key(spark):
    assert_spans_are_exact(
        spark, ["a" * 100, "b" * 101, "cde" * 80, "0123456789" * 11], 100
    )


@pytest.mark.parametrize("length", [1, 2, 11, 12, 100, 400])
def test_each_window_has_one_anchor_shared_by_identical_windows(length):
    texts = [text.encode() for text in ["", "a", *make_overlapping_texts(length), ""]]
    data = np.frombuffer(b"".join(texts), np.uint8)
    anchor_width = max(1, length * 2 // 3)
    offsets = lengths_to_offsets(list(map(len, texts)))
    seen = []
    anchors = {}
    *runs, anchor_positions = repeats._group_windows_by_anchor(
        data, offsets, length, anchor_width
    )
    for text_index, run_start, count, anchor_position, anchor_hash in zip(
        *runs,
        anchor_positions,
        fast_window_hashes_at(data, anchor_positions, anchor_width),
    ):
        for start in range(run_start, run_start + count):
            seen.append((text_index, start - offsets[text_index]))
            assert start <= anchor_position <= start + length - anchor_width
            anchor = anchor_position - start, anchor_hash
            assert (
                anchors.setdefault(data[start : start + length].tobytes(), anchor)
                == anchor
            )
    assert seen == [
        (n, start)
        for n, text in enumerate(texts)
        for start in range(len(text) - length + 1)
    ]


def test_block_emits_distinct_triples_and_ranks_every_sampled_position():
    # Many distinct triples here share a prefix and suffix, so they collide in the same hash slot.
    text = (
        bytes(random.Random(0).choices(b"\x00a", weights=(12, 1), k=3600))
        + b"ab" * 1800
    )
    triple_sort = TripleSort(
        SymbolLayout(rings=12, width=12, step=1), np.dtype(">u4"), sampled=True
    )
    sampled_triples = [
        (text + text)[offset : offset + 36]
        for offset in range(len(text))
        if offset // 12 % 3
    ]
    ranks = {triple: rank for rank, triple in enumerate(sorted(set(sampled_triples)))}
    indices, memo = triple_sort.shortlist([text])
    records = triple_sort.records([text], indices)
    assert records.tobytes() == b"".join(ranks)
    result = triple_sort.result(
        indices, triple_sort.answers(records, 0, 1).tobytes(), memo
    )
    assert np.frombuffer(result, ">u4").tolist() == [
        ranks[triple] for triple in sampled_triples
    ]


def test_remove_repeats_preserves_first_occurrences_clean_rows_and_utf8_boundaries(
    spark,
):
    shared = generate_text("shared", 40)
    long_text = generate_text("long", 20_000)
    min_length_text = "".join(chr(33 + n * n % 89) + chr(48 + n) for n in range(50))
    rows = [
        (None, f"late:{shared}", "late:"),
        (1, f"{shared}é1", f"{shared}é1"),
        (2, f"<{shared}è2", "<2"),
        (2, f"<{shared}è2", "<2"),
        (3, f"({min_length_text})", f"({min_length_text})"),
        (
            4,
            f"[{min_length_text}] {min_length_text[:99]} ",
            f"[] {min_length_text[:99]} ",
        ),
        (5, min_length_text[:50], min_length_text[:50]),
        (6, min_length_text[50:], min_length_text[50:]),
        (7, None, None),
        (8, long_text, long_text),
        (9, f"!{long_text}?", "!?"),
    ]
    docs_df = documents(
        spark, [*(row[:2] for row in rows), (10, long_text), (11, f" {shared}\n")]
    )
    deduplicated_df = repeats.remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(doc_id, text, text and len(text)) for doc_id, _, text in rows]
    assert values(deduplicated_df, "doc_id", "text", "n_chars") == expected
