from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from isohyet.llm import suffix_shards, suffix_sort
from isohyet.llm.corpus import read_documents
from isohyet.llm.pieces import decode
from tests.building import values
from tests.comparing import to_arrow_table
from tests.llm.brute_force import words
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)

STAGES = dict(corpus_pipeline.STAGES)

# IDs of the edge-case rows that each filtering stage removes.
REMOVED_IDS_BY_STAGE = {
    "quality_rules": [*range(11), None],
    "near_duplicates": [5, 30, 2**62, 40, None],
    "repeated_passages": [2**62, None],
}


@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, odd_corpus, overlapped, stage
):
    docs_df = read_documents(spark, odd_corpus)
    result = overlapped(
        lambda stage: to_arrow_table(STAGES[stage](spark, docs_df, odd_corpus))
    )
    assert set(result["key"].to_pylist()) == set(result["a.b"].to_pylist()) == {"extra"}
    assert stage == "sentencepiece" or result.schema == to_arrow_table(docs_df).schema
    if stage in REMOVED_IDS_BY_STAGE:
        assert Counter(
            result["doc_id"].to_pylist() + REMOVED_IDS_BY_STAGE[stage]
        ) == Counter(row[0] for row in make_edge_case_rows())


def test_pipeline_applies_every_stage_end_to_end(spark, vocabulary, tmp_path):
    passage = generate_text("passage", 60)
    clean_rows = [(n, generate_text(n, 300)) for n in range(10)]
    dirty_rows = [
        (20, "too short"),
        (21, clean_rows[0][1]),
        (22, apply_random_edits(clean_rows[1][1], 1, 2)),
    ]
    dirty_rows += [
        (23, f"{generate_text(23)}:{passage}"),
        (24, f"{generate_text(24)};{passage}"),
    ]
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, clean_rows + dirty_rows)
    )
    assert result_df.where("NOT round_trip").isEmpty()

    rows = values(decode(result_df, vocabulary))
    expected = dict([*clean_rows, dirty_rows[3], (24, f"{generate_text(24)};")])
    assert {doc_id for doc_id, _ in rows} == set(expected) and set(
        expected.items()
    ) <= set(rows)
    word_count = sum(len(words(text)) for text in expected.values())
    assert sum(len(words(text)) for _, text in rows) == pytest.approx(
        1.5 * word_count, abs=32
    )


def test_passage_shared_by_all_documents_is_deduplicated_without_distributed_sort(
    spark, monkeypatch
):
    monkeypatch.delattr(suffix_sort, "sample_sort")
    passage = generate_text("passage", 60)
    unique_rows = [(n, generate_text(n) + chr(33 + n)) for n in range(30)]
    rows = [(n, text + passage) for n, text in unique_rows]
    deduplicated_df = STAGES["repeated_passages"](spark, documents(spark, rows), "")
    assert values(deduplicated_df, "doc_id", "text") == [rows[0], *unique_rows[1:]]


def test_long_duplicate_passage_is_sorted_only_where_copies_differ(spark, monkeypatch):
    sorted_bytes = spark.sparkContext.accumulator(0)
    original_sort = suffix_shards.first_occurrences_in_block

    def count_bytes_and_sort(strings, length):
        sorted_bytes.add(sum(strings["size"].to_pylist()))
        return original_sort(strings, length)

    monkeypatch.setattr(
        suffix_shards, "first_occurrences_in_block", count_bytes_and_sort
    )
    passage = generate_text("passage", 3000)
    unique_rows = [(n, generate_text(n) + chr(33 + n)) for n in range(3)]
    rows = [(n, text + passage) for n, text in unique_rows]
    deduplicated_df = STAGES["repeated_passages"](spark, documents(spark, rows), "")
    assert values(deduplicated_df, "doc_id", "text") == [rows[0], *unique_rows[1:]]
    assert 0 < sorted_bytes.value < len(passage) / 4


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
