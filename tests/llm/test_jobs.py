"""Test the corpus jobs on edge-case rows with conflicting columns, on empty input, and against reference SQL."""

from __future__ import annotations

from collections import Counter

import pytest

from isohyet import cli
from isohyet.llm import jobs
from isohyet.llm.sql import load_sql
from tests.comparing import to_arrow_table, assert_same_rows, run_duckdb_query
from tests.llm.corpora import make_edge_case_rows

JOBS = list(cli.discover_jobs([jobs]).values())

# Expected output of each job for the row with null text.
EXPECTED_FOR_NULL_TEXT = {
    jobs.document_fingerprints: {"fingerprint": "0" * 16, "class_id": 0, "n_links": 0},
    jobs.piece_round_trip: {"token_ids": None, "n_tokens": 0, "round_trip": True},
    jobs.packed_tokens: {"doc_offset": 0, "n_tokens": 1},
    jobs.source_mix: {"size": 0, "taken": 0},
    jobs.language_predictions: {"lang_pred": "und", "score": 0},
    jobs.quality_verdicts: {"n_words": 0, "base_failed": True, "kept": False},
    jobs.near_duplicate_groups: {"n_shingles": 0, "component_id": 0, "kept": True},
    jobs.license_scan: {"license": None, "licenses": []},
    jobs.language_model_scores: {"n_tokens": 1, "n_known": 1, "n_pieces": 1},
    jobs.repeated_passages: {"n_bytes": 0, "n_removed": 0, "n_spans": 0},
}


@pytest.mark.parametrize("job", JOBS)
def test_returns_one_result_per_edge_case_row(spark, odd_corpus, overlapped, job):
    rows = overlapped(lambda job: to_arrow_table(job(spark, odd_corpus))).to_pylist()
    rows = [row for row in rows if not row.get("doc_offset")]
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    (null_text_row,) = (row for row in rows if row["doc_id"] == 0)
    assert {
        name: null_text_row[name] for name in EXPECTED_FOR_NULL_TEXT[job]
    } == EXPECTED_FOR_NULL_TEXT[job]


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, empty_corpus, overlapped, job):
    assert (
        overlapped(lambda job: to_arrow_table(job(spark, empty_corpus))).num_rows == 0
    )


@pytest.mark.parametrize("job", [jobs.quality_verdicts, jobs.near_duplicate_groups])
def test_job_matches_reference_sql(spark, small_corpus, overlapped, job):
    result = overlapped(lambda job: to_arrow_table(job(spark, small_corpus)))
    assert_same_rows(result, run_duckdb_query(small_corpus, load_sql(job.__name__)))


def test_cli_parses_job_options():
    options = cli.build_parser([jobs]).parse_args(
        ["source_mix", "corpus", "--weights", "3", "0.5"]
    )
    assert (options.job, options.weights) == ("source_mix", [3, 0.5])
