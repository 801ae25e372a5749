from __future__ import annotations

import os
from pathlib import Path

import pytest

from isohyet.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    read_texts_by_id,
    write_corpus,
)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def small_corpus(tmp_path_factory) -> str:
    """Write the smallest sample corpus plus the edge-case texts, all with unique ids."""
    sample = read_texts_by_id(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"))
    return write_corpus(
        tmp_path_factory.mktemp("small"),
        enumerate([*sample.values(), *EDGE_CASE_TEXTS]),
    )


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd"), make_edge_case_rows(), CONFLICTING_COLUMNS
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("none"), [])
