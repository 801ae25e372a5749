from __future__ import annotations

from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from isohyet.llm import packing, pieces
from isohyet.llm.corpus import read_documents
from tests.building import values


@settings(deadline=None, derandomize=True)
@given(
    capacity=st.integers(1, 40),
    sizes=st.lists(st.integers(0, 1000), min_size=1, max_size=80),
)
def test_best_fit_decreasing_matches_linear_search(capacity, sizes):
    lengths = np.array(sizes) % capacity + 1
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    assert sorted(
        np.bincount(packing.best_fit_decreasing(lengths, capacity), lengths)
    ) == sorted(loads)


def test_written_matrices_contain_each_token_once_with_little_padding(
    spark, small_corpus, vocabulary, tmp_path
):
    docs_df = read_documents(spark, small_corpus).coalesce(2)
    sequence_length = 512
    matrices_df = packing.pack(docs_df, vocabulary, sequence_length=sequence_length)
    written_df = packing.write_packed(matrices_df, str(tmp_path / "packed"))

    restored = defaultdict(list)
    for doc_id, offset, ids in values(
        packing.unpack(written_df), "doc_id", "doc_offset", "ids"
    ):
        assert offset == len(restored[doc_id]) and offset % sequence_length == 0
        restored[doc_id] += np.frombuffer(ids, vocabulary.id_type).tolist()
    expected = {
        doc_id: [*(ids or []), vocabulary.end_id]
        for doc_id, ids in values(pieces.encode(docs_df, vocabulary))
    }
    assert restored == expected

    total_capacity = 0
    for matrix in written_df.collect():
        ids, positions = packing.load_matrix(matrix.input_ids), packing.load_matrix(
            matrix.position_ids
        )
        assert ids.shape == positions.shape == (len(ids), sequence_length)
        assert set(range(0, ids.size + 1, sequence_length)) <= set(matrix.cu_seqlens)
        lengths = np.diff(matrix.cu_seqlens)
        assert positions.ravel().tolist() == [
            n for length in lengths for n in range(length)
        ]
        total_capacity += ids.size
    assert sum(map(len, expected.values())) > 0.97 * total_capacity


def test_matrix_ids_are_unique_across_pools_in_one_task(
    spark, small_corpus, vocabulary
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 190)
    docs_df = read_documents(session, small_corpus).coalesce(1)
    matrices_df = packing.pack(docs_df, vocabulary, pool_tokens=1)
    segments = values(
        packing.unpack(matrices_df), "matrix_id", "sequence", "start", "n_tokens"
    )
    assert len({segment[0] for segment in segments}) >= 3
    assert len({segment[:3] for segment in segments}) == len(segments)
    encoded = values(pieces.encode(docs_df, vocabulary))
    assert sum(segment[3] for segment in segments) == sum(
        len(ids or []) + 1 for _, ids in encoded
    )
