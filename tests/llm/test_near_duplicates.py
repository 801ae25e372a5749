from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from isohyet.llm.near_duplicates import (
    MinHash,
    link_similar_signatures,
    find_duplicate_groups,
    deduplicate_documents,
)
from isohyet.llm.scratch import ScratchDir
from tests.building import values
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    documents,
    apply_random_edits,
    generate_text,
)


@pytest.mark.parametrize(
    "scheme", [MinHash(), MinHash(chunk_errors=0), MinHash(bits=2, chunk_errors=2)]
)
def test_signatures_within_hamming_radius_share_a_join_key(scheme):
    rng = random.Random(0)
    keys = [set(positions) for positions in scheme.key_places()]
    for _ in range(50):
        mismatches = set()
        for _ in range(scheme.radius()):
            mismatches.add(
                rng.choice(
                    sorted(rng.choice([key for key in keys if not key & mismatches]))
                )
            )
        assert any(not key & mismatches for key in keys)


def test_signature_distances_match_binomial_distribution():
    scheme, num_pairs = MinHash(shingle_words=1), 2000
    spans = range(0, 90), range(10, 100)
    texts = [
        " ".join(f"w{pair}.{n}" for n in span)
        for pair in range(num_pairs)
        for span in spans
    ]
    signatures = scheme.signatures(*scheme.shingles(to_binary_array(texts)))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(128 * 0.2, abs=0.4)
    assert (
        distances.var() == pytest.approx(128 * 0.2 * 0.8, rel=0.15)
        and distances.max() <= scheme.radius()
    )


def test_similarity_join_components_match_brute_force(spark):
    scheme = MinHash()
    rng = np.random.default_rng(0)
    signatures = []
    for n in range(120):
        signature = (
            signatures[-1].copy()
            if n % 20
            else rng.integers(1 << 16, size=128, dtype=np.uint16)
        )
        signature[rng.choice(128, scheme.radius() + (n % 3 == 0), replace=False)] += 1
        signatures.append(signature)
    signatures_df = spark.createDataFrame(
        enumerate(map(bytes, signatures)), "vertex bigint, signature binary"
    )
    similar_pairs = np.argwhere(
        (np.array(signatures)[:, None] != signatures).sum(axis=2) <= scheme.radius()
    )
    edges = values(
        link_similar_signatures(signatures_df, scheme, ScratchDir(spark, "test"))
    )
    assert brute_force.find_connected_components(
        range(120), edges
    ) == brute_force.find_connected_components(range(120), similar_pairs.tolist())


def test_groups_dense_clusters_chains_and_threshold_cases_across_blocks(spark):
    dense_cluster = [
        apply_random_edits(generate_text("crowd", 150), n, n % 7) for n in range(150)
    ]
    chain = [
        " ".join(generate_text("chain", 600).split()[n : n + 100])
        for n in range(0, 500, 10)
    ]
    boilerplate = [
        f"{generate_text('shared', 80)} {generate_text(n, 10 + n)}" for n in range(40)
    ]
    shingle_counts = ("a", 100), ("a", 80), ("b", 100), ("b", 79)
    threshold_cases = [
        " ".join(f"{prefix}{n}" for n in range(count + 4))
        for prefix, count in shingle_counts
    ]
    texts = [*dense_cluster, *chain, *boilerplate, *threshold_cases, *EDGE_CASE_TEXTS]
    random.Random(0).shuffle(texts)
    groups_df = find_duplicate_groups(
        documents(spark, enumerate(texts)), block_members=16
    )
    actual = {
        doc_id: fields
        for doc_id, *fields in values(groups_df, "doc_id", "n_shingles", "component_id")
    }
    expected = brute_force.near_duplicates(dict(enumerate(texts)), 5, Fraction(4, 5))
    assert actual == {doc_id: list(fields) for doc_id, fields in expected.items()}


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a = generate_text("a")
    text_b = generate_text("b")
    text_c = generate_text("c")
    rows = [
        (None, text_a),
        (8, text_a),
        (5, apply_random_edits(text_a, 1, 1)),
        (2, text_b, "en"),
        (2, text_b, "fr"),
        (2, text_c),
        (6, None),
        (7, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = deduplicate_documents(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert values(deduplicated_df, "doc_id", "text") == [
        *sorted([(2, text_b), (2, text_c)]),
        rows[2],
        (6, None),
        (7, ""),
    ]
