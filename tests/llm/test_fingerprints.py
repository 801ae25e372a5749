from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash

from isohyet.llm import fingerprints
from isohyet.llm.scratch import ScratchDir
from tests.building import values
from tests.llm.brute_force import words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)


def to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def plain_simhash(text: str | None) -> int:
    bit_weights = [0] * 64
    for term, count in Counter(words((text or "").lower())).items():
        term_hash = xxhash.xxh64_intdigest(term.encode(), seed=42)
        for bit in range(64):
            bit_weights[bit] += (
                min(count, 3) * min(len(term), 8) * (1 if term_hash >> bit & 1 else -1)
            )
    return to_signed_int64(
        sum((weight > 0) << bit for bit, weight in enumerate(bit_weights))
    )


def test_simhash_matches_reference_implementation(spark):
    texts = [*EDGE_CASE_TEXTS, "ab cd"]
    fingerprints_df = fingerprints.simhash(documents(spark, enumerate(texts)))
    assert values(fingerprints_df) == list(enumerate(map(plain_simhash, texts)))


def test_similarity_decreases_with_edit_count(spark):
    rows = [
        (edits, n, apply_random_edits(generate_text(n, 200), n, edits))
        for edits in (0, 5, 50, 200)
        for n in range(20)
    ]
    docs_df = spark.createDataFrame(rows, "edits int, n int, text string")
    fingerprints_df = fingerprints.simhash(docs_df, keep=["edits", "n"])
    pairs_df = fingerprints_df.join(
        fingerprints_df.where("edits = 0").selectExpr("n", "fingerprint AS original"),
        "n",
    )
    pairs_df = pairs_df.select(
        "edits",
        fingerprints.hamming_similarity("fingerprint", "original").alias("alike"),
    )
    identical, few_edits, many_edits, unrelated = (
        mean for _, mean in values(pairs_df.groupBy("edits").avg("alike"))
    )
    assert 1 == identical > few_edits > 0.88 > many_edits > 0.6 > unrelated > 0.4


@pytest.mark.parametrize("radius, key_blocks", [(3, 3), (6, 1)])
def test_neighbors_finds_all_pairs_within_hamming_radius(
    spark, monkeypatch, radius, key_blocks
):
    monkeypatch.setattr(fingerprints, "_PAGE_FINGERPRINTS", 5)
    rng = random.Random(radius)
    base_hashes = [0, 2**64 - 1, rng.getrandbits(64)]
    hashes = [
        base_hash ^ sum(1 << n for n in rng.sample(range(64), rng.randrange(8)))
        for base_hash in base_hashes * 100
    ]
    df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in hashes] + [(None,)],
        "fingerprint bigint",
    )
    expected = {
        to_signed_int64(a): sorted(
            {to_signed_int64(b) for b in hashes if 0 < (a ^ b).bit_count() <= radius}
        )
        for a in hashes
    }
    actual = dict(values(fingerprints.neighbors(df, radius, key_blocks)))
    assert actual == {
        value: neighbors for value, neighbors in expected.items() if neighbors
    }


def test_duplicates_share_class_id_without_python_udfs(spark, monkeypatch, capsys):
    monkeypatch.setattr(ScratchDir, "store", lambda _, rows: rows)
    df = spark.sql(
        "SELECT * FROM VALUES (7L, 0L), (3, 0), (NULL, 1), (9, 255) AS t(doc_id, fingerprint)"
    )
    result_df = fingerprints.with_near_duplicate_counts(df).select(
        "doc_id", "class_id", "n_links"
    )
    assert values(result_df) == [(None, None, 1), (3, 3, 1), (7, 3, 1), (9, 9, 0)]
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|Cartesian", capsys.readouterr().out)
