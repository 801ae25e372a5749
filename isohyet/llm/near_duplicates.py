"""Near-duplicate detection using b-bit MinHash signatures and a multi-index Hamming join.

Based on Li and König, "b-bit minwise hashing" (2010), and Norouzi, Punjani and Fleet, "Fast search in Hamming
space with multi-index hashing" (2012). Two signatures within Hamming distance r differ in at most e positions
in at least one of their r // (e + 1) + 1 chunks. Each chunk is indexed once per combination of e omitted
positions, so all such pairs share a join key. The connected components of these candidate pairs are then
split by the exact Jaccard similarity of the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.columns import alias_columns
from isohyet.llm.arrays import (
    HASH_BASE,
    lengths_to_offsets,
    from_binary,
    run_start_mask,
    segment_sums,
    splitmix64,
    to_binary,
    rolling_hashes,
)
from isohyet.llm.corpus import Columns, annotate, document_key, other_columns_hash
from isohyet.llm.exchange import find_duplicate_key_records
from isohyet.llm.scratch import ScratchDir
from isohyet.llm.set_links import BLOCK_MEMBERS, spanning_links
from isohyet.llm.words import Words, ascii_lower
from isohyet.operators.components import with_component

_ENTRY = np.dtype([("key", "<u8"), ("vertex", "<i8")])


@dataclass(frozen=True)
class MinHash:
    shingle_words: int = 5
    threshold: Fraction = Fraction(80, 100)
    hashes: int = 128
    bits: int = (
        16  # bits kept per MinHash value; fewer cause key collisions between unrelated documents at scale
    )
    chunk_errors: int = 1
    miss_rate: float = (
        1e-6  # false negative probability for pairs exactly at the threshold
    )

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 1 <= self.bits <= 16 and self.shingle_words >= 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], bits in 1..16, and shingle_words be positive"
            )

    def radius(self) -> int:
        """Return the smallest Hamming radius whose false negative rate is at most ``miss_rate``."""
        p_mismatch = float(1 - self.threshold) * (1 - 2.0**-self.bits)
        p_tail = 0.0
        for distance in range(self.hashes, 0, -1):
            p_tail += (
                comb(self.hashes, distance)
                * p_mismatch**distance
                * (1 - p_mismatch) ** (self.hashes - distance)
            )
            if p_tail > self.miss_rate:
                return distance
        return 0

    def key_places(self) -> list[tuple[int, ...]]:
        """Return the signature positions that make up each index key."""
        chunks = np.array_split(
            np.arange(self.hashes), self.radius() // (self.chunk_errors + 1) + 1
        )
        if len(chunks[-1]) <= self.chunk_errors:
            raise ValueError(
                "the signature is too short for this threshold and miss rate"
            )
        subsets = (
            combinations(chunk.tolist(), len(chunk) - self.chunk_errors)
            for chunk in chunks
        )
        return list(chain.from_iterable(subsets))

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes as a flat array, with per-text offsets."""
        words = Words.of(ascii_lower(texts))
        word_hashes, shingle_sets = words.hashes(), []
        window_hashes = rolling_hashes(word_hashes, self.shingle_words)
        for start, stop in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if stop - start >= self.shingle_words:
                hashes = np.sort(window_hashes[start : stop - self.shingle_words + 1])
            else:
                hashes = rolling_hashes(word_hashes[start:stop], max(stop - start, 1))
            shingle_sets.append(hashes[run_start_mask(hashes)])
        return splitmix64(np.concatenate(shingle_sets)), lengths_to_offsets(
            [len(hashes) for hashes in shingle_sets]
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the low bits of each set's minimum under each hash function, or zeros for an empty set."""
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(offsets) - 1, self.hashes), np.uint32)
        factors = (
            splitmix64(
                np.arange(1, self.hashes + 1, dtype=np.uint64) * HASH_BASE
            ).astype(np.uint32)
            | 1
        )
        for i, factor in enumerate(factors):
            min_hashes[non_empty, i] = np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), starts
            )
        return (min_hashes & (1 << self.bits) - 1).astype(np.uint16)


def find_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Return each row's ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Texts are compared as sets of word shingles after ASCII lowercasing; a text shorter than a shingle counts
    as one shingle. Two texts are linked if their Jaccard similarity is at least the threshold. Null or
    wordless texts are never linked. Each row counts separately regardless of its id, and null ids sort last.
    ``key`` is the row's document key, and ``keeper`` is the minimum key in its component.
    """
    scratch = ScratchDir(docs.sparkSession, "near-duplicates")
    keyed_docs = docs.select(document_key().alias("key"), "doc_id", "text")
    signatures = scratch.store(_compute_signatures(keyed_docs, minhash))
    # Deduplicate identical shingle sets so that each distinct set is a single vertex.
    sets = signatures.where("n_shingles > 0").groupBy("set_digest")
    sets = sets.agg(
        *(
            F.min(name).alias(name)
            for name in ("key", "doc_id", "n_shingles", "signature")
        )
    )
    sets = scratch.store(sets.withColumn("vertex", F.monotonically_increasing_id()))

    candidate_links = link_similar_signatures(sets, minhash, scratch, block_members)
    verified_links = _verify_candidate_links(
        candidate_links, sets, keyed_docs, minhash, scratch, block_members
    )
    vertices = sets.select("vertex", "set_digest", "key", "doc_id")
    components = scratch.store(with_component(vertices, verified_links, scratch.store))
    canonical_ids = components.groupBy("component").agg(
        *alias_columns(component_id="min(doc_id)", keeper="min(key)")
    )
    group_lookup = components.select("set_digest", "component").join(
        scratch.store(canonical_ids), "component"
    )
    return signatures.join(
        scratch.store(group_lookup), "set_digest", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "key",
        "coalesce(keeper, key) AS keeper",
    )


def deduplicate_documents(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one full row per duplicate group, choosing the minimum id and breaking ties by hash."""
    canonical_keys = (
        find_duplicate_groups(docs, minhash).where("key = keeper").select("key")
    )
    keyed_docs = docs.select(
        *alias_columns(
            key=document_key(), tie=other_columns_hash(docs), row=F.struct("*")
        )
    )
    canonical_docs = keyed_docs.join(canonical_keys.hint("merge"), "key", "semi")
    return (
        canonical_docs.groupBy("key")
        .agg(F.min_by("row", "tie").alias("row"))
        .select("row.*")
    )


def link_similar_signatures(
    sets: DataFrame,
    minhash: MinHash,
    scratch: ScratchDir,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return links that yield the same connected components as all pairs within the Hamming radius.

    ``sets`` must be a materialized DataFrame of vertices and their signatures.
    """
    key_positions = minhash.key_places()
    radius = minhash.radius()

    def tokenize_signatures(signatures: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode signatures as sets of (position, value) tokens, so each matching position is a shared token."""
        values, offsets = from_binary(signatures, np.uint16)
        return (
            values.reshape(-1, minhash.hashes) | np.arange(1, minhash.hashes + 1) << 16
        ).ravel(), offsets

    def index_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        token_hashes = splitmix64(
            tokenize_signatures(batch["signature"])[0].view(np.uint64)
        ).reshape(-1, minhash.hashes)
        records = np.empty((len(key_positions), len(batch)), _ENTRY)
        records["vertex"] = batch["vertex"].to_numpy()
        records["key"] = [
            token_hashes[:, positions].sum(axis=1) for positions in key_positions
        ]
        yield records.ravel()

    matches = find_duplicate_key_records(
        sets.select("vertex", "signature"),
        index_batch,
        _ENTRY,
        sets.count() * len(key_positions),
    )
    # Similar signatures share most of their keys, so merge keys with the same minimum vertex into one group.
    matches = scratch.store(matches)
    groups = scratch.store(matches.groupBy("key").agg(F.min("vertex").alias("group")))
    members = (
        matches.join(groups.hint("merge"), "key").select("group", "vertex").distinct()
    )
    members = scratch.store(members.withColumn("size", F.lit(minhash.hashes)))
    min_jaccard = Fraction(minhash.hashes - radius, minhash.hashes + radius)
    payloads = sets.selectExpr("vertex", "signature AS payload")
    return spanning_links(
        members, payloads, tokenize_signatures, min_jaccard, scratch, block_members
    )


def _verify_candidate_links(
    candidates: DataFrame,
    sets: DataFrame,
    keyed_docs: DataFrame,
    minhash: MinHash,
    scratch: ScratchDir,
    block_members: int,
) -> DataFrame:
    """Link vertices within each candidate component by the exact Jaccard similarity of their shingle sets."""
    vertices = candidates.selectExpr("explode(array(a, b)) AS vertex").distinct()
    components = with_component(vertices, candidates, scratch.store).join(
        sets, "vertex"
    )
    members = scratch.store(
        components.selectExpr(
            "component AS group", "vertex", "n_shingles AS size", "key"
        )
    )
    texts = keyed_docs.join(
        members.select("key", "vertex").hint("merge"), "key"
    ).dropDuplicates(["key"])
    shingles = scratch.store(
        annotate(
            texts,
            lambda batch: [to_binary(*minhash.shingles(batch))],
            "payload binary",
            ["vertex"],
        )
    )
    decode_payloads = partial(from_binary, dtype=np.uint64)
    links = spanning_links(
        members, shingles, decode_payloads, minhash.threshold, scratch, block_members
    )
    scratch.release(shingles)
    return links


def _compute_signatures(keyed_docs: DataFrame, minhash: MinHash) -> DataFrame:
    def process_batch(texts: pa.Array) -> Columns:
        shingles, offsets = minhash.shingles(texts)
        hash_sums = [
            segment_sums(values.view(np.int64), offsets)
            for values in (shingles, splitmix64(shingles))
        ]
        row_offsets = np.arange(len(offsets))
        digests = np.column_stack(hash_sums)
        signatures = minhash.signatures(shingles, offsets)
        return (
            np.diff(offsets),
            to_binary(digests, row_offsets),
            to_binary(signatures, row_offsets),
        )

    return annotate(
        keyed_docs,
        process_batch,
        "n_shingles bigint, set_digest binary, signature binary",
        ["key", "doc_id"],
    )
