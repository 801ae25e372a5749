"""Corpus jobs: each applies one operator to the whole ``documents`` table of a source."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.llm import (
    fingerprints,
    language,
    licenses,
    lm_scoring,
    mixing,
    near_duplicates,
    packing,
    pieces,
    quality,
    repeats,
)
from isohyet.llm.corpus import document_key, is_held_out, read_documents
from isohyet.llm.scratch import ScratchDir
from isohyet.llm.unigrams import unigram_scores
from isohyet.llm.vocabulary import Vocabulary
from isohyet.workspace import resolve_output_folder

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def document_fingerprints(
    spark: SparkSession, source: str, *, radius: int = 3
) -> DataFrame:
    """Fingerprint each document and count the other fingerprints within Hamming distance ``radius``."""
    fingerprints_df = fingerprints.simhash(read_documents(spark, source))
    counts_df = fingerprints.with_near_duplicate_counts(
        ScratchDir(spark, "fingerprints").store(fingerprints_df), radius
    )
    formatted_df = counts_df.withColumn(
        "fingerprint", fingerprints.as_hex("fingerprint")
    )
    return formatted_df.select("doc_id", "fingerprint", "class_id", "n_links")


def piece_round_trip(
    spark: SparkSession, source: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode each text as SentencePiece ids and report whether decoding restores it exactly."""
    return pieces.encode_and_verify(
        read_documents(spark, source), Vocabulary.load(tokenizer)
    )


def packed_tokens(
    spark: SparkSession,
    source: str,
    *,
    tokenizer: str | None = None,
    sequence_length: int = 2048,
    output: str | None = None,
) -> DataFrame:
    """Write the corpus as packed token id matrices, then read them back and return one row per segment."""
    docs = read_documents(spark, source)
    vocabulary = Vocabulary.load(tokenizer)
    packed_df = packing.pack(docs, vocabulary, sequence_length=sequence_length)
    written_df = packing.write_packed(
        packed_df, resolve_output_folder(spark, output, "packed_tokens")
    )
    return (
        packing.unpack(written_df)
        .withColumn("ids_sha256", F.sha2("ids", 256))
        .drop("ids")
    )


def source_mix(
    spark: SparkSession,
    source: str,
    *,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """Return each document's sampled word count in a mix that assigns ``weights`` to sources round-robin."""
    docs = read_documents(spark, source)
    return mixing.plan_mix(
        docs, mixing.round_robin_weights(weights), seed=seed
    ).documents


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_documents(spark, source).withColumn("held_out", is_held_out(4, 2))
    return language.detect_language(
        docs, language.fit(docs.where("NOT held_out")), keep=["doc_id", "held_out"]
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Compute text metrics and apply the quality rules; ``base_failed`` flags short or repetitive texts."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    is_repetitive = f"100 * n_repeat_words > {quality.MAX_REPEATED_PERCENT} * n_words"
    base_failed = f"n_words < {quality.MIN_WORDS} OR {is_repetitive}"
    evaluated_df = quality.evaluate_rules(
        read_documents(spark, source), report=metric_cols
    )
    return evaluated_df.selectExpr(
        "doc_id", *metric_cols, f"{base_failed} AS base_failed", "kept"
    )


def near_duplicate_groups(
    spark: SparkSession, source: str, *, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Group documents by shingle similarity (threshold ``percent``) and flag each group's minimum id as kept."""
    minhash = near_duplicates.MinHash(shingle_words, Fraction(percent, 100))
    groups_df = near_duplicates.find_duplicate_groups(
        read_documents(spark, source), minhash
    )
    return groups_df.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def license_scan(
    spark: SparkSession, source: str, *, threshold: float = 0.85
) -> DataFrame:
    """Return each document's best license match, its byte range, and all detected licenses."""
    return licenses.detect_licenses(
        read_documents(spark, source), threshold=threshold
    ).selectExpr(
        "doc_id",
        "license",
        "dice",
        "get(matches, 0).start_byte AS start_byte",
        "get(matches, 0).end_byte AS end_byte",
        "matches.license AS licenses",
    )


def language_model_scores(
    spark: SparkSession, source: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Score each text with an attention model and a unigram baseline, both trained on 6/7 of the texts."""
    docs = read_documents(spark, source).select(
        "doc_id", "text", is_held_out(7, 2).alias("held_out")
    )
    docs = docs.withColumn("key", document_key())
    vocabulary = Vocabulary.load(tokenizer)
    baseline_df = unigram_scores(
        docs, docs.where("NOT held_out"), keep=["key", "doc_id", "held_out"]
    )
    tokens_df = lm_scoring.tokenize(docs, vocabulary, keep=["key", "held_out"])
    model = lm_scoring.train(tokens_df.where("NOT held_out"), vocabulary)
    scores_df = lm_scoring.score(tokens_df, model, keep=["key"])
    return baseline_df.join(scores_df.dropDuplicates(["key"]), "key").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_pieces",
    )


def repeated_passages(
    spark: SparkSession, source: str, *, length: int = 100
) -> DataFrame:
    """Measure each text's repeated spans of at least ``length`` bytes and hash the remaining bytes."""
    spans_df = repeats.with_repeated_spans(
        read_documents(spark, source).select("doc_id", "text"), length
    )
    return spans_df.select(
        "doc_id",
        F.expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed"
        ),
        F.expr("bigint(size(spans)) AS n_spans"),
        F.sha2(repeats.bytes_outside_spans(), 256).alias("kept_sha256"),
    )
