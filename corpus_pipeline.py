"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Each stage takes a session, the previous stage's output, and the source. All stages except the last
preserve the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isohyet.llm import mixing, near_duplicates, pieces, quality, repeats
from isohyet.llm.corpus import read_documents
from isohyet.llm.jobs import SOURCE_WEIGHTS
from isohyet.llm.scratch import ScratchDir
from isohyet.llm.vocabulary import Vocabulary


def drop_low_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null text fails all rules."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Deduplicate at 80% similarity over five-word shingles, keeping the lowest id in each cluster."""
    return near_duplicates.deduplicate_documents(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Remove previously seen passages of at least 100 bytes, and drop documents left with no words."""
    return repeats.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop, truncate or repeat documents to match the source weights. Documents with no words are dropped."""
    return mixing.materialize_mix(
        docs, mixing.plan_mix(docs, mixing.round_robin_weights(SOURCE_WEIGHTS))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replace each text with its SentencePiece ids and verify that they decode to the original."""
    return pieces.encode_and_verify(
        docs, Vocabulary.load(), keep=docs.drop("text").columns
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a source's ``documents`` table, materializing each result as Parquet."""
    scratch = ScratchDir(spark, "corpus-pipeline")
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.release(previous_docs)
    return docs
