"""Language identification using kernel ridge regression with a string kernel.

The kernel is the cosine similarity between two passages' sets of byte n-grams of length one to four (the
blended-spectrum presence kernel). One-vs-rest regressions, one per language, use the Nystrom approximation
with a few landmark passages. Long texts are split into evenly sized passages whose scores are averaged,
because a single set would eventually contain every n-gram.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.llm.corpus import Columns, annotate, map_batches, split_batches, text_bytes
from isohyet.llm.scratch import ScratchDir

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_LONGEST_NGRAM = 4
_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
_PASSAGE_BYTES = 8192
_PASSAGE_BATCH_SIZE = 64
_FITTING_TASKS = 12
_NOT_LETTERS = (string.digits + string.punctuation + string.whitespace).encode()
_TO_SPACES = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    # Landmark features premultiplied by the regression coefficients, so scoring is one matrix product.
    weights: np.ndarray


def fit(
    docs: DataFrame,
    *,
    examples_per_language: int = 2_000,
    num_landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    At most ``examples_per_language`` distinct texts per language are sampled by hash. ``num_landmarks`` is
    divided evenly among the languages. Up to :data:`MAX_LANGUAGES` languages are supported.
    """
    examples_df = _sample_training_examples(docs, examples_per_language)
    languages = sorted(
        row.lang
        for row in examples_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((_FEATURES, 1), np.float32))

    landmarks_df = examples_df.where(
        F.col("place") <= max(1, num_landmarks // len(languages))
    )
    packed_landmarks = sorted(
        row.ngrams
        for row in annotate(
            landmarks_df, _extract_landmark_features, "ngrams binary", keep=()
        ).collect()
    )
    gram, moments = _normal_equations(examples_df, packed_landmarks, languages)
    basis = _build_landmark_basis(packed_landmarks)
    coefficients = np.linalg.lstsq(
        gram + ridge * (basis @ basis.T), moments, rcond=1e-9
    )[0]
    return LanguageModel(languages, basis.T @ coefficients.astype(np.float32))


def detect_language(
    docs: DataFrame, model: LanguageModel, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict the language of each row's full text, returning ``lang_pred`` and a ``score`` from 0 to 1.

    Predictions use only the text. Null texts and texts without letters get :data:`UNDETERMINED` with score
    0, as do all texts if the model had no training data. Ties go to the language that sorts first.
    """

    def predict_batch(texts: pa.Array) -> Columns:
        scores = np.zeros((len(texts), len(model.languages)))
        for row_indices, passage_weights, features in _feature_batches(texts):
            np.add.at(
                scores,
                row_indices,
                passage_weights[:, None] * (features @ model.weights),
            )
        predictions = np.array(model.languages)[scores.argmax(axis=1)]
        return np.where(scores.any(axis=1), predictions, UNDETERMINED), scores.max(
            axis=1
        ).clip(0, 1).round(4)

    return annotate(docs, predict_batch, "lang_pred string, score double", keep)


def ngram_presence(passage: np.ndarray) -> np.ndarray:
    """Return a boolean vector marking the hashed byte n-grams present in a passage."""
    presence = np.zeros(_FEATURES, bool)
    hashes = np.ones(len(passage) + 1, np.uint32)
    for offset in range(_LONGEST_NGRAM):
        hashes = (hashes[:-1] + passage[offset:]) * _MULTIPLIER
        presence[(hashes >> (32 - _FEATURE_BITS)).astype(np.intp)] = True
    return presence


def _sample_training_examples(docs: DataFrame, limit: int) -> DataFrame:
    """Materialize up to ``limit`` examples per language, with their per-language rank in ``place``.

    Rows are sampled before ranking, so only on the order of ``limit`` per language are shuffled.
    """
    scratch = ScratchDir(docs.sparkSession, "language")
    labeled_df = docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    labeled_df = labeled_df.withColumn("lot", F.xxhash64("text") / 2.0**64 + 0.5)
    counts = (
        labeled_df.groupBy("lang")
        .agg(F.approx_count_distinct("lot"))
        .take(MAX_LANGUAGES + 1)
    )
    fractions = (
        F.when(F.col("lang") == lang, 1.5 * limit / max(count, 1))
        for lang, count in counts
    )
    sampled_df = labeled_df.where(
        F.col("lot") <= F.coalesce(*fractions, F.lit(0.0))
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return scratch.store(
        sampled_df.withColumn("place", rank).where(F.col("place") <= limit)
    )


def _normal_equations(
    examples_df: DataFrame, landmarks: list[bytes], languages: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y, where K is the example-landmark kernel matrix and Y the one-hot labels."""
    num_landmarks = len(landmarks)

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        basis = None
        sums = np.zeros((num_landmarks, num_landmarks + len(languages)))
        for batch in split_batches(batches):
            basis = _build_landmark_basis(landmarks) if basis is None else basis
            labels = np.eye(len(languages))[
                [languages.index(lang) for lang in batch[0].to_pylist()]
            ]
            for row_indices, passage_weights, features in _feature_batches(batch[1]):
                kernel = features @ basis.T
                sums += (passage_weights[:, None] * kernel).T @ np.hstack(
                    [kernel, labels[row_indices]]
                )
        yield [[sums.tobytes()]]

    repartitioned_df = examples_df.select("lang", text_bytes()).repartition(
        _FITTING_TASKS
    )
    partial_sums = map_batches(
        repartitioned_df, compute_partial_sums, "sums binary"
    ).collect()
    return np.hsplit(
        sum(np.frombuffer(row.sums) for row in partial_sums).reshape(num_landmarks, -1),
        [num_landmarks],
    )


def _split_passages(text: bytes) -> list[np.ndarray]:
    """Lowercase the text, replace ASCII non-letters with spaces and split it into evenly sized passages.

    Return an empty list if the text contains no letters.
    """
    decoded = text.decode(errors="replace")
    if not any(map(str.isalpha, decoded)):
        return []
    data = np.frombuffer(
        f" {decoded.lower()} ".encode().translate(_TO_SPACES), np.uint8
    )
    return np.array_split(data, -(-len(data) // _PASSAGE_BYTES))


def _feature_batches(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, averaging weights and L2-normalized feature vectors for each batch of passages."""
    passages_by_row = enumerate(map(_split_passages, texts.to_pylist()))
    features = (
        (row_idx, 1 / len(passages), ngram_presence(passage))
        for row_idx, passages in passages_by_row
        for passage in passages
    )
    while batch := list(islice(features, _PASSAGE_BATCH_SIZE)):
        row_indices, passage_weights, presence = zip(*batch)
        yield np.array(row_indices), np.array(passage_weights), _normalize_rows(
            presence
        )


def _extract_landmark_features(texts: pa.Array) -> Columns:
    passages_by_row = (
        _split_passages(text) or [np.zeros(1, np.uint8)] for text in texts.to_pylist()
    )
    return [
        [
            np.packbits(ngram_presence(passages[len(passages) // 2])).tobytes()
            for passages in passages_by_row
        ]
    ]


def _build_landmark_basis(landmarks: list[bytes]) -> np.ndarray:
    return _normalize_rows(
        [np.unpackbits(np.frombuffer(bits, np.uint8)) for bits in landmarks]
    )


def _normalize_rows(presence: Sequence[np.ndarray]) -> np.ndarray:
    matrix = np.array([row.view(np.uint8) for row in presence], np.float32)
    matrix *= np.array(
        [[np.count_nonzero(row) ** -0.5] for row in presence], np.float32
    )
    return matrix
