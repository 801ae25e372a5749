from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from isohyet.llm import jobs, lm_scoring, unigrams
from isohyet.llm.attention import (
    NO_TARGET,
    Adam,
    Network,
    ModelConfig,
    build_context_windows,
)
from isohyet.llm.corpus import read_documents
from isohyet.llm.sql import load_sql
from isohyet.llm.unigrams import unigram_scores
from tests.building import values
from tests.comparing import to_arrow_table, assert_same_rows, run_duckdb_query
from tests.llm.corpora import (
    to_binary_array,
    documents,
    generate_text,
    read_texts_by_id,
)

SHAPE = ModelConfig(
    window=5, overlap=2, width=6, hidden=7, byte_classes=4, embedded_pieces=9
)


@pytest.fixture(scope="module")
def network(vocabulary) -> Network:
    return Network(
        vocabulary, np.random.default_rng(0).integers(9, size=len(vocabulary)), SHAPE
    )


@pytest.fixture
def weights(network) -> dict:
    rng = np.random.default_rng(1)
    return {
        name: rng.normal(0, 0.4, weight.shape)
        for name, weight in network.initial_weights(0).items()
    }


@pytest.mark.parametrize("overlap", [0, 2, 4])
def test_windows_score_each_token_once_with_same_document_context(overlap):
    offsets = np.cumsum([0, *range(14), 0])
    ids = np.arange(offsets[-1]) + 10
    inputs, targets, doc_indices = build_context_windows(ids, offsets, 2, 5, overlap)
    for doc_index, doc_tokens in enumerate(np.split(ids, offsets[1:-1])):
        scored_mask = (targets != NO_TARGET) & (doc_indices == doc_index)[:, None]
        assert targets[scored_mask].tolist() == [*doc_tokens, 2] and inputs[
            scored_mask
        ].tolist() == [2, *doc_tokens]
        assert (np.nonzero(scored_mask)[1][overlap:] >= overlap).all()


def test_token_probabilities_sum_to_one(vocabulary, network, weights):
    inputs = np.tile([5, 900, 31_000, 7, 2], (len(vocabulary), 1))
    targets = np.repeat(np.arange(len(vocabulary))[:, None], 5, axis=1)
    probabilities = np.exp(network.log_probabilities(weights, inputs, targets))
    assert probabilities.sum(axis=0) == pytest.approx(1, abs=1e-5)


def test_attention_is_causal(network, weights):
    inputs = np.array([[272, 300, 400, 500, 600], [272, 300, 28_723, 500, 600]])
    targets = np.full((2, 5), 700)
    first, second = network.log_probabilities(weights, inputs, targets)
    assert np.isclose(first, second, rtol=0, atol=1e-12).tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_gradient_matches_finite_differences(network, weights):
    rng = np.random.default_rng(2)
    inputs, targets = rng.integers(32_000, size=(2, 30, 5))
    targets[::3, 3:] = NO_TARGET
    for name, gradient in network.gradient(weights, inputs, targets).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        log_probs_plus = network.log_probabilities(
            weights | {name: weights[name] + delta}, inputs, targets
        )
        log_probs_minus = network.log_probabilities(
            weights | {name: weights[name] - delta}, inputs, targets
        )
        assert (log_probs_minus - log_probs_plus).sum() / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        ), name


@pytest.mark.parametrize("scale", [1, 30])
def test_batched_results_match_per_window_results_even_with_extreme_logits(
    network, weights, scale
):
    rng, weights = np.random.default_rng(3), {
        name: scale * weight for name, weight in weights.items()
    }
    inputs, targets = rng.integers(32_000, size=(2, 1000, 1, 5))
    targets[rng.random(targets.shape) < 0.3] = NO_TARGET
    log_probs = np.vstack(
        [network.log_probabilities(weights, *window) for window in zip(inputs, targets)]
    )
    assert (
        np.isfinite(log_probs).all()
        and (log_probs[targets[:, 0] == NO_TARGET] == 0).all()
    )
    assert network.log_probabilities(
        weights, inputs[:, 0], targets[:, 0]
    ) == pytest.approx(log_probs)
    window_gradients = [
        network.gradient(weights, *window) for window in zip(inputs, targets)
    ]
    for name, gradient in network.gradient(
        weights, inputs[:, 0], targets[:, 0]
    ).items():
        assert gradient == pytest.approx(
            sum(grads[name] for grads in window_gradients), rel=1e-9, abs=1e-6
        ), name


def test_attention_learns_context_beyond_last_token(vocabulary):
    # Each window is two random letters, repeated.
    rng = np.random.default_rng(0)
    letter_ids = vocabulary.byte_ids[list(b"abcd")]
    sequences = np.tile(rng.choice(letter_ids, (256, 2)), 9)
    inputs = sequences[:, :16]
    targets = sequences[:, 1:17]
    network = Network(
        vocabulary,
        100 * np.bincount(sequences.ravel(), minlength=len(vocabulary)),
        ModelConfig(),
    )
    optimiser = Adam(network.initial_weights(0), 0.03)
    for _ in range(150):
        optimiser.step(network.gradient(optimiser.weights, inputs, targets))
    assert network.log_probabilities(optimiser.weights, inputs, targets)[
        :, 1:
    ].mean() > np.log(0.9)


def test_trained_model_scores_held_out_text_above_shuffled_tokens(spark, vocabulary):
    tokens_df = lm_scoring.tokenize(
        documents(spark, [(n, generate_text(n, 2000)) for n in range(150)]), vocabulary
    )
    model = lm_scoring.train(tokens_df.where("doc_id >= 5"), vocabulary)
    held_out_df = tokens_df.where("doc_id < 5")
    rng = np.random.default_rng(0)
    doc_tokens = [
        (doc_id, np.frombuffer(ids, vocabulary.id_type))
        for doc_id, ids in values(held_out_df, "doc_id", "ids")
    ]
    rows = [(doc_id, rng.permutation(ids).tobytes()) for doc_id, ids in doc_tokens]
    shuffled_df = spark.createDataFrame(rows, "doc_id bigint, ids binary")
    scores = [values(lm_scoring.score(df, model)) for df in (held_out_df, shuffled_df)]
    for (_, token_count, original_score), (_, _, shuffled_score) in zip(
        *scores, strict=True
    ):
        assert shuffled_score + 0.1 * token_count < original_score < 0


def test_job_word_frequency_scores_match_reference_sql(spark, small_corpus):
    held_out_ids = [
        doc_id
        for doc_id in read_texts_by_id(small_corpus)
        if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    expected = run_duckdb_query(
        small_corpus,
        load_sql("word_frequency_scores"),
        held_out=pa.table({"doc_id": held_out_ids}),
    )
    result = to_arrow_table(jobs.language_model_scores(spark, small_corpus))
    assert_same_rows(result.select(expected.column_names), expected)
    result_pdf = result.to_pandas()
    assert sorted(result_pdf.doc_id[result_pdf.held_out]) == held_out_ids
    assert (np.isfinite(result_pdf.score) & (result_pdf.score < 0)).all()


@pytest.mark.parametrize("common_words", [0, 300])
def test_rare_word_counts_are_resolved_by_join(spark, small_corpus, common_words):
    docs_df = read_documents(spark, small_corpus)
    expected = run_duckdb_query(
        small_corpus,
        load_sql("word_frequency_scores"),
        held_out=docs_df.where("doc_id < 50"),
    )
    scores_df = unigram_scores(
        docs_df, docs_df.where("doc_id >= 50"), common_words=common_words
    )
    assert_same_rows(scores_df.select(expected.column_names), expected)


@pytest.mark.parametrize(("memory", "parts"), [(1 << 20, 1), (100, 5)])
def test_partial_counts_aggregate_across_batches_within_memory_limit(
    monkeypatch, memory, parts
):
    monkeypatch.setattr(unigrams, "_REMEMBERED_BYTES", memory)
    texts = [generate_text(n) for n in range(5)]
    partial_counts = list(
        unigrams._partial_counts(
            pa.record_batch({"text": to_binary_array([text])}) for text in texts
        )
    )
    counters = [
        Counter(dict(zip(words.to_pylist(), counts, strict=True)))
        for words, counts in partial_counts
    ]
    assert len(partial_counts) == parts and sum(counters, Counter()) == Counter(
        " ".join(texts).encode().split()
    )


@pytest.mark.parametrize("memory", [0, 1 << 20])
def test_cached_rare_words_are_not_scored_as_common(monkeypatch, memory):
    monkeypatch.setattr(unigrams, "_REMEMBERED_BYTES", memory)
    scorer = unigrams._CommonWordScorer(
        pa.table({"word": [b"rain", b"wind"], "count": [9, 99]})
    )
    for _ in range(2):
        token_counts, known_counts, log_sums, rare_words = scorer.score(
            to_binary_array(["Rain hail WIND hail", None, "fog rain"])
        )
        assert (token_counts.tolist(), known_counts.tolist(), log_sums.tolist()) == (
            [5, 1, 3],
            [2, 0, 1],
            [3, 0, 1],
        )
        assert rare_words.to_pylist() == [[b"hail", b"hail"], [], [b"fog"]]
