"""Forward pass, gradient and optimiser for a small causal self-attention model over subword ids.

Each position attends to itself and earlier positions in its window. A hidden layer maps the token embedding
and attention output to logits. The output embeddings are factored (Li et al., "LightRNN", 2016): a piece's
logit is its log frequency plus one logit for its first byte and one for its second. This gives an exact
softmax over the whole vocabulary with only a few dozen exponentials.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from isohyet.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    offsets_to_segment_ids,
    concat_ranges,
)
from isohyet.llm.vocabulary import Vocabulary

Weights = dict[str, np.ndarray]

NO_TARGET = -1

# Clipping logits to this magnitude prevents exp overflow without computing a per-token maximum.
_LOGIT_LIMIT = 30
_MOMENTUM, _VARIANCE_DECAY = 0.9, 0.99

# Blocks of this size fit in a core's cache, and BLAS multiplies them in place without making a packed copy.
_BLOCK_TOKENS = 960
_SCORING_BATCH_TOKENS = 3 * _BLOCK_TOKENS


@dataclass(frozen=True)
class ModelConfig:
    window: int = 16
    overlap: int = (
        4  # tokens repeated from the previous window when scoring, used only as context
    )
    width: int = 16
    hidden: int = 32
    byte_classes: int = (
        16  # the most frequent bytes at a position get their own logit; the rest share one
    )
    embedded_pieces: int = (
        1024  # rarer pieces share an input embedding based on their first two bytes
    )


def build_context_windows(
    ids: np.ndarray, offsets: np.ndarray, end_id: int, size: int, overlap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split token ids into windows and return the inputs, targets and document index of each window.

    Every token, and each document's end token, is a target exactly once. Windows do not span documents,
    and each document's first input is ``end_id``.
    """
    lengths = np.diff(offsets) + 1
    stride = size - overlap
    counts = np.maximum(-(-(lengths - overlap) // stride), 1)
    doc_indices = offsets_to_segment_ids(lengths_to_offsets(counts))
    starts = concat_ranges(np.zeros_like(counts), counts) * stride
    padded_ids = np.append(
        np.insert(ids.astype(np.int32), offsets[:-1], end_id),
        np.full(size, end_id, np.int32),
    )
    windows = np.lib.stride_tricks.sliding_window_view(padded_ids, size + 1)[
        lengths_to_offsets(lengths)[doc_indices] + starts
    ]
    targets = windows[:, 1:].copy()
    targets[starts > 0, :overlap] = NO_TARGET
    targets[np.arange(size) >= (lengths[doc_indices] - starts)[:, None]] = NO_TARGET
    return windows[:, :-1], targets, doc_indices


class Network:
    """Fixed model structure derived from the piece counts. Trainable weights are passed to each method."""

    def __init__(self, vocabulary: Vocabulary, counts: np.ndarray, config: ModelConfig):
        self.shape = config
        self.end_id = vocabulary.end_id
        frequency = (counts + 0.01) / (counts + 0.01).sum()
        n_classes = config.byte_classes
        self._first, self._second = (
            _encode_labels_by_frequency(
                _byte_at(vocabulary.surfaces, index), frequency, n_classes - 1
            )
            for index in range(2)
        )
        class_pair = self._first * n_classes + self._second
        rank = _encode_labels_by_frequency(
            np.arange(len(counts)), frequency, config.embedded_pieces
        )
        self._input_row = np.where(
            rank < config.embedded_pieces, rank, config.embedded_pieces + class_pair
        )
        self._cell_mass = (
            np.bincount(class_pair, frequency, n_classes**2)
            .reshape(n_classes, -1)
            .astype(np.float32)
        )
        self._log_frequency = np.log(frequency).astype(np.float32)
        self._visible = np.tril(np.ones((config.window, config.window), np.float32))

    def initial_weights(self, seed: int) -> Weights:
        """Return initial weights that predict unigram frequencies and attend mostly to recent tokens."""
        config = self.shape
        rng = np.random.default_rng(seed)
        relative_positions = np.subtract.outer(*2 * [np.arange(config.window)])
        weights = {
            "embedding": rng.normal(
                0, 0.5, (config.embedded_pieces + config.byte_classes**2, config.width)
            ),
            "query": rng.normal(0, 0.1 / config.width, (config.width, config.width)),
            "position": -np.abs(relative_positions - 1.0),
            "own": rng.normal(0, config.width**-0.5, (config.hidden, config.width)),
            "value": rng.normal(0, config.width**-0.5, (config.hidden, config.width)),
            "output": np.zeros((2 * config.byte_classes, config.hidden)),
        }
        return {name: values.astype(np.float32) for name, values in weights.items()}

    def log_probabilities(
        self, weights: Weights, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's natural log probability given its preceding context, or 0 for ``NO_TARGET``."""
        # These projections do not depend on context, so compute them once per piece.
        queries = weights["embedding"] @ weights["query"]
        input_proj = weights["embedding"] @ weights["own"].T
        target_mask = targets != NO_TARGET
        prob_ratios = np.ones(targets.shape, queries.dtype)
        for batch_indices, context_len in _iter_window_batches(target_mask):
            # The windows may be a view, which ``take`` would copy in full for every batch.
            rows = self._input_row.take(inputs[batch_indices])
            batch_targets = targets[batch_indices, context_len:]
            embeddings = weights["embedding"].take(rows, axis=0)
            query_rows = rows[:, context_len:].copy()
            attention = self._attention(
                weights, queries.take(query_rows, axis=0), embeddings.mT.copy()
            )
            _, exp_logits = _compute_outputs(
                weights,
                input_proj.take(query_rows.ravel(), axis=0),
                _flatten_tokens(attention @ embeddings),
            )
            normalizer = np.einsum(
                "ct,ct->t", exp_logits[0], self._cell_mass @ exp_logits[1]
            )
            first_indices, second_indices = self._cells(batch_targets)
            batch_ratios = (
                exp_logits[0].take(first_indices)
                / normalizer
                * exp_logits[1].take(second_indices)
            )
            prob_ratios[batch_indices, context_len:] = batch_ratios.reshape(
                query_rows.shape
            )
        return np.where(
            target_mask, self._log_frequency.take(targets) + np.log(prob_ratios), 0
        )

    def gradient(
        self, weights: Weights, inputs: np.ndarray, targets: np.ndarray
    ) -> Weights:
        """Compute the gradient of the negative log-likelihood summed over the targets."""
        rows, gradient = self._input_row.take(inputs), {}
        embeddings = weights["embedding"].take(rows, axis=0)
        flat_embeddings = _flatten_tokens(embeddings)
        keys = embeddings.mT.copy()
        queries = _blockwise_matmul(flat_embeddings, weights["query"]).reshape(
            embeddings.shape
        )
        attention = self._attention(weights, queries, keys)
        attn_output = _flatten_tokens(attention @ embeddings)
        hidden, exp_logits = _compute_outputs(
            weights, _blockwise_matmul(flat_embeddings, weights["own"].T), attn_output
        )

        # Cross-entropy gradient: each byte class's probability, minus 1 for the target class.
        d_logits = np.empty_like(exp_logits)
        target_mask = (targets.ravel() != NO_TARGET).astype(exp_logits.dtype)
        _blockwise_matmul(exp_logits[1].T, self._cell_mass.T, out=d_logits[0].T)
        _blockwise_matmul(exp_logits[0].T, self._cell_mass, out=d_logits[1].T)
        d_logits *= exp_logits
        d_logits *= target_mask / d_logits[0].sum(axis=0)
        for d_byte_logits, target_indices in zip(
            d_logits.reshape(2, -1), self._cells(targets)
        ):
            np.subtract.at(d_byte_logits, target_indices, target_mask)
        d_logits = d_logits.reshape(-1, targets.size)
        gradient["output"] = d_logits @ hidden

        # Reuse arrays that are no longer needed as output buffers while they are still in the CPU cache.
        relu_mask = (hidden > 0).view(np.uint8)
        d_hidden = _blockwise_matmul(d_logits.T, weights["output"], out=hidden)
        d_hidden *= relu_mask
        gradient["own"], gradient["value"] = (
            d_hidden.T @ flat_embeddings,
            d_hidden.T @ attn_output,
        )
        d_attn_output = _blockwise_matmul(
            d_hidden, weights["value"], out=attn_output
        ).reshape(embeddings.shape)
        d_flat_embeddings = _blockwise_matmul(d_hidden, weights["own"])

        d_scores = d_attn_output @ keys
        d_embeddings = np.matmul(
            attention.mT, d_attn_output, out=keys.reshape(embeddings.shape)
        )
        d_scores *= attention
        attention *= _row_sums(d_scores)
        d_scores -= attention
        gradient["position"] = d_scores.sum(axis=0)
        d_embeddings += np.matmul(d_scores.mT, queries, out=d_attn_output)
        d_queries = _flatten_tokens(np.matmul(d_scores, embeddings, out=queries))
        gradient["query"] = flat_embeddings.T @ d_queries
        d_flat_embeddings += _blockwise_matmul(
            d_queries, weights["query"].T, out=flat_embeddings
        )
        d_flat_embeddings += _flatten_tokens(d_embeddings)
        gradient["embedding"] = _scatter_add(
            rows.ravel(), d_flat_embeddings, len(weights["embedding"])
        )
        return gradient

    def _attention(
        self, weights: Weights, queries: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Compute causal attention weights for the last positions of each window, one position per query."""
        scores = queries @ keys
        query_positions = slice(-queries.shape[1], None)
        scores += weights["position"][query_positions]
        attention = _exp_in_place(scores)
        attention *= self._visible[query_positions]
        attention /= _row_sums(attention)
        return attention

    def _cells(self, ids: np.ndarray) -> list[np.ndarray]:
        """Return the flat indices of each id's first and second byte class in (class, token) matrices."""
        ids, positions = ids.astype(np.intp).ravel(), np.arange(ids.size)
        return [
            classes.take(ids) * len(ids) + positions
            for classes in (self._first, self._second)
        ]


class Adam:
    """Adam optimiser holding a task-local copy of the weights and running gradient moments."""

    def __init__(self, weights: Weights, learning_rate: float):
        # Store the weights as views of one flat vector so that a step updates them all at once.
        self._values = np.concatenate(list(weights.values()), axis=None)
        views = np.split(
            self._values, np.cumsum([values.size for values in weights.values()])[:-1]
        )
        self.weights = {
            name: view.reshape(weights[name].shape)
            for name, view in zip(weights, views)
        }
        self._mean, self._variance = np.zeros(
            (2, len(self._values)), self._values.dtype
        )
        self._rate, self._steps = learning_rate, 0

    def step(self, gradient: Weights) -> None:
        self._steps += 1
        step_size = self._rate * (1 - _VARIANCE_DECAY**self._steps) ** 0.5
        flat_gradient = np.concatenate(
            [gradient[name].ravel() for name in self.weights]
        )
        self._mean += (1 - _MOMENTUM) * (flat_gradient - self._mean)
        self._variance += (1 - _VARIANCE_DECAY) * (flat_gradient**2 - self._variance)
        self._values -= step_size * self._mean / (np.sqrt(self._variance) + 1e-6)


def _byte_at(surfaces: pa.Array, index: int) -> np.ndarray:
    """Return each piece's byte at ``index``, or 0 if the piece is too short."""
    data, offsets = from_binary(surfaces)
    return np.where(
        np.diff(offsets) > index, data.take(offsets[:-1] + index, mode="clip"), 0
    )


def _encode_labels_by_frequency(
    labels: np.ndarray, frequency: np.ndarray, max_rank: int
) -> np.ndarray:
    """Encode labels as their rank by descending total frequency, capped at ``max_rank``."""
    order = np.argsort(-np.bincount(labels, frequency), kind="stable")
    return np.minimum(np.argsort(order), max_rank)[labels]


def _iter_window_batches(target_mask: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield batches of window indices with their shared context length (positions before the first target)."""
    context_lengths = target_mask.argmax(axis=1)
    for context_len in np.flatnonzero(np.bincount(context_lengths)).tolist():
        window_indices = np.flatnonzero(context_lengths == context_len)
        batch_size = max(
            _SCORING_BATCH_TOKENS // (target_mask.shape[1] - context_len), 1
        )
        for start in range(0, len(window_indices), batch_size):
            yield window_indices[start : start + batch_size], context_len


def _compute_outputs(
    weights: Weights, hidden: np.ndarray, attn_output: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add the projected attention output to the input projection in ``hidden`` and apply ReLU, in place.

    Return the hidden activations and the exponentiated logits, the latter with shape (byte, class, token).
    """
    buffer = _blockwise_matmul(attn_output, weights["value"].T)
    hidden += buffer
    # ``np.maximum`` is several times faster with two arrays than with an array and a scalar.
    buffer.view(np.uint8).fill(0)
    np.maximum(hidden, buffer, out=hidden)
    del buffer
    logits = np.empty((len(weights["output"]), len(hidden)), hidden.dtype)
    _blockwise_matmul(hidden, weights["output"].T, out=logits.T)
    return hidden, _exp_in_place(logits).reshape(2, -1, len(hidden))


def _blockwise_matmul(
    tokens: np.ndarray, matrix: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``tokens @ matrix`` in blocks of ``_BLOCK_TOKENS`` rows."""
    matrix = np.ascontiguousarray(matrix)
    if out is None:
        out = np.empty((len(tokens), matrix.shape[1]), tokens.dtype)
    aligned_len = len(tokens) - len(tokens) % _BLOCK_TOKENS
    block_shape = (aligned_len // _BLOCK_TOKENS, _BLOCK_TOKENS, -1)
    if aligned_len:
        np.matmul(
            tokens[:aligned_len].reshape(block_shape),
            matrix,
            out=out[:aligned_len].reshape(block_shape),
        )
    if aligned_len < len(tokens):
        np.matmul(tokens[aligned_len:], matrix, out=out[aligned_len:])
    return out


def _scatter_add(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> np.ndarray:
    """Sum per-token values by row index into a matrix with ``n_rows`` rows."""
    sums = np.empty((values.shape[1], n_rows), values.dtype)
    for column_sums, column in zip(sums, values.T.astype(np.float64, order="C")):
        column_sums[:] = np.bincount(row_indices, column, n_rows)
    return sums.T.copy()


def _flatten_tokens(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis with a matrix product, which is much faster than ``sum`` for a short axis."""
    return (_flatten_tokens(values) @ np.ones(values.shape[-1], values.dtype)).reshape(
        *values.shape[:-1], 1
    )


def _exp_in_place(logits: np.ndarray) -> np.ndarray:
    if logits.max() > _LOGIT_LIMIT or logits.min() < -_LOGIT_LIMIT:
        logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits)
    return np.exp(logits, out=logits)
