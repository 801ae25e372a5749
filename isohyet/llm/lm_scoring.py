"""Train the attention model on a corpus and use it to score documents.

Training runs one epoch over all tokens, split into a few rounds of federated averaging (McMahan et al.,
"Communication-efficient learning of deep networks from decentralized data", 2017). In each round, every task
trains a replica on its partition of that round's documents. Replicas are averaged, weighted by token count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.llm.arrays import from_binary, to_binary
from isohyet.llm.attention import (
    Adam,
    Network,
    ModelConfig,
    Weights,
    build_context_windows,
)
from isohyet.llm.corpus import Columns, annotate, map_batches, map_groups, split_batches
from isohyet.llm.pieces import ENCODING_BATCH_BYTES, Encoder
from isohyet.llm.scratch import ScratchDir
from isohyet.llm.vocabulary import Vocabulary
from isohyet.llm.words import ascii_lower

# Learning rate for each training round.
LEARNING_RATES = (0.03, 0.02, 0.005)

_WINDOWS_PER_STEP = 256
_VECTORS_PER_SUM = 64


@dataclass(frozen=True)
class Model:
    network: Network
    weights: Weights
    id_type: np.dtype


def tokenize(
    docs: DataFrame, vocabulary: Vocabulary, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Materialize the subword ``ids`` of each ASCII-lowercased text and its assigned training ``round``."""
    encoder = Encoder(vocabulary)
    docs_with_round = docs.withColumn(
        "round", F.pmod(F.xxhash64("text"), F.lit(len(LEARNING_RATES)))
    )

    def encode_batch(texts: pa.Array) -> Columns:
        return [to_binary(*encoder.encode(ascii_lower(texts)))]

    tokens_df = annotate(
        docs_with_round,
        encode_batch,
        "ids binary",
        [*keep, "round"],
        batch_bytes=ENCODING_BATCH_BYTES,
    )
    return ScratchDir(docs.sparkSession, "tokens").store(tokens_df, "round")


def train(
    tokens_df: DataFrame,
    vocabulary: Vocabulary,
    config: ModelConfig = ModelConfig(),
    seed: int = 0,
) -> Model:
    """Train a model on the output of :func:`tokenize`. Empty input gives a uniform token distribution.

    Training is deterministic for the same rows and partitioning.
    """
    id_type = vocabulary.id_type
    vocab_size = len(vocabulary)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size + 1)
        for batch in split_batches(batches):
            counts += np.append(
                np.bincount(from_binary(batch[0], id_type)[0], minlength=vocab_size),
                len(batch),
            )
        yield [[counts.tobytes()]]

    *counts, num_docs = _tree_sum_vectors(tokens_df, count_tokens, vocab_size + 1)
    counts[vocabulary.end_id] += num_docs
    network = Network(vocabulary, np.array(counts), config)
    model = Model(network, network.initial_weights(seed), id_type)
    for round_idx, learning_rate in enumerate(LEARNING_RATES):
        model = _train_round(
            tokens_df.where(F.col("round") == round_idx), model, learning_rate, seed
        )
    return model


def score(
    tokens_df: DataFrame, model: Model, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute ``score`` for each row from :func:`tokenize`: the log10 probability of its ids plus EOS.

    Windows overlap, but each of these ``n_pieces`` tokens is scored once. A null or empty text consists of
    only the EOS token. Rows are scored independently, regardless of their document ids.
    """
    network = model.network
    config = model.network.shape

    def score_batch(serialized_ids: pa.Array) -> Columns:
        ids, offsets = from_binary(serialized_ids, model.id_type)
        inputs, targets, row_indices = build_context_windows(
            ids, offsets, network.end_id, config.window, config.overlap
        )
        log_probs = network.log_probabilities(model.weights, inputs, targets)
        return np.diff(offsets) + 1, np.bincount(
            row_indices, log_probs @ np.ones(config.window)
        ) / np.log(10)

    return annotate(
        tokens_df, score_batch, "n_pieces bigint, score double", keep, of=F.col("ids")
    )


def _train_round(
    tokens_df: DataFrame, model: Model, learning_rate: float, seed: int
) -> Model:
    network = model.network

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        optimizer = Adam(model.weights, learning_rate)
        rng = np.random.default_rng(seed)
        num_tokens = 0
        for batch in split_batches(batches):
            ids, offsets = from_binary(batch[0], model.id_type)
            inputs, targets, _ = build_context_windows(
                ids, offsets, network.end_id, network.shape.window, 0
            )
            for minibatch in np.array_split(
                rng.permutation(len(inputs)), -(-len(inputs) // _WINDOWS_PER_STEP)
            ):
                optimizer.step(
                    network.gradient(
                        optimizer.weights, inputs[minibatch], targets[minibatch]
                    )
                )
            num_tokens += len(ids) + len(batch)
        yield [
            [
                (
                    num_tokens
                    * np.concatenate([[1.0], *optimizer.weights.values()], axis=None)
                ).tobytes()
            ]
        ]

    end_offsets = np.cumsum([1, *(values.size for values in model.weights.values())])
    (num_tokens,), *weighted_sums = np.split(
        _tree_sum_vectors(tokens_df, train_partition, end_offsets[-1]), end_offsets[:-1]
    )
    if not num_tokens:
        return model
    shapes = (values.shape for values in model.weights.values())
    means = (
        (total / num_tokens).astype(np.float32).reshape(shape)
        for total, shape in zip(weighted_sums, shapes)
    )
    return Model(network, dict(zip(model.weights, means)), model.id_type)


def _tree_sum_vectors(tokens_df: DataFrame, partition_fn, size: int) -> np.ndarray:
    """Sum the float64 vectors produced by ``partition_fn``, one per task, using tree aggregation."""

    def sum_group(group: pa.Table) -> Columns:
        values, _ = from_binary(group.sort_by("task")["vector"], np.float64)
        return [group["parent"][0].as_py()], [
            values.reshape(-1, size).sum(axis=0).tobytes()
        ]

    ids_df = tokens_df.select("ids")
    vectors_df = map_batches(ids_df, partition_fn, "vector binary").withColumn(
        "task", F.spark_partition_id()
    )
    num_vectors = ids_df.rdd.getNumPartitions()
    while num_vectors > 1:
        with_parent_df = vectors_df.withColumn(
            "parent", F.expr(f"task DIV {_VECTORS_PER_SUM}")
        )
        vectors_df = map_groups(
            with_parent_df, "parent", sum_group, "task bigint, vector binary"
        )
        num_vectors = -(-num_vectors // _VECTORS_PER_SUM)
    return sum(
        (np.frombuffer(row.vector) for row in vectors_df.collect()), np.zeros(size)
    )
