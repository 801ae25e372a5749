"""Mix sources to target weights using Sainte-Laguë apportionment.

Each source's documents are concatenated in a seeded order, repeated once per allowed epoch, and split into
blocks with a fixed word count. Slots go to the highest quotients weight / (2 * slots allocated + 1), and
consecutive slots form a shard, giving each shard an integer quota per source. A source fills its slots
with blocks in a seeded order that exhausts one epoch before starting the next.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.llm.corpus import document_key, other_columns_hash, replace_text
from isohyet.llm.numbering import with_row_index
from isohyet.llm.scratch import ScratchDir
from isohyet.llm.words import WORD
from isohyet.operators.joins import choose_join_strategy
from isohyet.workspace import get_shuffle_partitions

# Blocks are sampled in contiguous runs of this length so that most documents stay intact.
_RUN_BLOCKS = 256
_BLOCKS_PER_TASK_ROW = 1 << 15


@dataclass(frozen=True)
class Mix:
    documents: (
        DataFrame  # per input row: doc_id, size, source_size, target, taken, source
    )
    quotas: DataFrame  # shard, source, blocks
    spans: DataFrame  # shard contents: shard, doc_id, epoch, first_word, n_words, row_id, row_key


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up weights by source name, falling back to ``default``. A ``None`` key matches the null source."""
    cases = (
        F.when(F.col("source").eqNullSafe(F.lit(name)), weight)
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    return F.array(*map(F.lit, weights))[
        (F.col("source_rank") % len(weights)).cast("int")
    ]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    total_share: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 64,
    shard_blocks: int = 1 << 16,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``total_share`` times the corpus word count, sampling sources by ``weight``.

    Each source's target is capped at ``max_epochs`` times its size, and the excess is redistributed to the
    others by weight. Its sampled word count is within half a block of its target. Null is treated as a
    regular source, null or wordless texts have size 0, duplicate rows count separately, and null or negative
    weights are treated as 0. Tied quotients favor the source that sorts first. The result is deterministic
    for the same rows and seed.
    """
    if total_share < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "total_share can't be negative, and the other sizes must be positive"
        )
    scratch = ScratchDir(docs.sparkSession, "mix")
    word_count = (
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        .cast("bigint")
        .alias("size")
    )
    row_id = F.monotonically_increasing_id().alias("row_id")
    doc_sizes = scratch.store(
        docs.select(row_id, _row_key(docs), "doc_id", "source", word_count)
    )
    sources = _compute_source_targets(
        doc_sizes, weight, total_share, max_epochs, block_words, scratch
    )
    source_lookup = sources.hint(choose_join_strategy(sources))

    def join_source_stats(df: DataFrame) -> DataFrame:
        return (
            df.withColumnRenamed("source", "own")
            .join(source_lookup, F.expr("own <=> source"))
            .drop("own")
        )

    slots = _allocate_shard_slots(sources, shard_blocks, scratch)
    permuted_blocks = _permute_source_blocks(
        sources, max_epochs, block_words, seed, scratch
    )
    sampled_blocks = permuted_blocks.join(slots, ["source_rank", "draw"])
    order_by = F.asc_nulls_last("source"), F.xxhash64(F.lit(seed), "row_key"), "row_id"
    doc_offsets = join_source_stats(
        with_row_index(doc_sizes, scratch, *order_by, words_before="size")
    )
    spans = scratch.store(
        _compute_document_spans(doc_offsets, sampled_blocks, max_epochs, block_words)
    )

    sampled_counts = spans.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
    documents = (
        join_source_stats(doc_sizes)
        .join(sampled_counts, "row_id", "left")
        .fillna(0, "taken")
    )
    quotas = (
        slots.groupBy("shard", "source_rank").count().join(source_lookup, "source_rank")
    )
    return Mix(
        documents.select("doc_id", "size", "source_size", "target", "taken", "source"),
        quotas.selectExpr("shard", "source", "count AS blocks"),
        spans,
    )


def materialize_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return one row per sampled input row and epoch, keeping only the words sampled in that epoch."""
    spans = F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
        "parts"
    )
    samples = mix.spans.groupBy("row_key", "row_id", "epoch", "size").agg(
        spans, F.sum("n_words").alias("taken")
    )
    keyed_docs = docs.select(_row_key(docs), F.struct("*").alias("row")).repartition(
        "row_key"
    )
    words = F.regexp_extract_all("row.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), 0)
    sampled_words = F.flatten(
        F.transform(
            "parts", lambda span: F.slice(words, span.first_word + 1, span.n_words)
        )
    )
    text = F.when(F.col("taken") == F.col("size"), F.col("row.text")).otherwise(
        F.array_join(sampled_words, "")
    )
    return replace_text(
        keyed_docs.dropDuplicates(["row_key"]).join(samples, "row_key"), text
    )


def _row_key(docs: DataFrame) -> Column:
    return F.concat(document_key(), F.unhex(F.hex(other_columns_hash(docs)))).alias(
        "row_key"
    )


def _compute_source_targets(
    doc_sizes: DataFrame,
    weight: Column,
    total_share: float,
    max_epochs: int,
    block_words: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Materialize one row per source with its weight, word target, and available and target block counts."""
    sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.withColumn("cap", F.col("source_size") * max_epochs)
    sizes = sizes.withColumn(
        "blocks", F.expr(f"(cap + {block_words - 1}) DIV {block_words}")
    )
    order_by = F.asc_nulls_last("source")
    ranked = with_row_index(
        sizes, scratch, order_by, line_start="source_size", first_block="blocks"
    )
    ranked = ranked.withColumnRenamed("row_index", "source_rank")
    sources = scratch.store(
        ranked.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
    )
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, total_share), F.col("cap")
    )
    target_blocks = F.when(target == F.col("cap"), F.col("blocks")).otherwise(
        F.round(target / block_words)
    )
    return scratch.store(
        sources.withColumns({"target": target, "owed": target_blocks.cast("bigint")})
    )


def _solve_words_per_weight(sources: DataFrame, total_share: float) -> float:
    """Solve for words per unit of weight by water-filling, iterating until no more sources hit their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= F.col("cap")
        remaining_words, uncapped_weight = sources.agg(
            F.sum("source_size") * total_share
            - F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return words_per_weight
        words_per_weight = remaining_words / uncapped_weight


def _explode_source_blocks(sources: DataFrame) -> DataFrame:
    """Return one row per source and ``block``, repartitioning large sources across tasks to avoid skew."""
    step = _BLOCKS_PER_TASK_ROW
    starts = sources.where("blocks > 0").selectExpr(
        "*", f"explode(sequence(0, blocks - 1, {step})) AS start"
    )
    repartitioned = starts.repartition(
        get_shuffle_partitions(sources.sparkSession), "source_rank", "start"
    )
    return repartitioned.withColumn(
        "block", F.expr(f"explode(sequence(start, least(start + {step}, blocks) - 1))")
    )


def _allocate_shard_slots(
    sources: DataFrame, shard_blocks: int, scratch: ScratchDir
) -> DataFrame:
    """Allocate slots to sources and return each slot's shard and index within its source (``draw``)."""
    total_slots = sources.agg(F.sum("owed")).first()[0] or 0
    candidates = _explode_source_blocks(sources).selectExpr(
        "source_rank", "block AS draw", "weight"
    )
    ranked = with_row_index(
        candidates,
        scratch,
        F.expr("weight / (2 * draw + 1)").desc(),
        "source_rank",
        "draw",
    )
    allocated = ranked.where(F.col("row_index") < total_slots)
    return allocated.selectExpr(
        "source_rank", "draw", f"row_index DIV {shard_blocks} AS shard"
    )


def _permute_source_blocks(
    sources: DataFrame,
    max_epochs: int,
    block_words: int,
    seed: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Assign a seeded sampling order to each source's blocks. A partial final block sorts last."""
    first_word = F.col("block") * block_words
    is_partial = first_word + block_words > F.col("cap")
    epoch = F.when(is_partial, max_epochs).otherwise(
        F.floor(first_word / F.col("source_size"))
    )
    blocks = _explode_source_blocks(sources).select(
        "source_rank", "block", "first_block", epoch.alias("epoch")
    )
    run_hash = F.xxhash64(
        F.lit(seed), "source_rank", F.expr(f"block DIV {_RUN_BLOCKS}")
    )
    permuted_blocks = with_row_index(
        blocks, scratch, "source_rank", "epoch", run_hash, "block"
    )
    return permuted_blocks.selectExpr(
        "source_rank", "block", "row_index - first_block AS draw"
    )


def _compute_document_spans(
    docs: DataFrame, sampled_blocks: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Return the word spans covered by the sampled blocks for each document, epoch and shard."""
    doc_epochs = docs.where("size > 0").withColumn(
        "epoch", F.expr(f"explode(sequence(0, {max_epochs - 1}))")
    )
    doc_epochs = doc_epochs.withColumn(
        "start", F.expr("words_before - line_start + epoch * source_size")
    )
    block_index = F.expr(
        f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words}))"
    )
    overlaps = doc_epochs.withColumn("block", block_index).selectExpr(
        "row_id",
        "epoch",
        "source_rank",
        "block",
        f"greatest(block * {block_words} - start, 0) AS first",
        f"least((block + 1) * {block_words} - start, size) AS stop",
    )
    runs = overlaps.join(sampled_blocks, ["source_rank", "block"]).groupBy(
        "row_id", "epoch", "shard", F.expr(f"block DIV {_RUN_BLOCKS}")
    )
    spans = runs.agg(
        F.min("first").alias("first_word"), F.expr("sum(stop - first)").alias("n_words")
    )
    doc_spans = spans.join(docs.select("row_id", "row_key", "doc_id", "size"), "row_id")
    return doc_spans.select(
        "shard", "doc_id", "epoch", "first_word", "n_words", "size", "row_id", "row_key"
    )
