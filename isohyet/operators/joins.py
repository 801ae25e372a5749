"""Join helpers shared across operators."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.workspace import cut_lineage

_BYTES_PER_FIELD = 8

# Each hash sets three bits in one 64-bit word of the Bloom filter, which is capped at 8 MB.
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (46, 52, 58)
)
_MAX_FILTER_WORDS = 1 << 20


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a large DataFrame to a narrow summary with few rows per key.

    The summary is materialized and measured first. A small one is broadcast to avoid shuffling
    ``rows``. A large one uses a sort-merge join, where Spark can split skewed partitions; it
    can't do that while the summary's aggregation still sits between the shuffle and the join.
    """
    materialized = cut_lineage(summary)
    return rows.join(
        materialized.hint(choose_join_strategy(materialized)), list(keys), how
    )


def choose_join_strategy(df: DataFrame) -> str:
    """Return a flat table's join hint: broadcast if its measured size fits Spark's threshold, else merge.

    Spark's own size estimate is far too high for aggregates and far too low for compressed or
    repeated rows.
    """
    string_sizes = (
        f"coalesce(octet_length({name}), 0)"
        for name, sql_type in df.dtypes
        if sql_type == "string"
    )
    row_size = " + ".join([str(_BYTES_PER_FIELD * len(df.columns)), *string_sizes])
    total_bytes = df.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0]
    return (
        "broadcast" if total_bytes <= _broadcast_threshold(df.sparkSession) else "merge"
    )


def semi_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows with a null-safe match on ``keys`` in ``right``, which should be materialized."""
    return _null_safe_join(rows, right, keys, "semi")


def anti_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows with no null-safe match on ``keys`` in ``right``, which should be materialized."""
    return _null_safe_join(rows, right, keys, "anti")


def bloom_semi_join(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``keys`` match a row of ``wanted`` (null-safe), allowing false positives.

    Uses a size-capped Bloom filter, so ``rows`` is never sorted or shuffled. Key types must match.
    """
    hashes = cut_lineage(wanted.selectExpr("xxhash64(*) AS _hash"))
    num_words = min(hashes.count() + 1, _MAX_FILTER_WORDS)
    word_index = F.expr(f"int(pmod(_hash, {num_words}))")
    mask = F.expr(_BLOOM_MASK_EXPR)
    word_masks = (
        rows.sparkSession.range(num_words)
        .selectExpr("id", "0L AS bits")
        .union(hashes.select(word_index, mask))
    )
    words = word_masks.groupBy("id").agg(F.bit_or("bits").alias("bits"))
    bloom_filter = cut_lineage(
        words.selectExpr("sort_array(collect_list(struct(id, bits))).bits")
    )
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    return hashed.where(
        F.get(bloom_filter.scalar(), word_index).bitwiseAND(mask) == mask
    ).drop("_hash")


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").lower()
    number, unit = re.fullmatch(r"\s*(-?\d+)([kmgt]?)b?\s*", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)


def _null_safe_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.selectExpr(*(f"{key} AS _other_{key}" for key in keys))
    join_condition = F.expr(" AND ".join(f"{key} <=> _other_{key}" for key in keys))
    return rows.join(
        right_keys.hint(choose_join_strategy(right_keys)), join_condition, how
    )
