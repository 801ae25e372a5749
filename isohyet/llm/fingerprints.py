"""SimHash fingerprinting and exact Hamming radius search, using only built-in Spark functions.

Based on Charikar, "Similarity estimation techniques from rounding algorithms" (2002), and Manku, Jain and
Das Sarma, "Detecting near-duplicates for web crawling" (2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.columns import ColumnOrName, as_column, alias_columns, quoted
from isohyet.llm.corpus import bind_once
from isohyet.llm.scratch import ScratchDir
from isohyet.llm.words import WORD
from isohyet.operators.joins import choose_join_strategy

BITS = 64

# A term's weight is its capped count times its capped length. Length is a proxy for rarity: it keeps short
# stop words from making all texts in a language look similar, without depending on other documents.
MAX_TERM_COUNT = 3
MAX_TERM_LENGTH = 8

_PAGE_FINGERPRINTS = 1024


def simhash(docs: DataFrame, *, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Compute a bigint SimHash ``fingerprint`` of each row's full text, using lowercased words as terms.

    Each term adds its weight to the bits set in its hash and subtracts it from the others. A fingerprint
    bit is set if its sum is positive, so a tie leaves it unset, and a null or wordless text gives 0. Sums
    are aggregated map-side, in the task that reads the text. Duplicate rows are preserved.
    """
    keep_cols = [name for name in keep if name.lower() != "fingerprint"]
    group_cols = [f"_{i}" for i in range(len(keep_cols) + 2)]
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0)
    group_exprs = *map(quoted, keep_cols), F.xxhash64("text"), F.spark_partition_id()
    terms_df = docs.select(
        *group_exprs, bind_once(F.sort_array(words), _cap_term_counts)
    ).toDF(*group_cols, "terms")
    # Doubles sum whole numbers exactly and avoid the overflow check that makes integer sums slow.
    weight_expr = f"double(least(length(coalesce(term, '')), {MAX_TERM_LENGTH}))"
    exploded_df = terms_df.select(
        *group_cols, F.posexplode_outer("terms").alias("place", "term")
    )
    exploded_df = exploded_df.select(
        "*", *alias_columns(hash="xxhash64(term)", weight=weight_expr)
    )
    bit_sums = F.array(
        *(F.expr(f"sum(((hash >>> {bit} & 1) - 0.5D) * weight)") for bit in range(BITS))
    )
    bits = F.transform(
        bit_sums, lambda bit_sum, bit: _shift_left((bit_sum > 0).cast("bigint"), bit)
    )
    fingerprint = F.aggregate(bits, _long(0), lambda acc, bit: acc.bitwiseOR(bit))
    aggregated_df = exploded_df.groupBy(group_cols).agg(
        *alias_columns(fingerprint=fingerprint, rows="count_if(coalesce(place, 0) = 0)")
    )
    replicated_df = aggregated_df.withColumn(
        "copy", F.expr("explode(sequence(1, rows))")
    )
    return replicated_df.select(*group_cols[: len(keep_cols)], "fingerprint").toDF(
        *keep_cols, "fingerprint"
    )


def hamming_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(as_column(a).bitwiseXOR(as_column(b)))


def hamming_similarity(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(a, b) / BITS


def as_hex(fingerprint: ColumnOrName) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def with_near_duplicate_counts(rows: DataFrame, radius: int = 3) -> DataFrame:
    """Add ``class_id`` and ``n_links`` to a materialized DataFrame with ``doc_id`` and ``fingerprint``.

    Rows with the same fingerprint form a class, identified by its minimum id (null if it has none).
    ``n_links`` counts the other classes within ``radius`` bits; use :func:`neighbors` to list them.
    Duplicate rows are preserved.
    """
    scratch = ScratchDir(rows.sparkSession, "fingerprint-classes")
    classes_df = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"))
    neighbor_counts_df = neighbors(rows, radius).select(
        "fingerprint", F.size("neighbors").cast("bigint").alias("n_links")
    )
    summary_df = scratch.store(
        classes_df.join(neighbor_counts_df, "fingerprint", "left").fillna(0, "n_links")
    )
    return rows.drop("class_id", "n_links").join(
        summary_df.hint(choose_join_strategy(summary_df)), "fingerprint", "left"
    )


def neighbors(rows: DataFrame, radius: int = 3, key_blocks: int = 3) -> DataFrame:
    """Return all ``neighbors`` within ``radius`` bits for each distinct ``fingerprint`` that has any.

    The bits are split into ``radius + key_blocks`` blocks, so two neighbors match on at least ``key_blocks``
    of them. Each combination of that many blocks keys one hash table. More key blocks mean more tables
    with smaller buckets: 3 gives keys of about 32 bits, suitable for a few billion fingerprints.
    Large buckets are split into pages, and the radius bounds the length of each neighbor list.
    """
    scratch = ScratchDir(rows.sparkSession, "fingerprint-tables")
    masks = F.array(*map(_long, table_masks(radius, key_blocks)))
    bucket_cols = ["mask", "key"]
    distinct_df = scratch.store(rows.select("fingerprint").dropna().distinct())
    entries_df = distinct_df.withColumn("mask", F.explode(masks)).withColumn(
        "key", F.expr("fingerprint & mask")
    )
    collisions_df = scratch.store(
        entries_df.groupBy(bucket_cols).count().where("count > 1")
    )
    probes_df = scratch.store(
        entries_df.join(
            collisions_df.hint(choose_join_strategy(collisions_df)), bucket_cols
        )
    )
    page = F.pmod(
        F.xxhash64("fingerprint"), F.ceil(F.col("count") / _PAGE_FINGERPRINTS)
    ).alias("page")
    pages_df = scratch.store(
        probes_df.groupBy(*bucket_cols, page).agg(
            F.collect_list("fingerprint").alias("members")
        )
    )
    page_neighbors = F.filter(
        "members",
        lambda member: hamming_distance(member, "fingerprint").between(1, radius),
    )
    candidates_df = probes_df.join(pages_df.hint("merge"), bucket_cols)
    matches_df = candidates_df.select(
        "fingerprint", page_neighbors.alias("close")
    ).where("size(close) > 0")
    merged_neighbors = F.sort_array(F.array_distinct(F.flatten(F.collect_set("close"))))
    return matches_df.groupBy("fingerprint").agg(merged_neighbors.alias("neighbors"))


def table_masks(radius: int, key_blocks: int) -> list[int]:
    """Return a signed 64-bit mask for each hash table, selecting the bits that form its key."""
    num_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or num_blocks > BITS:
        raise ValueError(
            f"can't cut {BITS} bits for a radius of {radius} and {key_blocks} key blocks"
        )
    block_masks = [
        (1 << BITS * (i + 1) // num_blocks) - (1 << BITS * i // num_blocks)
        for i in range(num_blocks)
    ]
    masks = (sum(combination) for combination in combinations(block_masks, key_blocks))
    return [int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks]


def _cap_term_counts(terms: Column) -> Column:
    """Keep at most :data:`MAX_TERM_COUNT` occurrences of each term in a sorted array."""
    return F.filter(
        terms, lambda term, i: ~term.eqNullSafe(F.get(terms, i - MAX_TERM_COUNT))
    )


def _shift_left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")
