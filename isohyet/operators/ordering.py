"""Global row indexing and ranking without a single-partition sort."""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.columns import ColumnOrName
from isohyet.workspace import cut_lineage

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def with_row_index(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort the rows and prepend a contiguous, zero-based ``row_index`` column.

    Each sorted partition numbers its own rows, offset by the row count of the preceding partitions.
    The sort order is preserved on write.
    """
    sorted_df = cut_lineage(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _partition",
            f"monotonically_increasing_id() & {_ROWS_PER_PARTITION - 1} AS _place",
        )
    )
    partition_sizes = dict(sorted_df.groupBy("_partition").count().collect())
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        F.col("_partition")
    ]
    indexed = sorted_df.select((offset + F.col("_place")).alias("row_index"), "*")
    return indexed.drop("_partition", "_place")


def first_rows(df: DataFrame, count: int, *order_by: str) -> DataFrame:
    return df.orderBy(*order_by).limit(count)


def last_rows(df: DataFrame, count: int, *order_by: str) -> DataFrame:
    """Return the last ``count`` rows by ``order_by``, sorted in ascending order."""
    return df.orderBy(*map(F.desc, order_by)).limit(count).orderBy(*order_by)


def head_and_tail(df: DataFrame, count: int, *order_by: str) -> DataFrame:
    """Return the first and last ``count`` rows, with their ``side`` and ``position`` within it."""
    head = first_rows(df, count, *order_by).withColumn("side", F.lit("first"))
    tail = last_rows(df, count, *order_by).withColumn("side", F.lit("last"))
    position = F.row_number().over(Window.partitionBy("side").orderBy(*order_by))
    return head.union(tail).select("side", position.alias("position"), *df.columns)


def with_rank(
    df: DataFrame, group_col: str, value_col: str, rank_col: str
) -> DataFrame:
    """Add the descending rank of ``value_col`` per group, with gaps after ties; null for null values.

    The window runs over each group's distinct values rather than all of its rows.
    """
    value_counts = (
        df.where(F.col(value_col).isNotNull()).groupBy(group_col, value_col).count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(F.desc(value_col))
    )
    ranks = value_counts.select(
        group_col, value_col, (cumulative_count - F.col("count") + 1).alias(rank_col)
    )
    return df.join(ranks, [group_col, value_col], "left").select(*df.columns, rank_col)
