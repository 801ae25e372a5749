"""Global row numbers and running totals without a single-partition window."""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.columns import ColumnOrName
from isohyet.llm.scratch import ScratchDir

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_RANGE = 1 << 33


def with_row_index(
    df: DataFrame, scratch: ScratchDir, *order_by: ColumnOrName, **running_totals: str
) -> DataFrame:
    """Add a zero-based ``row_index`` ordered by ``order_by``, plus optional running totals.

    Each ``name=column`` keyword adds the sum of that column over all preceding rows. The rows are
    range-partitioned, sorted and materialized; only per-partition totals are collected to the driver.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id() % _ROWS_PER_RANGE,
    }
    sorted_df = scratch.store(df.orderBy(*order_by).withColumns(position_cols))
    partition_totals = (
        sorted_df.groupBy("_range")
        .agg(F.count("*"), *map(F.sum, running_totals.values()))
        .collect()
    )

    def get_partition_offset(field_index: int) -> Column:
        totals = {row[0]: row[field_index] for row in partition_totals}
        offsets = accumulate(
            (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
        )
        return F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
            F.col("_range")
        ]

    window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_cols = {"row_index": get_partition_offset(1) + F.col("_place")}
    for field_index, (name, column) in enumerate(running_totals.items(), 2):
        new_cols[name] = (
            get_partition_offset(field_index)
            + F.sum(column).over(window)
            - F.col(column)
        )
    return sorted_df.withColumns(new_cols).drop("_range", "_place")
