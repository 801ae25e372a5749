"""Monthly temperature statistics after sigma clipping.

Values more than a given number of standard deviations from the mean are removed iteratively until
no outliers remain. Thermometers report few distinct values, so a station-month's histogram normally
fits in one row and is clipped as an array. Larger histograms fall back to iterative aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.clock import month_start
from isohyet.functions.columns import alias_columns
from isohyet.workspace import cut_lineage

MAX_VALUES_PER_ROW = 5_000

_STATION_MONTH_KEY = ["station_id", "month_start"]

# Prevents rounding error from clipping values when all are equal.
_EPSILON = 1e-6


def sigma_clipped_stats(
    observations: DataFrame,
    num_stddevs: float = 3,
    max_values: int = MAX_VALUES_PER_ROW,
) -> DataFrame:
    """Return total and retained counts, clipping ``rounds``, and clipped mean and range per station-month."""
    if num_stddevs < 1:
        raise ValueError("clipping at less than one deviation can remove every value")
    histogram = cut_lineage(
        observations.where("temperature_avg IS NOT NULL")
        .groupBy(
            "station_id",
            *alias_columns(month_start=month_start(), value="temperature_avg"),
        )
        .agg(F.count("*").alias("n"))
    )
    oversized_groups = (
        histogram.groupBy(*_STATION_MONTH_KEY)
        .count()
        .where(F.col("count") > max_values)
    )
    if oversized_groups.isEmpty():
        return _clip_in_arrays(histogram, num_stddevs)
    return _clip_in_arrays(
        histogram.join(oversized_groups, _STATION_MONTH_KEY, "anti"), num_stddevs
    ).unionByName(
        _clip_iteratively(
            histogram.join(oversized_groups, _STATION_MONTH_KEY, "semi"), num_stddevs
        )
    )


def _with_moments(
    entries: Column, finish: Callable[[Column], Column] | None = None
) -> Column:
    """Compute a histogram's count ``n``, ``mean`` and sum of squared deviations ``squares``.

    If given, ``finish`` is applied to the resulting struct.
    """

    def merge(acc: Column, entry: Column) -> Column:
        n, delta = acc.n + entry.n, entry.value - acc.mean
        mean_shift = delta * entry.n / n
        sum_squares = acc.squares + delta * mean_shift * acc.n
        return F.struct(
            *alias_columns(n=n, mean=acc.mean + mean_shift, squares=sum_squares)
        )

    return F.aggregate(
        entries,
        F.struct(*alias_columns(n="0L", mean="0D", squares="0D")),
        merge,
        finish,
    )


def _clip_in_arrays(histogram: DataFrame, num_stddevs: float) -> DataFrame:
    def clip(entries: Column) -> Column:
        def remove_outliers(moments: Column) -> Column:
            threshold = F.sqrt(moments.squares / moments.n) * num_stddevs + _EPSILON
            return F.filter(
                entries, lambda entry: F.abs(entry.value - moments.mean) <= threshold
            )

        return _with_moments(entries, remove_outliers)

    def update_state(state: Column, _: Column) -> Column:
        size = F.size(state.entries)
        next_state = alias_columns(
            entries=clip(state.entries), before=size, passes=state.passes + 1
        )
        return F.when(state.before == size, state).otherwise(F.struct(*next_state))

    # Every iteration except the last removes a value, so one iteration per distinct value is enough.
    initial_state = F.struct(*alias_columns(entries="entries", before="0", passes="0"))
    return (
        histogram.groupBy(*_STATION_MONTH_KEY)
        .agg(
            *alias_columns(
                readings="sum(n)", entries="sort_array(collect_list(struct(value, n)))"
            )
        )
        .withColumn("clipped", F.aggregate("entries", initial_state, update_state))
        .withColumn("moments", _with_moments(F.col("clipped.entries")))
        .select(
            *_STATION_MONTH_KEY,
            "readings",
            *alias_columns(
                kept="moments.n",
                rounds="clipped.passes - 1",
                avg_temp="moments.mean",
                min_temp="array_min(clipped.entries.value)",
                max_temp="array_max(clipped.entries.value)",
            ),
        )
    )


def _clip_iteratively(histogram: DataFrame, num_stddevs: float) -> DataFrame:
    reading_counts = histogram.groupBy(*_STATION_MONTH_KEY).agg(
        F.sum("n").alias("readings")
    )
    converged_stats = []
    while not histogram.isEmpty():
        means = histogram.groupBy(*_STATION_MONTH_KEY).agg(
            *alias_columns(avg_temp="sum(n * value) / sum(n)")
        )
        stddev = F.expr("sqrt(sum(n * pow(value - avg_temp, 2)) / sum(n))")
        monthly_stats = cut_lineage(
            histogram.join(means, _STATION_MONTH_KEY)
            .groupBy(*_STATION_MONTH_KEY)
            .agg(
                *alias_columns(
                    kept="sum(n)",
                    avg_temp="max(avg_temp)",
                    min_temp="min(value)",
                    max_temp="max(value)",
                    reach=stddev * num_stddevs + _EPSILON,
                )
            )
        )
        has_converged = F.expr(
            "greatest(avg_temp - min_temp, max_temp - avg_temp) <= reach"
        )
        converged_stats.append(
            monthly_stats.where(has_converged).withColumn(
                "rounds", F.lit(len(converged_stats))
            )
        )
        histogram = cut_lineage(
            histogram.join(monthly_stats.where(~has_converged), _STATION_MONTH_KEY)
            .where("abs(value - avg_temp) <= reach")
            .select(*histogram.columns)
        )
    return (
        reduce(DataFrame.union, converged_stats)
        .drop("reach")
        .join(reading_counts, _STATION_MONTH_KEY)
    )
