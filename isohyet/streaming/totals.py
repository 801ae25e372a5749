"""Stored aggregates that are updated incrementally by each micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from isohyet.functions.columns import max_with_time, alias_columns
from isohyet.functions.weather import is_wet
from isohyet.operators import wind
from isohyet.operators.filters import filter_valid_readings
from isohyet.operators.grouping import STATION_DAY, by_station_day
from isohyet.operators.joins import semi_join
from isohyet.sources.batch_store import BatchStore, Table
from isohyet.streaming.runner import Changes, get_distinct_dates
from isohyet.workspace import cut_lineage

DAILY_EXTREMES = Table(
    "daily_extremes",
    "station_id string, obs_day date, last_time timestamp_ntz, total_rainfall double, "
    "max_temp double, max_temp_time timestamp_ntz, max_gust double, max_gust_time timestamp_ntz",
    key=("station_id", "obs_day"),
    dated_by="obs_day",
)
DAILY_TEMPERATURES = Table(
    "daily_temperatures",
    "station_id string, obs_date date, readings bigint, last_id bigint, min_temp double, "
    "max_temp double, avg_temp double, temp_sum double, temp_count bigint",
    key=STATION_DAY,
    dated_by="obs_date",
)
HALF_HOURS = Table(
    "half_hours",
    "station_id string, period_start timestamp_ntz, readings bigint, wet_readings bigint, "
    "max_gust double, avg_rain_rate double, rate_sum double, rate_count bigint",
    key=("station_id", "period_start"),
    dated_by="period_start",
)
WIND_COUNTS = Table(
    "wind_counts",
    "cleaned_neighborhood string, obs_date_local date, avg_wind_dir_bin bigint, "
    "occurrence bigint, total bigint",
    key=wind.ROSE_KEY,
    dated_by="obs_date_local",
)


def daily_extreme_changes(observations: DataFrame, store: BatchStore) -> Changes:
    def aggregate_extremes(
        grouped: GroupedData,
        time_col: str,
        rainfall_col: str,
        temp: Column,
        gust: Column,
    ) -> DataFrame:
        return grouped.agg(
            *alias_columns(
                last_time=F.max(time_col),
                total_rainfall=F.max(rainfall_col),
                max_temp=temp["value"],
                max_temp_time=temp["at"],
                max_gust=gust["value"],
                max_gust_time=gust["at"],
            )
        )

    max_exprs = max_with_time("temperature_avg"), max_with_time("wind_gust_avg")
    batch_groups = by_station_day(observations, date="obs_day")
    daily_df = aggregate_extremes(
        batch_groups, "obs_time_local", "precipitation_total", *max_exprs
    )
    if not store.is_empty():
        max_exprs = max_with_time("max_temp", "max_temp_time"), max_with_time(
            "max_gust", "max_gust_time"
        )
        merged_groups = _group_with_stored_aggregates(
            daily_df, store, DAILY_EXTREMES, DAILY_EXTREMES.key
        )
        daily_df = aggregate_extremes(
            merged_groups, "last_time", "total_rainfall", *max_exprs
        )
    return {DAILY_EXTREMES: daily_df}


def daily_temperature_changes(observations: DataFrame, store: BatchStore) -> Changes:
    batch_df = by_station_day(filter_valid_readings(observations)).agg(
        *alias_columns(
            readings="count(*)",
            last_id="max(id)",
            min_temp="min(temperature_avg)",
            max_temp="max(temperature_avg)",
            temp_sum="sum(temperature_avg)",
            temp_count="count(temperature_avg)",
        )
    )
    daily_df = _merge_stored_aggregates(
        batch_df,
        store,
        DAILY_TEMPERATURES,
        STATION_DAY,
        last_id="max",
        min_temp="min",
        max_temp="max",
    )
    return {
        DAILY_TEMPERATURES: daily_df.withColumn(
            "avg_temp", F.try_divide("temp_sum", "temp_count")
        )
    }


def half_hour_changes(observations: DataFrame, store: BatchStore) -> Changes:
    batch_df = (
        filter_valid_readings(observations)
        .groupBy("station_id", F.window("obs_time_local", "30 minutes", "10 minutes"))
        .agg(
            *alias_columns(
                period_start="window.start",
                readings="count(*)",
                wet_readings=F.count_if(is_wet()),
                max_gust="max(wind_gust_avg)",
                rate_sum="sum(precipitation_rate)",
                rate_count="count(precipitation_rate)",
            )
        )
        .drop("window")
    )
    periods_df = _merge_stored_aggregates(
        batch_df, store, HALF_HOURS, HALF_HOURS.key, max_gust="max"
    )
    return {
        HALF_HOURS: periods_df.withColumn(
            "avg_rain_rate", F.try_divide("rate_sum", "rate_count")
        )
    }


def wind_count_changes(
    observations: DataFrame, store: BatchStore, neighborhood_names: DataFrame
) -> Changes:
    # A new count changes the daily total, so every bin of an affected day is rewritten.
    day_keys = wind.ROSE_KEY[:2]
    batch_df = wind.neighborhood_bin_counts(observations, neighborhood_names)
    return {
        WIND_COUNTS: wind.with_total(
            _merge_stored_aggregates(batch_df, store, WIND_COUNTS, day_keys), day_keys
        )
    }


def _merge_stored_aggregates(
    batch_df: DataFrame,
    store: BatchStore,
    table: Table,
    join_keys: Sequence[str],
    **agg_funcs: str,
) -> DataFrame:
    """Merge a batch's aggregates with the stored aggregates that match on ``join_keys``.

    Non-key columns are summed unless ``agg_funcs`` specifies another aggregate function.
    """
    if store.is_empty():
        return batch_df
    value_cols = (name for name in batch_df.columns if name not in table.key)
    agg_exprs = alias_columns(
        **{name: f"{agg_funcs.get(name, 'sum')}({name})" for name in value_cols}
    )
    return _group_with_stored_aggregates(batch_df, store, table, join_keys).agg(
        *agg_exprs
    )


def _group_with_stored_aggregates(
    batch_df: DataFrame, store: BatchStore, table: Table, join_keys: Sequence[str]
) -> GroupedData:
    """Union the batch with matching stored aggregates and group by key. Only the batch's dates are read."""
    batch_df = cut_lineage(batch_df)
    stored_df = semi_join(
        store.read(table, dates=get_distinct_dates(batch_df, table.dated_by)),
        batch_df,
        join_keys,
    )
    return batch_df.union(stored_df.select(*batch_df.columns)).groupBy(*table.key)
