"""Compare each station's hourly temperature with the exact median of its neighbors.

Neighbor values are never collected into lists. The boxes in range of each site are computed once, and
each box's values are counted once per hour. These counts give each site a histogram of temperature
bands, which locates the band containing the median. Only that band's values are then examined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions import geo
from isohyet.functions.columns import alias_columns
from isohyet.operators.grouping import STATION_HOUR
from isohyet.operators.joins import choose_join_strategy
from isohyet.operators.proximity import find_boxes_in_range, group_stations_by_site
from isohyet.operators.temperature import hourly_means
from isohyet.workspace import cut_lineage, get_shuffle_partitions

_BANDS_PER_DEGREE = 4
_BOX_KEY = ["level", "box"]
_SITE_HOUR_KEY = ["site", "hour_start"]


def compare_with_neighbors(
    observations: DataFrame,
    positions: DataFrame,
    max_km: float = 10,
    min_neighbors: int = 2,
    tolerance: float = 3,
) -> DataFrame:
    """Compute the neighbor median per station and hour, and flag deviations above ``tolerance``."""
    stations, sites = group_stations_by_site(positions)
    box_members, boxes_in_range = find_boxes_in_range(
        sites, geo.arc_to_chord_km(max_km)
    )
    boxes_in_range = cut_lineage(boxes_in_range.select("site", *_BOX_KEY))
    boxes_in_range = boxes_in_range.hint(choose_join_strategy(boxes_in_range))
    hourly_temps = cut_lineage(
        hourly_means(observations).join(stations.drop("point"), "station_id")
    )
    box_temps = hourly_temps.join(
        box_members.join(boxes_in_range, _BOX_KEY, "semi").hint("merge"), "site"
    ).select(
        *_BOX_KEY,
        "hour_start",
        *alias_columns(band=f"floor(avg_temp * {_BANDS_PER_DEGREE})", value="avg_temp"),
    )

    def build_histogram(
        site_hours: DataFrame, extra_keys: list[str], bin_col: str
    ) -> DataFrame:
        """Count the stations in range per site-hour and ``bin_col``, with a cumulative count."""
        join_keys = [*_BOX_KEY, "hour_start", *extra_keys]
        counts = (
            # The input is small but the joins are expensive, so Spark must not coalesce these partitions.
            site_hours.repartition(
                get_shuffle_partitions(hourly_temps.sparkSession), "site"
            )
            .join(boxes_in_range, "site")
            .join(box_temps.groupBy(*join_keys, bin_col).count(), join_keys)
            .groupBy(*site_hours.columns, bin_col)
            .agg(F.sum("count").alias("count"))
        )
        cumulative_window = Window.partitionBy(*_SITE_HOUR_KEY, *extra_keys).orderBy(
            bin_col
        )
        return counts.withColumn("upto", F.sum("count").over(cumulative_window))

    # The values in range include the station's own. Whichever one is excluded, the median of the rest
    # depends only on the values at sorted positions middle, middle + 1 and middle + 2.
    median_bands = (
        build_histogram(hourly_temps.select(*_SITE_HOUR_KEY).distinct(), [], "band")
        .withColumn(
            "neighbor_count",
            F.sum("count").over(Window.partitionBy(*_SITE_HOUR_KEY)) - 1,
        )
        .where(F.col("neighbor_count") >= max(min_neighbors, 1))
        .withColumn("middle", F.expr("(neighbor_count - 1) DIV 2 - (upto - count)"))
        .where("middle < count AND middle + 2 >= 0")
        .select(*_SITE_HOUR_KEY, "neighbor_count", "band", "middle")
    )
    nth_value_template = (
        "min(value) FILTER (WHERE middle + {} BETWEEN upto - count AND upto - 1)"
    )
    median_candidates = (
        build_histogram(median_bands, ["band"], "value")
        .groupBy(*_SITE_HOUR_KEY, "neighbor_count")
        .agg(
            *alias_columns(
                **{f"middle_{n}": nth_value_template.format(n) for n in range(3)}
            )
        )
    )

    def get_value_excluding_self(n: int) -> Column:
        return F.expr(f"if(middle_{n} < avg_temp, middle_{n}, middle_{n + 1})")

    median = F.when(
        F.expr("neighbor_count % 2 = 1"), get_value_excluding_self(0)
    ).otherwise((get_value_excluding_self(0) + get_value_excluding_self(1)) / 2)
    return (
        hourly_temps.join(median_candidates, _SITE_HOUR_KEY)
        .select(
            *STATION_HOUR, "avg_temp", "neighbor_count", median.alias("neighbor_median")
        )
        .withColumn(
            "suspect", F.expr("round(abs(avg_temp - neighbor_median), 6)") > tolerance
        )
    )
