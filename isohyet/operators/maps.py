"""Map datasets: points for selected stations, and regular grids."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions import geo
from isohyet.functions.clock import HOUR, from_wall_seconds, local_date, period_index
from isohyet.functions.columns import alias_columns
from isohyet.functions.weather import is_wet
from isohyet.operators.components import with_component
from isohyet.operators.filters import filter_valid_readings
from isohyet.operators.payloads import Fields, flatten, get_latest_payloads, parse
from isohyet.operators.rainfall import daily_rainfall
from isohyet.workspace import cut_lineage

# Station list delimiter, default reading to plot, and marker size.
LIST_SEPARATOR = ", "
RAIN_TOTAL_FIELD = "metric.precipTotal"
POINT_SIZE = 5

_POINT_FIELDS = {"stationID": "station_id", "lat": "latitude", "lon": "longitude"}

# Station-to-node distances are clamped to this minimum for inverse distance weighting.
_MIN_WEIGHTING_KM = 0.1


def explode_station_lists(station_lists: DataFrame) -> DataFrame:
    """Explode each station list into one row per entry, without trimming or normalizing ids."""
    entries = F.posexplode(F.split("station_ids", LIST_SEPARATOR))
    return station_lists.select("list_id", entries.alias("list_position", "station_id"))


def point_fields(reading: str) -> Fields:
    """Return a map point's payload field mapping, with the numeric field ``reading`` as ``value``."""
    if reading in _POINT_FIELDS:
        raise ValueError(
            f"{reading} places a point on the map and can't also be its value"
        )
    return {**_POINT_FIELDS, reading: "value"}


def join_latest_polls(
    station_lists: DataFrame, current_payloads: DataFrame, fields: Fields
) -> DataFrame:
    """Join each list entry to its station's latest poll, adding ``observations`` or a failure ``reason``.

    A failed poll never falls back to an older one, since the map would show stale rain as current.
    """
    polls = parse(get_latest_payloads(current_payloads), fields)
    reason = """CASE
        WHEN payload_id IS NULL THEN 'never_polled'
        WHEN size(observations) = 0 THEN 'empty'
        ELSE reason END"""
    entries = explode_station_lists(station_lists).join(polls, "station_id", "left")
    return entries.select(
        "list_id",
        "list_position",
        "station_id",
        "observations",
        *alias_columns(reason=reason),
    )


def map_points(entries: DataFrame, fields: Fields) -> DataFrame:
    """Flatten the output of :func:`join_latest_polls` into map points."""
    points = flatten(entries, fields, "list_id", "list_position")
    return points.withColumn("point_size", F.lit(POINT_SIZE))


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the ``grid_y`` and ``grid_x`` indices of the cell containing a row's coordinates."""
    return alias_columns(
        grid_y=f"floor(latitude * {cells_per_degree})",
        grid_x=f"floor(longitude * {cells_per_degree})",
    )


def explode_neighbor_cells(
    cells: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Replicate rows (only those matching ``condition``, if given) into their eight neighboring cells.

    ``own_cell`` is true for the original row and false for its copies.
    """
    offsets = F.expr("array(-1, 0, 1)")
    if condition is not None:
        offsets = F.when(condition, offsets).otherwise(F.expr("array(0)"))
    neighbor_columns = {
        "own_cell": F.expr("_north = 0 AND _east = 0"),
        "grid_y": F.expr("grid_y + _north"),
        "grid_x": F.expr("grid_x + _east"),
    }
    exploded = cells.withColumn("_north", F.explode(offsets)).withColumn(
        "_east", F.explode(offsets)
    )
    return exploded.withColumns(neighbor_columns).drop("_north", "_east")


def rainfall_grid(
    observations: DataFrame,
    positions: DataFrame,
    cells_per_degree: int = 20,
    max_km: float = 10,
) -> DataFrame:
    """Interpolate daily rainfall at grid nodes by inverse-square distance weighting within ``max_km``.

    Nearby nodes are computed from each station's coordinates, so the full grid is never built.
    """
    angular_radius = max_km / geo.EARTH_RADIUS_KM
    pole_y = 90 * cells_per_degree
    date_line_x = 180 * cells_per_degree
    lat_radius = f"{math.degrees(angular_radius)!r}D"
    lon_radius = (
        f"degrees(asin({math.sin(angular_radius)!r}D / cos(radians(latitude))))"
    )

    def grid_range_expr(center: str, radius: str) -> str:
        low, high = (
            f"floor(({center} {sign} {radius}) * {cells_per_degree})" for sign in "-+"
        )
        return f"sequence({low}, {high})"

    meridians = f"""if(abs(latitude) + {lat_radius} >= 90,
        sequence(-{date_line_x}L, {date_line_x - 1}L), {grid_range_expr("longitude", lon_radius)})"""
    nodes = (
        positions.withColumn(
            "grid_y", F.explode(F.expr(grid_range_expr("latitude", lat_radius)))
        )
        .where(f"abs(grid_y) <= {pole_y}")
        .withColumn("grid_x", F.explode(F.expr(meridians)))
        .withColumn(
            "node",
            geo.to_cartesian(
                f"grid_y / {cells_per_degree}", f"grid_x / {cells_per_degree}"
            ),
        )
        .withColumn("km", geo.great_circle_km("point", "node"))
        .where(F.col("km") <= max_km)
        .selectExpr(
            "station_id",
            "int(grid_y) AS grid_y",
            f"int(pmod(grid_x + {date_line_x}, {2 * date_line_x}) - {date_line_x}) AS grid_x",
            f"pow(greatest(km, {_MIN_WEIGHTING_KM}D), -2) AS weight",
        )
    )
    return (
        daily_rainfall(observations)
        .join(nodes.hint("merge"), "station_id")
        .groupBy("obs_date", "grid_y", "grid_x")
        .agg(
            *alias_columns(
                station_count="count(*)",
                rainfall="sum(weight * rainfall) / sum(weight)",
            )
        )
    )


def filled_temperature_grid(
    observations: DataFrame, cells_per_degree: int = 10, rings: int = 3
) -> DataFrame:
    """Compute daily highs per grid cell, filling empty cells up to ``rings`` cells from a station.

    A cell with stations gets the mean of their highs. Each iteration then fills adjacent empty cells
    with the mean of their filled neighbors; ``fill_round`` is the iteration that filled a cell.
    """
    keys = ["obs_date", "grid_y", "grid_x"]
    cells = (
        filter_valid_readings(observations, "temperature_avg", "latitude", "longitude")
        .groupBy(
            local_date().alias("obs_date"), *grid_cell(cells_per_degree), "station_id"
        )
        .agg(F.max("temperature_avg").alias("high"))
        .groupBy(*keys)
        .agg(*alias_columns(fill_round="0", max_temp="avg(high)"))
    )
    for ring in range(1, rings + 1):
        # Only cells filled in the previous iteration can border an empty cell.
        candidates = explode_neighbor_cells(cells, F.col("fill_round") == ring - 1)
        cells = candidates.groupBy(*keys).agg(
            *alias_columns(
                fill_round=f"min(if(own_cell, fill_round, {ring}))",
                max_temp="coalesce(max(max_temp) FILTER (WHERE own_cell), avg(max_temp))",
            )
        )
    return cells


def find_rain_systems(observations: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Find rain systems as connected components of wet grid cells adjacent in space and clock hour."""
    keys = ["hour", "grid_y", "grid_x"]
    wet_station_hours = cut_lineage(
        observations.where(is_wet())
        .dropna(subset=["latitude", "longitude"])
        .groupBy(
            period_index(HOUR).alias("hour"), *grid_cell(cells_per_degree), "station_id"
        )
        .agg(F.max("precipitation_rate").alias("rate"))
        # Assign consecutive ids within each day and region to speed up connected components.
        .withColumn("region", F.expr("struct(hour DIV 24, grid_y DIV 8, grid_x DIV 8)"))
        .hint("rebalance", "region")
        .sortWithinPartitions("region", *keys)
        .select(
            *keys, "station_id", "rate", F.monotonically_increasing_id().alias("number")
        )
    )
    cells = wet_station_hours.groupBy(*keys).agg(F.min("number").alias("vertex"))
    edges = (
        explode_neighbor_cells(cells)
        .selectExpr(
            "explode(array(hour, hour + 1)) AS hour", "grid_y", "grid_x", "vertex AS a"
        )
        .join(cells.withColumnRenamed("vertex", "b"), keys)
    )
    first_cell = F.min(F.struct(*keys))
    return (
        wet_station_hours.join(with_component(cells, edges), keys)
        .groupBy("component")
        .agg(
            *alias_columns(
                start_hour=from_wall_seconds(first_cell["hour"] * HOUR),
                start_y=first_cell["grid_y"],
                start_x=first_cell["grid_x"],
                end_hour=from_wall_seconds(F.max("hour") * HOUR),
                cell_count="count_if(number = vertex)",
                station_count="count(DISTINCT station_id)",
                peak_rate="max(rate)",
            )
        )
        .drop("component")
    )
