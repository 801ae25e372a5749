"""Spatial proximity searches, implemented as equi-joins on a 3D grid of cubic cells.

Stations that share coordinates (often a default such as 0, 0) are grouped into one *site* before any
search, so co-located stations cost no more than a single station.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions import geo
from isohyet.functions.columns import alias_columns
from isohyet.operators.components import with_component
from isohyet.operators.joins import join_summary, choose_join_strategy
from isohyet.operators.versions import top_rows
from isohyet.workspace import cut_lineage, get_shuffle_partitions

_UNIT_CUBE_DIAGONAL = math.sqrt(3)
_KM_PER_METRE = 0.001
# Subdivisions per side of a grid cell at each finer level of the bounding box hierarchy.
_PARTS_PER_SIDE = (4, 16, 64)


def station_positions(stations: DataFrame) -> DataFrame:
    """Return one position per station: its smallest valid (latitude, longitude) pair."""
    is_valid = (
        "station_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    return (
        stations.where(is_valid)
        .groupBy("station_id")
        .agg(*alias_columns(position="min(struct(latitude, longitude))"))
        .select("station_id", "position.*")
        .withColumn("point", geo.to_cartesian())
    )


def explode_cubes_in_range(
    df: DataFrame, radius_km: float | str, cell_size_km: float | str
) -> DataFrame:
    """Replicate each row for every grid cell (``cube``) that may lie within ``radius_km`` of its ``point``.

    Spark's size estimates ignore exploded rows, so a join on the result needs a hint that keeps it
    from being broadcast.
    """
    columns = df.columns
    for axis in geo.AXES:
        cell_indices = geo.grid_cell_range("point", axis, radius_km, cell_size_km)
        df = df.withColumn(f"_{axis}", F.explode(cell_indices))
    return df.select(*columns, geo.encode_grid_cell_id("_x", "_y", "_z").alias("cube"))


def nearest_stations(positions: DataFrame, k: int = 3, max_km: float = 25) -> DataFrame:
    """Find each station's ``k`` nearest neighbors within ``max_km``, ranked by rounded metres, then id.

    A site's search radius is the diagonal of the smallest enclosing cell that contains enough
    stations, so the number of candidates per site doesn't grow with local station density.
    """
    stations, sites = group_stations_by_site(positions)
    k_with_self = k + 1
    cell_sizes = [max_km / _UNIT_CUBE_DIAGONAL]
    while cell_sizes[-1] / 2 >= geo.MIN_GRID_CELL_KM:
        cell_sizes.append(cell_sizes[-1] / 2)

    def explode_scales(df: DataFrame) -> DataFrame:
        return df.select("*", F.posexplode(F.lit(cell_sizes)).alias("scale", "side"))

    cells = explode_scales(sites).withColumn("cube", geo.grid_cell_id("point", "side"))
    is_eligible = (F.col("stations") >= k_with_self) | (F.col("scale") == 0)
    eligible_cells = (
        cells.groupBy("cube", "scale")
        .agg(*alias_columns(stations="sum(stations)"))
        .where(is_eligible)
    )
    query_points = (
        join_summary(cells, eligible_cells, ["cube", "scale"], "semi")
        .groupBy("site")
        .agg(
            *alias_columns(
                scale="max(scale)", side="min(side)", point=_per_axis_expr("min")
            )
        )
    )

    # Pad the radius to include points that are further away but round to the same number of metres.
    radius = f"side * {_UNIT_CUBE_DIAGONAL!r}D + {2 * _KM_PER_METRE}D"
    join_cell_size = f"2 * ({radius})"
    # Ties are broken by smallest id, so only a site's first k + 1 stations can be nearest neighbors.
    targets = explode_scales(
        top_rows(stations, ["site"], k_with_self, "station_id")
    ).select(
        "scale",
        *alias_columns(
            cube=geo.grid_cell_id("point", join_cell_size),
            neighbor_id="station_id",
            other="point",
        ),
    )
    distance_m = F.floor(geo.great_circle_km("point", "other") * 1000 + 0.5)
    candidates = (
        explode_cubes_in_range(query_points, radius, join_cell_size)
        .join(targets.hint("merge"), ["cube", "scale"])
        .where(geo.chord_distance_km("point", "other") <= F.expr(radius))
        .select("site", "neighbor_id", distance_m.alias("distance_m"))
    )
    sort_keys = ("distance_m", "neighbor_id")
    nearest_per_site = top_rows(candidates, ["site"], k_with_self, *sort_keys)
    pairs = stations.join(
        nearest_per_site.where(F.col("distance_m") <= max_km * 1000), "site"
    )
    ranked = top_rows(
        pairs.where("station_id != neighbor_id"), ["station_id"], k, *sort_keys
    )
    return ranked.selectExpr(
        "station_id", "place AS neighbor_rank", "neighbor_id", "distance_m"
    )


def station_networks(positions: DataFrame, link_km: float = 5) -> DataFrame:
    """Cluster stations transitively linked within ``link_km``, and count each station's links.

    Station pairs are never materialized. Grid cells are small enough that all stations in a cell are
    linked, so networks are the connected components of a graph of cells.
    """
    radius_km = geo.arc_to_chord_km(link_km)
    stations, sites = group_stations_by_site(positions)
    _, boxes_in_range = find_boxes_in_range(sites, radius_km)
    cell_links = cut_lineage(
        boxes_in_range.groupBy("site", "home", "cube").agg(
            F.sum("stations").alias("stations")
        )
    )
    sites = sites.withColumn(
        "cube", geo.grid_cell_id("point", _connected_cube_side(radius_km))
    )

    vertices = sites.groupBy(F.col("cube").alias("vertex")).agg(
        *alias_columns(stations="sum(stations)", first_id="min(first_id)")
    )
    cell_components = with_component(
        vertices, cell_links.selectExpr("home AS a", "cube AS b")
    )
    networks = cell_components.groupBy("component").agg(
        *alias_columns(network_id="min(first_id)", network_size="sum(stations)")
    )
    site_networks = (
        cell_links.groupBy("site", F.col("home").alias("vertex"))
        .agg(*alias_columns(link_count="sum(stations) - 1"))
        .join(cell_components.join(networks, "component"), "vertex")
    )
    return stations.join(site_networks, "site").select(
        "station_id", "network_id", "network_size", "link_count"
    )


def group_stations_by_site(positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return stations with their ``site`` id, and sites with their station count and minimum station id."""
    coordinates = positions.select("station_id", "point.*")
    sites = cut_lineage(
        # Sites are small but expensive to process, so use a fixed partition count to keep parallelism.
        coordinates.groupBy(*geo.AXES)
        .agg(*alias_columns(stations="count(*)", first_id="min(station_id)"))
        .repartition(get_shuffle_partitions(positions.sparkSession), *geo.AXES)
        .select(
            "*",
            *alias_columns(
                point="struct(x, y, z)", site="monotonically_increasing_id()"
            ),
        )
    )
    stations = coordinates.join(sites, list(geo.AXES)).select(
        "station_id", "site", "point"
    )
    return stations, sites.drop(*geo.AXES)


def _per_axis_expr(aggregate: str) -> str:
    return f"struct({', '.join(f'{aggregate}(point.{axis}) AS {axis}' for axis in geo.AXES)})"


def find_boxes_in_range(
    sites: DataFrame, radius_km: float
) -> tuple[DataFrame, DataFrame]:
    """Return the boxes (``level``, ``box``) containing each ``site``, and those covering exactly its in-range sites.

    A bounding box entirely within ``radius_km`` matches as a whole. Only boxes that cross the search
    boundary are subdivided, into progressively finer cells and finally individual sites. The second
    DataFrame also has the site's own cell (``home``), and the box's ``cube`` and ``stations`` count.
    """
    cell_size = _connected_cube_side(radius_km)
    cell_sizes = [
        cell_size,
        *(
            cell_size / n
            for n in _PARTS_PER_SIDE
            if cell_size / n >= geo.MIN_GRID_CELL_KM
        ),
    ]
    path = F.array(*(geo.grid_cell_id("point", size) for size in cell_sizes), "site")
    members = sites.withColumn("path", path).select(
        "*", F.posexplode("path").alias("level", "box")
    )
    boxes = cut_lineage(
        members.groupBy(
            "level",
            "box",
            *alias_columns(cube="path[0]", opened="path[greatest(level - 1, 0)]"),
        ).agg(
            *alias_columns(
                stations="sum(stations)",
                low=_per_axis_expr("min"),
                high=_per_axis_expr("max"),
            )
        )
    )
    min_distance = geo.vector_norm(
        "greatest(low.{axis} - point.{axis}, point.{axis} - high.{axis}, 0)"
    )
    max_distance = geo.vector_norm(
        "greatest(point.{axis} - low.{axis}, high.{axis} - point.{axis})"
    )

    strategy = choose_join_strategy(boxes.select("*", "low.*", "high.*"))
    origins = sites.select(
        "site", "point", geo.grid_cell_id("point", cell_size).alias("home")
    )
    frontier = explode_cubes_in_range(origins, radius_km, cell_size).withColumnRenamed(
        "cube", "opened"
    )
    matches = []
    for level in range(len(cell_sizes) + 1):
        candidates = frontier.join(
            boxes.where(F.col("level") == level).hint(strategy), "opened"
        )
        fully_in_range = candidates.where(max_distance <= radius_km)
        matches.append(
            fully_in_range.select("site", "home", "level", "box", "cube", "stations")
        )
        partly_in_range = candidates.where(
            (min_distance <= radius_km) & (max_distance > radius_km)
        )
        frontier = partly_in_range.selectExpr(*origins.columns, "box AS opened")
    return members.select("site", "level", "box"), reduce(DataFrame.union, matches)


def _connected_cube_side(radius_km: float) -> float:
    """Return the side length of a cell whose points are all within ``radius_km`` of each other."""
    return 0.999 * radius_km / _UNIT_CUBE_DIAGONAL
