"""Geographic distances and spatial grid indexing.

A point is a struct of Cartesian x, y and z coordinates in km from the Earth's centre (see ``to_cartesian``).
A grid of cubic cells in this space needs no special handling at the poles or the date line, and chord
distance gives the same ordering as great-circle distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371
AXES = ("x", "y", "z")

# A cell id packs three grid coordinates of this many bits each, which determines the minimum cell size.
_BITS_PER_AXIS = 21
MIN_GRID_CELL_KM = 0.01


def to_cartesian(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    xy_radius = f"{EARTH_RADIUS_KM} * cos(radians({latitude}))"
    return F.expr(f"""named_struct(
            'x', {xy_radius} * cos(radians({longitude})),
            'y', {xy_radius} * sin(radians({longitude})),
            'z', {EARTH_RADIUS_KM} * sin(radians({latitude})))""")


def vector_norm(component_template: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL component template with ``{axis}`` for x, y and z."""
    squares = (f"pow({component_template.format(axis=axis)}, 2)" for axis in AXES)
    return F.expr(f"sqrt({' + '.join(squares)})")


def chord_distance_km(point_a: str, point_b: str) -> Column:
    """Return the straight-line distance between two points, in km."""
    return vector_norm(f"{point_a}.{{axis}} - {point_b}.{{axis}}")


def arc_to_chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def great_circle_km(point_a: str, point_b: str) -> Column:
    diameter = 2 * EARTH_RADIUS_KM
    return (
        F.asin(F.least(chord_distance_km(point_a, point_b) / diameter, F.lit(1.0)))
        * diameter
    )


def grid_cell_id(point: str, cell_size_km: float | str) -> Column:
    """Return the id of the grid cell containing a point. The cell size is a number or a SQL expression."""
    return encode_grid_cell_id(
        *(f"floor({point}.{axis} / {_cell_size_sql(cell_size_km)})" for axis in AXES)
    )


def encode_grid_cell_id(x: str, y: str, z: str) -> Column:
    return F.expr(
        f"shiftleft(shiftleft({x}, {_BITS_PER_AXIS}) + {y}, {_BITS_PER_AXIS}) + {z}"
    )


def grid_cell_range(
    point: str, axis: str, radius_km: float | str, cell_size_km: float | str
) -> Column:
    """Return the indices of the grid cells within ``radius_km`` of a point along one axis."""
    radius = _to_sql_double(radius_km)
    size = _cell_size_sql(cell_size_km)
    coord = f"{point}.{axis}"
    return F.expr(
        f"sequence(floor(({coord} - {radius}) / {size}), floor(({coord} + {radius}) / {size}))"
    )


def _cell_size_sql(cell_size_km: float | str) -> str:
    if not isinstance(cell_size_km, str) and cell_size_km < MIN_GRID_CELL_KM:
        raise ValueError(
            f"the distance is too short for cubes of {MIN_GRID_CELL_KM} km"
        )
    return _to_sql_double(cell_size_km)


def _to_sql_double(value: float | str) -> str:
    return f"({value})" if isinstance(value, str) else f"{float(value)!r}D"
