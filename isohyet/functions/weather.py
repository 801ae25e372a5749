"""Column expressions for quality control, rain and wind."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from isohyet.functions.columns import ColumnOrName, as_column

# Minimum precipitation rate, in mm/h, for a reading to count as rain.
RAIN_RATE_THRESHOLD = 2.5

# The compass points, clockwise from north.
COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def qc_passed() -> Column:
    """Return whether the row passed the provider's quality check."""
    return F.expr("qc_status = 1")


def is_wet(
    rate: ColumnOrName = "precipitation_rate", threshold: float = RAIN_RATE_THRESHOLD
) -> Column:
    return as_column(rate) >= threshold


def is_windy() -> Column:
    """Return whether there was any wind. Uses gusts because sustained speed is often 0 in light air."""
    return F.expr("wind_gust_avg > 0")


def direction_bin(
    degrees: ColumnOrName = "wind_direction_avg", width: int = 10
) -> Column:
    """Truncate a direction toward zero to a multiple of ``width``: 19 becomes 10, and 360 stays 360."""
    return F.try_multiply((as_column(degrees) / width).try_cast("bigint"), F.lit(width))


def compass_label(degrees: ColumnOrName = "wind_direction_avg") -> Column:
    """Return the nearest compass point, breaking ties clockwise."""
    step = 360 / len(COMPASS_POINTS)
    index = F.pmod(
        F.floor((as_column(degrees) + step / 2) / step), F.lit(len(COMPASS_POINTS))
    )
    return F.get(F.lit(list(COMPASS_POINTS)), index.cast("int"))


def bearing(east: ColumnOrName, north: ColumnOrName) -> Column:
    """Return the direction of a vector, in degrees clockwise from north."""
    return F.pmod(F.degrees(F.atan2(east, north)), F.lit(360.0))


def rounded_percent(count: ColumnOrName, total: ColumnOrName, scale: int = 2) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up.

    Rounding uses integer arithmetic because floating-point error can put an exact half slightly too low.
    """
    factor = 10**scale
    count = as_column(count).cast("bigint")
    total = as_column(total)
    return F.call_function("div", count * (200 * factor) + total, total * 2) / factor
