"""Edge-case tests for column expressions."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from isohyet.functions import clock, geo, weather
from isohyet.functions.parsing import cast_text
from tests.building import make_timestamp


def evaluate_expression(spark, expression, inputs: list) -> list:
    """Evaluate an expression once per input, with the input bound to column ``x``."""
    df = spark.range(1).select(F.explode(F.lit(inputs)).alias("x"))
    return [value for (value,) in df.select(expression).collect()]


def test_direction_bin_truncates_toward_zero(spark):
    directions = [19.9, -5.0, -15.0, 360.0, 511.0, 1e300, None]
    assert evaluate_expression(spark, weather.direction_bin("x"), directions) == [
        10,
        0,
        -10,
        360,
        510,
        None,
        None,
    ]


def test_compass_label_rounds_ties_clockwise(spark):
    directions = [0.0, 22.4, 22.5, 337.4, 337.5, 360.0]
    assert evaluate_expression(spark, weather.compass_label("x"), directions) == [
        "N",
        "N",
        "NE",
        "NW",
        "N",
        "N",
    ]


def test_rounded_percent_rounds_half_up(spark):
    # As a double, 23 / 160 * 100 is just below 14.375.
    percent = weather.rounded_percent("x", F.lit(160))
    assert evaluate_expression(spark, percent, [0, 23, 160]) == [0, 14.38, 100]


@pytest.mark.parametrize(
    "sql_type, accepted, refused",
    [
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2023-7-1", "2023-07-01\n", "2023"],
        ),
        (
            "timestamp_ntz",
            {"2023-09-03 00:30:00": make_timestamp("2023-09-03 00:30")},
            ["2023-09-03 24:00:00"],
        ),
        ("double", {"-1.5e2": -150, "62.": 62}, ["", "--", "NaN", "inf", "78F", "1,5"]),
        ("int", {"1": 1, "-1.0": -1}, ["1.5", "1e10", "x"]),
    ],
)
def test_cast_text_parses_strictly(spark, sql_type, accepted, refused):
    actual = evaluate_expression(
        spark, F.expr(cast_text("x", sql_type)), [*accepted, *refused]
    )
    assert actual == [*accepted.values(), *[None] * len(refused)]


def test_period_start_preserves_hour_in_session_timezone_dst_gap(spark):
    hour_start = clock.period_start(clock.HOUR, F.col("x").cast("timestamp_ntz"))
    assert evaluate_expression(spark, hour_start, ["2023-09-03 00:59:59"]) == [
        make_timestamp("2023-09-03 00:00")
    ]


def test_as_datetime_rejects_timezone_aware_input():
    with pytest.raises(ValueError, match="without a zone"):
        clock.as_datetime(datetime(2023, 7, 1, tzinfo=UTC))


def test_great_circle_distance_across_antimeridian(spark):
    points_df = spark.range(1).withColumns(
        {"a": geo.to_cartesian("0", "179.5"), "b": geo.to_cartesian("0", "-179.5")}
    )
    assert points_df.select(geo.great_circle_km("a", "b")).first()[0] == pytest.approx(
        111.19492664
    )
