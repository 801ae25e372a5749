"""Tests that compare sketches and iterative solvers with exact results."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from isohyet.operators import bias
from isohyet.operators.bias import estimate_station_bias
from isohyet.operators.clipping import sigma_clipped_stats
from isohyet.plans import climate, network, storms
from isohyet.sources.tables import read_observations
from tests import awkward
from tests.building import (
    add_file,
    make_timestamp,
    make_observations,
    reading,
    values,
    write_source,
)
from tests.comparing import (
    to_arrow_table,
    assert_same_rows,
    get_expected_result,
    run_duckdb_query,
)


@pytest.fixture(scope="module")
def varied_source(tmp_path_factory) -> str:
    """Write the edge-case rows plus enough distinct values to force every sketch to compress."""
    rng = random.Random(3)
    rows = [
        reading(
            make_timestamp("2023-06-01", rng.randrange(100 * 86400)),
            "BUSY" if n % 2 else f"S{rng.randrange(3000)}",
            id=10**6 + n,
            temperature_avg=rng.gauss(28, 3),
            wind_gust_avg=rng.expovariate(0.1),
            precipitation_total=rng.expovariate(0.2),
        )
        for n in range(30_000)
    ]
    measurements = awkward.tables()["measurements"] + rows
    return write_source(tmp_path_factory.mktemp("varied"), measurements=measurements)


def test_monthly_percentiles_are_observed_values_within_rank_tolerance(
    spark, varied_source
):
    ranks_sql = """
        SELECT readings, count(*) AS n, substr(name, 2)::INTEGER / 100 AS share,
               avg((reading < estimate)::INTEGER) AS below, avg((reading <= estimate)::INTEGER) AS upto
        FROM (
            SELECT date_trunc('month', obs_time_local)::DATE AS month_start, measure, reading
            FROM cleaned UNPIVOT (
                reading FOR measure IN (temperature_avg, heat_index_avg, wind_gust_avg, pressure_min))
            WHERE qc_status = 1 AND obs_time_local IS NOT NULL
        )
        FULL JOIN (FROM result UNPIVOT (estimate FOR name IN (p05, p50, p95, p99)))
            USING (month_start, measure)
        GROUP BY month_start, measure, name, readings"""
    result = climate.approx_reading_percentiles(spark, varied_source)
    ranks_pdf = run_duckdb_query(varied_source, ranks_sql, result=result).to_pandas()
    assert (ranks_pdf.readings == ranks_pdf.n).all() and (
        ranks_pdf.upto > ranks_pdf.below
    ).all()
    assert ranks_pdf.share.between(
        ranks_pdf.below - 0.005, ranks_pdf.upto + 0.005
    ).all()


def test_rolling_gust_percentile_is_within_rank_tolerance(spark, varied_source):
    ranks_sql = """
        WITH gusts AS (SELECT * FROM dated WHERE qc_status = 1 AND wind_gust_avg > 0)
        SELECT d.station_id, d.obs_date, d.max_gust, count(*) AS readings,
               avg((wind_gust_avg < gust_p95)::INTEGER) AS below,
               avg((wind_gust_avg <= gust_p95)::INTEGER) AS upto
        FROM (SELECT station_id, obs_date, max(wind_gust_avg) AS max_gust FROM gusts GROUP BY ALL) d
        LEFT JOIN result USING (station_id, obs_date)
        JOIN gusts g ON g.station_id = d.station_id AND d.obs_date - g.obs_date BETWEEN 0 AND 56
        GROUP BY ALL"""
    result = to_arrow_table(
        climate.approx_rolling_gust_percentile(spark, varied_source)
    )
    exact = run_duckdb_query(varied_source, ranks_sql, result=result)
    assert_same_rows(
        result.drop_columns("gust_p95"), exact.drop_columns(["below", "upto"])
    )
    ranks_pdf = exact.to_pandas()
    assert (ranks_pdf.below <= 0.96).all() and (ranks_pdf.upto >= 0.94).all()


def test_reporting_counts_are_within_tolerance(spark, varied_source):
    exact_sql = """
        SELECT "level", period_start, count(*) AS row_count, count(DISTINCT station_id) AS station_count,
               count(DISTINCT (station_id, obs_time_local)) AS observation_count
        FROM (SELECT *, unnest(['day', 'month', 'all']) AS "level",
                     unnest([obs_date, date_trunc('month', obs_date)::DATE, NULL]) AS period_start
              FROM dated)
        GROUP BY ALL"""
    join_keys = ["level", "period_start"]
    exact = run_duckdb_query(varied_source, exact_sql)
    result = to_arrow_table(network.approx_reporting_counts(spark, varied_source))
    assert_same_rows(
        result.select([*join_keys, "row_count"]),
        exact.select([*join_keys, "row_count"]),
    )
    joined_pdf = result.to_pandas().merge(
        exact.to_pandas(), on=join_keys, suffixes=("", "_true")
    )
    for column in ("station_count", "observation_count"):
        exact_counts = joined_pdf[f"{column}_true"]
        assert (
            abs(joined_pdf[column] - exact_counts) <= np.maximum(0.03 * exact_counts, 1)
        ).all()


def test_reporting_counts_update_stored_sketches_incrementally(spark, tmp_path):
    source = write_source(tmp_path / "source", measurements=[reading("2023-07-01")])
    network.approx_reporting_counts(spark, source, output=str(tmp_path / "sketches"))
    add_file(
        source,
        "measurements",
        [reading("2023-07-01", id=2), reading("2023-07-02", id=3)],
    )
    counts_df = network.approx_reporting_counts(
        spark, source, output=str(tmp_path / "sketches")
    )
    assert values(counts_df.where("level = 'all'")) == [("all", None, 3, 1, 2)]


def test_rainfall_rarity_is_within_tolerance_and_monotonic(spark, varied_source):
    exact_sql = """SELECT *, cume_dist() OVER (ORDER BY rainfall DESC) AS exceedance
        FROM daily_rain WHERE rainfall > 0"""
    result = to_arrow_table(storms.approx_rainfall_rarity(spark, varied_source))
    assert_same_rows(
        result, run_duckdb_query(varied_source, exact_sql), tolerance=0.005
    )
    sorted_pdf = result.to_pandas().sort_values(["rainfall", "exceedance"])
    assert sorted_pdf.exceedance.is_monotonic_decreasing


def test_station_bias_matches_least_squares_solution(spark, awkward_source):
    samples_pdf = run_duckdb_query(
        awkward_source,
        """SELECT station_id, avg(temperature_avg) AS temperature,
                  concat_ws('|', floor(latitude * 4), floor(longitude * 4),
                            date_trunc('hour', obs_time_local)) AS place
           FROM observations
           WHERE qc_status = 1 AND temperature_avg + latitude + longitude IS NOT NULL GROUP BY ALL""",
    ).to_pandas()
    station_dummies, cell_hour_dummies = (
        pd.get_dummies(samples_pdf[column], dtype=float)
        for column in ("station_id", "place")
    )
    num_stations = station_dummies.shape[1]
    design_matrix = np.vstack(
        [
            np.hstack([station_dummies, cell_hour_dummies]),
            np.eye(num_stations, num_stations + cell_hour_dummies.shape[1]),
        ]
    )
    solution = np.linalg.lstsq(
        design_matrix, np.append(samples_pdf.temperature, np.zeros(num_stations))
    )[0]

    result = estimate_station_bias(read_observations(spark, awkward_source))
    bias_pdf = to_arrow_table(result).to_pandas().set_index("station_id").sort_index()
    assert list(bias_pdf.index) == list(station_dummies.columns)
    assert list(bias_pdf.samples) == list(station_dummies.sum())
    np.testing.assert_allclose(bias_pdf.bias, solution[:num_stations], atol=0.005)


@pytest.mark.parametrize(
    "count, block_samples, most_passes", [(60, 1000, 3), (6, 20, 8)]
)
def test_station_bias_converges_in_few_passes_on_station_chain(
    spark, monkeypatch, count, block_samples, most_passes
):
    # Each station overlaps for five hours with the next one, which reads one degree higher.
    rows = [
        reading(
            make_timestamp("2023-06-01", 3600 * hour),
            f"S{n:02}",
            temperature_avg=n,
            latitude=1,
            longitude=1,
        )
        for hour in range(5 * (count - 1))
        for n in (hour // 5, hour // 5 + 1)
    ]
    passes = []
    original_above_level = bias._above_level
    monkeypatch.setattr(
        bias,
        "_above_level",
        lambda samples: passes.append(1) or original_above_level(samples),
    )
    monkeypatch.setattr(bias, "BLOCK_SAMPLES", block_samples)
    actual = [
        row[2] for row in values(estimate_station_bias(make_observations(spark, rows)))
    ]
    difference_matrix = np.diff(np.eye(count), axis=0)
    laplacian = 2.5 * difference_matrix.T @ difference_matrix
    expected = np.linalg.solve(np.eye(count) + laplacian, laplacian @ np.arange(count))
    np.testing.assert_allclose(actual, expected, atol=0.005)
    assert len(passes) <= most_passes


def test_sigma_clipping_matches_reference_for_high_cardinality_months(
    spark, awkward_source
):
    result = sigma_clipped_stats(read_observations(spark, awkward_source), max_values=8)
    assert_same_rows(
        result, get_expected_result(awkward_source, "clipped_temperature_stats")
    )


def test_sigma_clipping_iterates_until_no_outliers_remain(spark):
    temperatures = [28] * 30 + [29] * 30 + [40, 1000]
    df = make_observations(
        spark, [reading("2023-07-01", temperature_avg=t) for t in temperatures]
    )
    stats = values(
        sigma_clipped_stats(df), "readings", "kept", "rounds", "avg_temp", "max_temp"
    )
    assert stats == [(62, 60, 2, 28.5, 29)]
