"""Tests for model accuracy on the holdout set and for data leakage from the holdout dates."""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from isohyet.cli import discover_jobs
from isohyet.models import day_types, linear, rain, sunshine
from isohyet.models.linear import Formula
from isohyet.plans import learning, live, storms
from tests import awkward
from tests.building import make_timestamp, reading, write_source
from tests.comparing import to_arrow_table, assert_same_rows, run_duckdb_query

CUTOFF = datetime(2023, 8, 15)


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def rmse(errors: pd.Series) -> float:
    return math.sqrt((errors**2).mean())


def scalar(source: str, sql: str):
    return run_duckdb_query(source, sql)[0][0].as_py()


def test_nowcast_beats_climatology_and_reports_metrics(spark, sample_source, tmp_path):
    result = to_arrow_table(
        learning.rain_nowcast_model(spark, sample_source, output=str(tmp_path))
    )
    examples_sql = """SELECT id, horizon_minutes, station_id, obs_time_local,
        (target_rate >= 2.5)::INTEGER AS "label"
        FROM horizon_cases WHERE is_5_minutes_interval AND target_rate IS NOT NULL"""
    holdout = run_duckdb_query(
        sample_source, f"{examples_sql} AND obs_time_local >= '{CUTOFF}'"
    )
    assert_same_rows(result.drop_columns("probability"), holdout)

    train_pdf = run_duckdb_query(
        sample_source, f"{examples_sql} AND target_time < '{CUTOFF}'"
    ).to_pandas()
    report = pd.read_parquet(tmp_path / "quality/run=1").set_index("horizon_minutes")
    for horizon, pdf in result.to_pandas().groupby("horizon_minutes"):
        base_rate = train_pdf.label[train_pdf.horizon_minutes == horizon].mean()
        auc = roc_area(pdf.label, pdf.probability)
        model_rmse = rmse(pdf.probability - pdf.label)
        assert pdf.probability.between(0, 1).all()
        assert auc > 0.8 and model_rmse < rmse(base_rate - pdf.label)
        assert report.roc_area[horizon] == pytest.approx(auc, abs=0.002)
        assert report.brier_score[horizon] == pytest.approx(model_rmse**2)
        assert report.baseline_brier_score[horizon] == pytest.approx(
            rmse(base_rate - pdf.label) ** 2
        )


def test_temperature_forecast_beats_persistence_baseline(
    spark, sample_source, tmp_path
):
    result = to_arrow_table(
        learning.temperature_forecast_model(spark, sample_source, output=str(tmp_path))
    )
    pairs_sql = f"""SELECT a.*, b.avg_temp AS next_temp FROM hourly_temperatures a
        JOIN hourly_temperatures b
          ON b.station_id = a.station_id AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
        WHERE a.hour_start >= '{CUTOFF}'"""
    assert_same_rows(
        result.drop_columns("forecast"), run_duckdb_query(sample_source, pairs_sql)
    )
    pdf = result.to_pandas()
    report = pd.read_parquet(tmp_path / "quality/run=1").iloc[0]
    assert report.rmse == pytest.approx(rmse(pdf.forecast - pdf.next_temp))
    assert report.baseline_rmse == pytest.approx(rmse(pdf.avg_temp - pdf.next_temp))
    assert report.rmse < 0.9 * report.baseline_rmse


def test_qc_model_ranks_failed_rows_above_passed_rows(spark, sample_source):
    result = to_arrow_table(learning.qc_failure_model(spark, sample_source))
    holdout_sql = f"SELECT id, station_id, obs_time_local, qc_status FROM dated WHERE obs_date >= '{CUTOFF}'"
    assert_same_rows(
        result.drop_columns("failure_probability"),
        run_duckdb_query(sample_source, holdout_sql),
    )
    pdf = result.to_pandas()
    assert pdf.failure_probability.between(0, 1).all()
    labelled_pdf = pdf[pdf.qc_status.isin([0, 1])]
    assert roc_area(1 - labelled_pdf.qc_status, labelled_pdf.failure_probability) > 0.7


def test_solar_radiation_estimate_beats_mean_baseline(spark, sample_source):
    pdf = to_arrow_table(
        learning.solar_radiation_estimate(spark, sample_source)
    ).to_pandas()
    qc_passed_clause = "FROM observations WHERE qc_status = 1 AND obs_time_local"
    assert len(pdf) == scalar(
        sample_source, f"SELECT count(*) {qc_passed_clause} >= '{CUTOFF}'"
    )
    train_mean = scalar(
        sample_source,
        f"SELECT avg(solar_radiation_high) {qc_passed_clause} < '{CUTOFF}'",
    )
    assert (pdf.estimate >= 0).all()
    assert rmse(pdf.estimate - pdf.solar_radiation_high) < 0.6 * rmse(
        train_mean - pdf.solar_radiation_high
    )


def test_day_type_clusters_are_compact_and_converged(spark, sample_source):
    result = to_arrow_table(learning.weather_day_types(spark, sample_source))
    daily_sql = """SELECT * FROM (
        SELECT station_id, obs_date, avg(temperature_avg) AS avg_temp, avg(humidity_avg) AS avg_humidity,
               avg(wind_gust_avg) AS avg_gust, max(precipitation_total) AS rainfall
        FROM dated WHERE qc_status = 1 GROUP BY ALL) WHERE COLUMNS(*) IS NOT NULL"""
    assert_same_rows(
        result.drop_columns("day_type"), run_duckdb_query(sample_source, daily_sql)
    )
    pdf = result.to_pandas()
    features = pdf[["avg_temp", "avg_humidity", "avg_gust", "rainfall"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(pdf.day_type).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(squared_distances.argmin(axis=1) == pdf.day_type) >= 0.98
    assert (
        squared_distances[pdf.index, pdf.day_type].sum()
        < 0.6 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_thunderstorm_forecast_has_skill(spark, sample_source):
    pdf = to_arrow_table(
        learning.thunderstorm_forecast(spark, sample_source)
    ).to_pandas()
    assert not pdf.duplicated(["forecast_hour", "grid_y", "grid_x"]).any()
    assert pdf.probability.between(0, 1).all() and (pdf.forecast_hour >= CUTOFF).all()
    labelled_pdf = pdf.dropna(subset="label")
    assert labelled_pdf.label.sum() >= 5
    assert roc_area(labelled_pdf.label, labelled_pdf.probability) > 0.7


def test_streaming_scores_increase_with_rain_and_resume_without_retraining(
    spark, sample_source, tmp_path, monkeypatch
):
    result = to_arrow_table(
        live.stream_rain_scoring(spark, sample_source, output=str(tmp_path))
    )
    polls_sql = f"""SELECT payload_id, obs_position, station_id, obs_time_local, precipitation_rate
        FROM current_rows WHERE station_id IS NOT NULL AND obs_time_local >= '{CUTOFF}'"""
    assert_same_rows(
        result.drop_columns("probability"), run_duckdb_query(sample_source, polls_sql)
    )
    pdf = result.to_pandas()
    is_wet = pdf.precipitation_rate >= 2.5
    is_dry = pdf.precipitation_rate == 0
    assert pdf.probability.between(0, 1).all()
    assert pdf.probability[is_wet].mean() > pdf.probability[is_dry].mean() + 0.3

    monkeypatch.delattr(rain, "train_for_polls")
    assert_same_rows(
        live.stream_rain_scoring(spark, sample_source, output=str(tmp_path)), result
    )


def test_rerun_scores_with_saved_model(spark, awkward_source, tmp_path, monkeypatch):
    first_result = to_arrow_table(
        learning.solar_radiation_estimate(spark, awkward_source, output=str(tmp_path))
    )
    monkeypatch.delattr(sunshine, "train")
    rerun_result = learning.solar_radiation_estimate(
        spark, awkward_source, output=str(tmp_path)
    )
    assert_same_rows(rerun_result, first_result)
    assert (tmp_path / "quality/run=2").is_dir()


def test_rejects_saved_model_trained_on_holdout_rows(spark, awkward_source, tmp_path):
    estimate = partial(
        learning.solar_radiation_estimate, spark, awkward_source, output=str(tmp_path)
    )
    estimate(cutoff=date(2023, 10, 1))
    with pytest.raises(ValueError, match="has the cutoff 2023-10-01"):
        estimate(cutoff=date(2023, 7, 1))


@pytest.mark.parametrize(
    "module, job", [(linear, "qc_failure_model"), (day_types, "weather_day_types")]
)
def test_fit_raises_on_non_convergence(spark, sample_source, monkeypatch, module, job):
    monkeypatch.setattr(module, "MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="converge"):
        discover_jobs()[job](spark, sample_source)


# Job -> (prediction column, time column, columns to perturb, perturbation start date). Predictions
# before that date must be unchanged; with no time column, all predictions must be unchanged.
_LEAKAGE_CASES = {
    "rain_nowcast_model": (
        "probability",
        "obs_time_local",
        "precipitation_rate",
        "2023-09-28",
    ),
    "temperature_forecast_model": (
        "forecast",
        "hour_start",
        "temperature_avg",
        "2023-09-28",
    ),
    "thunderstorm_forecast": (
        "probability",
        "forecast_hour",
        "wind_gust_high",
        "2023-09-28",
    ),
    "qc_failure_model": ("failure_probability", None, "qc_status", "2023-08-15"),
    "solar_radiation_estimate": (
        "estimate",
        None,
        "solar_radiation_high uv_high",
        "2023-08-15",
    ),
}


@pytest.mark.parametrize("job", _LEAKAGE_CASES)
def test_predictions_are_finite_and_free_of_data_leakage(
    spark, awkward_source, tmp_path_factory, overlapped, job
):
    base_dir = tmp_path_factory.getbasetemp()

    def predict_original_and_perturbed(job):
        prediction_col, time_col, perturbed_cols, start_date = _LEAKAGE_CASES[job]
        tables = awkward.tables()
        for row in tables["measurements"]:
            if row["obs_time_local"] and row["obs_time_local"] >= make_timestamp(
                start_date
            ):
                row.update(
                    {
                        name: 1 - row[name]
                        for name in perturbed_cols.split()
                        if row[name] is not None
                    }
                )
        predictions = []
        for source in (
            awkward_source,
            write_source(base_dir / f"changed_{job}", **tables),
        ):
            pdf = to_arrow_table(discover_jobs()[job](spark, source)).to_pandas()
            predictions.append(
                np.sort(
                    (
                        pdf[pdf[time_col] < make_timestamp(start_date)]
                        if time_col
                        else pdf
                    )[prediction_col]
                )
            )
        return predictions

    original, perturbed = overlapped(predict_original_and_perturbed)
    assert len(original) > 0 and np.isfinite(original).all()
    np.testing.assert_allclose(perturbed, original, atol=1e-6)


def test_linear_fit_recovers_interactions_and_mean_imputes_missing_features(spark):
    train_df = spark.range(100).selectExpr("id % 10 AS a", "id DIV 10 AS b")
    formula = Formula({"a": "a", "b": "b"}, products=[("a", "b")])
    model = linear.fit(train_df, formula, "1 + 2 * a - b + 0.5 * a * b", logistic=False)
    test_df = spark.sql("SELECT * FROM VALUES (2, 4), (NULL, 0) AS probes(a, b)")
    assert [p for (p,) in test_df.select(model.predict()).collect()] == pytest.approx(
        [5, 10], abs=0.01
    )


def test_single_class_fit_predicts_smoothed_constant(spark):
    model = linear.fit(spark.range(8), Formula({"a": "id"}), "false", logistic=True)
    assert spark.range(1).select(F.round(model.predict(), 9)).first()[0] == 0.1


def track_synthetic_storm(
    spark, source_dir, west_edge: float, speed: float, noise_hours: float = 0
) -> list:
    """Return the estimated track of a synthetic pressure trough moving north-west over a station grid."""
    rng = random.Random(1)
    heading = math.radians(315)
    start = "2023-07-20"
    stations, rows = [], []
    for n in range(25):
        latitude, lon_offset = n // 5 / 2, n % 5 / 2
        longitude = (west_edge + lon_offset + 180) % 360 - 180
        stations.append(
            {"station_id": f"S{n}", "latitude": latitude, "longitude": longitude}
        )
        arrival_hour = (
            48
            + 111.2
            * (latitude * math.cos(heading) + lon_offset * math.sin(heading))
            / speed
        )
        arrival_hour += rng.uniform(-noise_hours, noise_hours)
        # One station stops reporting while pressure is still falling.
        for hour in range(30 if n == 24 else 96):
            local_time = make_timestamp(start, hour * 3600)
            pressure = 1008 + n - 20 * math.exp(-(((hour - arrival_hour) / 5) ** 2))
            wind = {
                "wind_speed_avg": 30,
                "wind_direction_avg": 20 if hour < arrival_hour else 200,
            }
            utc_time = local_time.replace(tzinfo=UTC)
            rows.append(
                reading(
                    local_time,
                    f"S{n}",
                    obs_time_utc=utc_time,
                    pressure_min=pressure,
                    **wind,
                )
            )
    periods = [{"storm_name": "Test", "start_local": make_timestamp(start)}]
    source = write_source(
        source_dir, measurements=rows, stations=stations, storm_periods=periods
    )
    return storms.storm_track_estimate(spark, source).orderBy("point_no").collect()


@pytest.mark.parametrize("west_edge", [120.0, 179.0])
def test_storm_track_recovers_speed_and_heading(spark, tmp_path, west_edge):
    track = track_synthetic_storm(spark, tmp_path, west_edge, speed=20)
    assert sum(point.station_count for point in track) == 24
    assert [point.latitude for point in track] == sorted(
        point.latitude for point in track
    )
    assert all(
        0 <= (point.longitude - west_edge + 0.01) % 360 <= 2.02 for point in track
    )
    assert track[0].speed_kmh == pytest.approx(20, rel=0.1)
    assert track[0].heading == pytest.approx(315, abs=5)
    assert track[0].fit_r2 > 0.95


def test_noisy_storm_speed_is_within_reported_error(spark, tmp_path):
    point = track_synthetic_storm(spark, tmp_path, 120.0, speed=20, noise_hours=3)[0]
    assert abs(point.speed_kmh - 20) < 3 * point.speed_error_kmh < 10
    assert point.heading == pytest.approx(315, abs=20)


def test_random_arrival_times_yield_track_with_null_speed_and_heading(spark, tmp_path):
    point = track_synthetic_storm(
        spark, tmp_path, 120.0, speed=math.inf, noise_hours=8
    )[0]
    assert (point.speed_kmh, point.heading) == (None, None) and point.fit_p_value > 0.01
