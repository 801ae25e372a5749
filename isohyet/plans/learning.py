"""Jobs that train on measurements before ``cutoff`` and score those on or after it.

Each job saves its model in ``output`` and reuses an existing one, so later runs skip training.
Every run writes a numbered report of holdout metrics under ``output/quality``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.models import (
    DEFAULT_CUTOFF,
    day_types,
    next_hour_temperature,
    quality_check,
    rain,
    sunshine,
    thunderstorms,
)
from isohyet.models.linear import LinearModel, load_or_train
from isohyet.models.quality import evaluate_classifier, evaluate_regressor
from isohyet.operators.labels import HORIZONS
from isohyet.operators.proximity import station_positions
from isohyet.sources.folders import list_directory
from isohyet.sources.tables import read_observations, read_table, write_table
from isohyet.workspace import cut_lineage, resolve_output_folder, run_concurrently

_log = logging.getLogger(__name__)


def rain_nowcast_model(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the probability of rain 10, 20 and 30 minutes ahead, using one model per horizon."""
    folder = resolve_output_folder(spark, output, "rain_nowcast")
    examples = cut_lineage(
        rain.build_nowcast_examples(read_observations(spark, source))
    )

    def get_horizon_model(minutes: int) -> LinearModel:
        train = partial(rain.train, examples, rain.LAGGED_FORMULA, minutes, cutoff)
        return load_or_train(
            spark, f"{folder}/model_{minutes}_minutes.json", cutoff, train
        )

    models = dict(
        zip(
            HORIZONS,
            run_concurrently(spark, *(partial(get_horizon_model, m) for m in HORIZONS)),
        )
    )
    scores = rain.score_examples(examples, models, cutoff)
    horizon = F.col("horizon_minutes")
    baseline = F.coalesce(
        *(F.when(horizon == m, model.label_mean) for m, model in models.items())
    )
    _report_quality(evaluate_classifier(scores, horizon, baseline), folder)
    return scores


def thunderstorm_forecast(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return each grid cell's next-hour thunderstorm probability and the observed outcome."""
    folder = resolve_output_folder(spark, output, "thunderstorms")
    positions = station_positions(read_table(spark, source, "stations"))
    examples = cut_lineage(
        thunderstorms.examples(read_observations(spark, source), positions)
    )
    model = _get_or_train_model(
        spark, folder, cutoff, lambda: thunderstorms.train(examples, cutoff)
    )
    scores = thunderstorms.score(examples, model, cutoff)
    month = F.trunc(F.to_date("forecast_hour"), "month").alias("month_start")
    _report_quality(evaluate_classifier(scores, month, F.lit(model.label_mean)), folder)
    return scores


def temperature_forecast_model(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast each station's next-hour mean temperature, evaluated against a persistence baseline."""
    folder = resolve_output_folder(spark, output, "temperature_forecast")
    examples = cut_lineage(
        next_hour_temperature.build_examples(read_observations(spark, source))
    )
    model = _get_or_train_model(
        spark, folder, cutoff, lambda: next_hour_temperature.train(examples, cutoff)
    )
    scores = next_hour_temperature.score(examples, model, cutoff)
    _report_quality(
        evaluate_regressor(scores, "next_temp", "forecast", F.col("avg_temp")), folder
    )
    return scores


def qc_failure_model(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict each observation's probability of failing provider QC, including unchecked rows."""
    folder = resolve_output_folder(spark, output, "qc_failure")
    examples = cut_lineage(quality_check.examples(read_observations(spark, source)))
    model = _get_or_train_model(
        spark, folder, cutoff, lambda: quality_check.train(examples, cutoff)
    )
    scores = quality_check.score(examples, model, cutoff)
    evaluation_df = scores.selectExpr(
        "trunc(to_date(obs_time_local), 'month') AS month_start",
        "failure_probability AS probability",
        "CASE qc_status WHEN 0 THEN 1 WHEN 1 THEN 0 END AS label",
    )
    _report_quality(
        evaluate_classifier(
            evaluation_df, F.col("month_start"), F.lit(model.label_mean)
        ),
        folder,
    )
    return scores


def solar_radiation_estimate(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Estimate solar radiation from other readings to cover stations without a sensor."""
    folder = resolve_output_folder(spark, output, "sunshine")
    observations = read_observations(spark, source)
    model = _get_or_train_model(
        spark, folder, cutoff, lambda: sunshine.train(observations, cutoff)
    )
    scores = sunshine.score(observations, model, cutoff)
    baseline = F.lit(model.label_mean)
    _report_quality(
        evaluate_regressor(scores, "solar_radiation_high", "estimate", baseline), folder
    )
    return scores


def weather_day_types(spark: SparkSession, source: str, *, types: int = 4) -> DataFrame:
    """Cluster all station-days into weather types, such as hot and dry or wet and windy."""
    return day_types.classify_days(read_observations(spark, source), types)


def _get_or_train_model(
    spark: SparkSession, folder: str, cutoff: date, train: Callable[[], LinearModel]
) -> LinearModel:
    return load_or_train(spark, f"{folder}/model.json", cutoff, train)


def _report_quality(metrics: DataFrame, folder: str) -> None:
    previous_run_count = len(list_directory(metrics.sparkSession, f"{folder}/quality"))
    saved_metrics = write_table(
        metrics, f"{folder}/quality/run={previous_run_count + 1}"
    )
    if _log.isEnabledFor(logging.INFO):
        for row in saved_metrics.collect():
            _log.info("held-out quality: %s", row.asDict())
