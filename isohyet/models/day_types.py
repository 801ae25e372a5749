"""K-means clustering of station-days into weather types."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.columns import alias_columns
from isohyet.operators.filters import filter_valid_readings
from isohyet.operators.grouping import by_station_day
from isohyet.workspace import cut_lineage

MAX_ITERATIONS = 2_000

FEATURES = {
    "avg_temp": "avg(temperature_avg)",
    "avg_humidity": "avg(humidity_avg)",
    "avg_gust": "avg(wind_gust_avg)",
    "rainfall": "max(precipitation_total)",
}


def classify_days(observations: DataFrame, types: int = 4, seed: int = 1) -> DataFrame:
    """Assign a zero-based ``day_type`` cluster to each station-day that has all four features.

    Features are standardized first so that their units don't affect the clustering.
    """
    days = cut_lineage(
        by_station_day(filter_valid_readings(observations))
        .agg(*alias_columns(**FEATURES))
        .dropna()
    )
    stats = days.agg(
        *alias_columns(**{c: f"array(avg({c}), stddev_pop({c}))" for c in FEATURES})
    ).first()
    scaled_features = [
        (F.col(feature) - mean) / stddev
        for feature, (mean, stddev) in stats.asDict().items()
        if stddev
    ]
    if not scaled_features:
        return days.withColumn("day_type", F.lit(0))
    features_df = days.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=types, seed=seed, maxIter=MAX_ITERATIONS, tol=0.01, predictionCol="day_type"
    ).fit(features_df)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the day types didn't converge in {MAX_ITERATIONS} iterations"
        )
    return model.transform(features_df).drop("features")
