"""Evaluation metrics that compare held-out predictions with a naive baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.columns import alias_columns

# Probabilities are binned so that the ROC curve is computed from a histogram of bounded size.
_PROBABILITY_BINS = 10_000


def evaluate_classifier(
    predictions: DataFrame, group_col: Column, baseline: Column
) -> DataFrame:
    """Compute the ROC AUC and Brier score of ``probability`` against a 0/1 ``label`` for each group."""
    histogram = (
        predictions.where("label IS NOT NULL")
        .groupBy(
            group_col, F.floor(F.col("probability") * _PROBABILITY_BINS).alias("step")
        )
        .agg(
            *alias_columns(
                yes="count_if(label = 1)",
                no="count_if(label = 0)",
                error="sum(pow(probability - label, 2))",
                baseline_error=F.sum(F.pow(baseline - F.col("label"), 2)),
            )
        )
    )
    group_key = histogram.columns[0]
    negatives_below = (
        F.sum("no").over(Window.partitionBy(group_key).orderBy("step"))
        - F.col("no") / 2
    )
    return (
        histogram.withColumn("beaten", negatives_below)
        .groupBy(group_key)
        .agg(
            *alias_columns(
                examples="sum(yes + no)",
                positives="sum(yes)",
                roc_area="try_divide(sum(yes * beaten), double(sum(yes)) * sum(no))",
                brier_score="sum(error) / sum(yes + no)",
                baseline_brier_score="sum(baseline_error) / sum(yes + no)",
            )
        )
    )


def evaluate_regressor(
    predictions: DataFrame, label_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    """Compute the RMSE of the prediction and the baseline over rows with a non-null label."""

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg(F.pow(prediction - F.col(label_col), 2)))

    return predictions.agg(
        *alias_columns(
            examples=F.count(label_col),
            rmse=rmse(F.col(prediction_col)),
            baseline_rmse=rmse(baseline),
        )
    )
