"""Linear and logistic regression models, trained with MLlib and scored with plain column expressions.

Features are coarsely quantized, so any number of examples aggregates to a bounded table of distinct,
weighted rows. The observations are scanned once, and the solver iterates over that table.
Scoring needs no ML vectors, uses Spark codegen, and supports both batch and streaming DataFrames.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.functions.columns import alias_columns
from isohyet.sources.folders import exists, read_text, write_text
from isohyet.workspace import cut_lineage

# Just enough regularization to keep the weights finite under collinearity or perfect separation.
_RIDGE_PENALTY = 1e-4
# Training stops when the loss changes by less than the tolerance, and fails if it reaches this limit.
MAX_ITERATIONS = 2_000
_TOLERANCE = 1e-6
# The size of the aggregated training table is bounded by the formula, regardless of input volume.
_AGGREGATION_PARTITIONS = 4


def quantize(value: str, low: float, high: float, step: float) -> str:
    """Return SQL that clamps a value to limit faulty readings, then rounds it to a multiple of ``step``."""
    clamped = f"least(greatest({value}, {low}), {high})"
    return f"if(({value}) IS NULL, NULL, rint({clamped} / {step}D) * {step}D)"


def log_rain_intensity(rate: str) -> str:
    """Return SQL for a rain rate on a logarithmic scale from 0 to 5."""
    return quantize(f"log1p({rate})", 0, 5, 1)


def time_of_day_features(
    time_col: str = "obs_time_local", step_minutes: int = 60
) -> dict[str, str]:
    """Return SQL for sine and cosine features that encode the 24-hour and 12-hour cycles."""
    bucket = f"(hour({time_col}) * 60 + minute({time_col})) DIV {step_minutes}"
    angle = f"({bucket} + 0.5D) * {step_minutes} * pi() / 720"
    return {
        f"{func}{n}": f"{func}({n} * {angle})"
        for n in (1, 2)
        for func in ("sin", "cos")
    }


@dataclass(frozen=True)
class Formula:
    """Model specification: named SQL features (``inputs``) and their interaction terms (``products``)."""

    inputs: Mapping[str, str]
    products: Sequence[Sequence[str]] = ()

    def terms(
        self, input_exprs: Mapping[str, str], means: Mapping[str, float]
    ) -> list[str]:
        """Return each term as SQL over ``input_exprs``, imputing null inputs with their means."""
        imputed = {
            name: f"coalesce(double({input_exprs[name]}), {means[name]!r}D)"
            for name in self.inputs
        }
        interactions = (
            " * ".join(imputed[name] for name in names) for names in self.products
        )
        return [*imputed.values(), *interactions]


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per term. Terms are stored as SQL, so a saved model is self-contained."""

    logistic: bool
    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)
    examples: int = 0
    label_mean: float = 0.0
    cutoff: str | None = None  # exclusive end date of the training data, in ISO format

    def predict(self) -> Column:
        weighted_terms = [
            f"{weight!r}D * {term}" for term, weight in self.weights.items()
        ]
        raw_prediction = F.expr(" + ".join([f"{self.intercept!r}D", *weighted_terms]))
        return 1 / (1 + F.exp(-raw_prediction)) if self.logistic else raw_prediction

    def save(self, spark: SparkSession, path: str) -> None:
        write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        return cls(**json.loads(read_text(spark, path)))


def fit(
    examples: DataFrame, formula: Formula, label: str, *, logistic: bool
) -> LinearModel:
    """Fit a model of the SQL expression ``label`` on all examples. A constant label gives a constant model."""
    inputs = {
        name: f"double({sql})"
        for name, sql in {**formula.inputs, "label": label}.items()
    }
    train_df = examples.select(*alias_columns(**inputs))
    if logistic:
        weighted_df = train_df.groupBy(*inputs).count()
    else:
        # For least squares, examples with identical features reduce to their mean label and count.
        weighted_df = train_df.groupBy(*formula.inputs).agg(
            *alias_columns(label="avg(label)", count="count(*)")
        )
    weighted_df = cut_lineage(weighted_df).coalesce(_AGGREGATION_PARTITIONS)
    summary = weighted_df.agg(
        *alias_columns(
            _examples="coalesce(sum(count), 0)", _varies="min(label) < max(label)"
        ),
        *alias_columns(
            **{name: f"coalesce({_weighted_mean(name)}, 0)" for name in inputs}
        ),
    ).first()
    count = summary["_examples"]
    mean = summary["label"]
    if not summary["_varies"]:
        intercept = (
            math.log((count * mean + 1) / (count * (1 - mean) + 1))
            if logistic
            else mean
        )
        return LinearModel(logistic, intercept, {}, count, mean)

    means = summary.asDict()
    terms = ", ".join(formula.terms({name: name for name in formula.inputs}, means))
    estimator = (
        LogisticRegression(
            regParam=_RIDGE_PENALTY,
            weightCol="count",
            maxIter=MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        if logistic
        else LinearRegression(
            regParam=_RIDGE_PENALTY,
            weightCol="count",
            maxIter=MAX_ITERATIONS,
            solver="normal",
        )
    )
    model = estimator.fit(
        weighted_df.withColumn("features", array_to_vector(F.expr(f"array({terms})")))
    )
    if model.summary.totalIterations >= estimator.getMaxIter():
        raise ArithmeticError(
            f"the fit didn't converge in {estimator.getMaxIter()} iterations"
        )
    weights = dict(
        zip(formula.terms(formula.inputs, means), map(float, model.coefficients))
    )
    return LinearModel(logistic, float(model.intercept), weights, count, mean)


def _weighted_mean(column: str) -> str:
    return f"sum(count * {column}) / sum(count) FILTER (WHERE {column} IS NOT NULL)"


def load_or_train(
    spark: SparkSession, path: str, cutoff: date, train: Callable[[], LinearModel]
) -> LinearModel:
    """Load the model at ``path``, first training it on data before ``cutoff`` if it doesn't exist.

    To prevent data leakage, reject a saved model that may have been trained on data from ``cutoff`` onward.
    """
    if not exists(spark, path):
        replace(train(), cutoff=cutoff.isoformat()).save(spark, path)
    model = LinearModel.load(spark, path)
    if model.cutoff is None or model.cutoff > cutoff.isoformat():
        raise ValueError(
            f"{path} has the cutoff {model.cutoff}; choose a new output folder for {cutoff}"
        )
    return model
