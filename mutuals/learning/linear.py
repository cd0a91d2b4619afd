"""Linear models fitted with MLlib, stored as small tables and applied as column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    exp,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
)

from mutuals.sources.scratch import materialize
from mutuals.sources.stored import StoredTable

INTERCEPT = "intercept"

# A small L2 penalty keeps the weights finite when a feature perfectly separates the examples.
_RIDGE_PENALTY = 1e-3
_MIN_PROBABILITY = 1e-9
_WEIGHT_SCHEMA = "term STRING, weight DOUBLE"

Features = Mapping[str, Column]


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per named feature, plus an intercept."""

    weights: Mapping[str, float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load the latest model saved at ``path``."""
        weights = dict(StoredTable(spark, path, _WEIGHT_SCHEMA).read().collect())
        if not weights:
            raise FileNotFoundError(f"No model has been saved at {path}")
        return cls(weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table of ``term`` and ``weight``."""
        StoredTable(spark, path, _WEIGHT_SCHEMA).replace(self.as_table(spark))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame of ``term`` and ``weight``."""
        weights = map_from_arrays(
            lit(list(self.weights)), lit(list(self.weights.values()))
        )
        return spark.range(1, numPartitions=1).select(
            explode(weights).alias("term", "weight")
        )

    def value(self, features: Features) -> Column:
        """Return the weighted sum of the features plus the intercept."""
        terms = {**features, INTERCEPT: lit(1)}
        return sum(
            terms[name].cast("double") * weight for name, weight in self.weights.items()
        )

    def chance(self, features: Features) -> Column:
        """Return the sigmoid of ``value``, clipped to a probability strictly between 0 and 1."""
        prob = 1 / (1 + exp(-self.value(features)))
        return least(greatest(prob, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY))


def fit_logistic(examples: DataFrame, features: Features, label: Column) -> LinearModel:
    """Fit a logistic regression on a boolean label. With no examples, it predicts 0.5."""
    return _fit(
        LogisticRegression(regParam=_RIDGE_PENALTY),
        examples,
        features,
        label,
        prior=[0.0, 1.0],
    )


def fit_least_squares(
    examples: DataFrame, features: Features, label: Column, prior: float
) -> LinearModel:
    """Fit a linear regression on a numeric label. With no examples, it predicts ``prior``."""
    return _fit(
        LinearRegression(regParam=_RIDGE_PENALTY),
        examples,
        features,
        label,
        prior=[float(prior)],
    )


def _fit(
    estimator: LogisticRegression | LinearRegression,
    examples: DataFrame,
    features: Features,
    label: Column,
    prior: list[float],
) -> LinearModel:
    """Fit the estimator, adding an all-zero feature row per ``prior`` label so a fit exists."""
    observed = examples.select(
        array(*(feature.cast("double") for feature in features.values())).alias(
            "features"
        ),
        label.cast("double").alias("label"),
    )
    pseudo_examples = examples.sparkSession.range(1, numPartitions=1).select(
        array_repeat(lit(0.0), len(features)), explode(lit(prior))
    )
    training = materialize(observed.union(pseudo_examples), "training")
    fitted = estimator.fit(training.withColumn("features", array_to_vector("features")))
    weights = dict(zip(features, fitted.coefficients.toArray().tolist()))
    return LinearModel({**weights, INTERCEPT: fitted.intercept})
