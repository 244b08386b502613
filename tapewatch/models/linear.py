"""Fit a linear model with Spark ML and apply it as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(
    estimator: Estimator, training: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit ``estimator`` and return its linear predictor (intercept plus weighted ``features``) as a Column."""
    vector = array_to_vector(F.array(*features).cast("array<double>"))
    model = estimator.fit(
        training.select(
            vector.alias("features"), F.col(label).cast("double").alias("label")
        )
    )
    terms = [
        float(weight) * F.col(name)
        for name, weight in zip(features, model.coefficients.toArray())
    ]
    return sum(terms, F.lit(model.intercept))
