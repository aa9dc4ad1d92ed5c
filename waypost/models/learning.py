"""Spark ML training helpers shared by the models."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

# K-means converges once no centre moves further than this. The cosine tolerance is about ten metres on Earth.
_CONVERGENCE_TOLERANCE = {"euclidean": 1e-3, "cosine": 1e-12}


def fit_logistic_regression(
    examples: DataFrame,
    label_col: str,
    features: Mapping[str, Column],
    l2_penalty: float = 1.0,
) -> Column:
    """Fit a logistic regression and return the probability of ``label_col`` as an expression over the input columns.

    ``l2_penalty`` is the precision of a normal prior on the standardised coefficients. If the examples contain only
    one class, return the base rate, smoothed with a pseudocount of 0.5 per class.
    """
    positive_count, total_count = examples.agg(
        count_if(label_col), count(label_col)
    ).first()
    if positive_count in (0, total_count):
        return lit((positive_count + 0.5) / (total_count + 1))
    training_data = examples.select(
        col(label_col).cast("double").alias("label"),
        _feature_vector(list(features.values())),
    )
    model = LogisticRegression(regParam=l2_penalty / total_count, tol=1e-6).fit(
        training_data
    )
    terms = (
        float(coefficient) * feature
        for coefficient, feature in zip(model.coefficients, features.values())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def fit_kmeans_centres(
    points: DataFrame,
    coordinates: Sequence[Column],
    weight_col: str,
    k: int,
    attempts: int = 1,
    distance: str = "euclidean",
) -> np.ndarray:
    """Return the centres of the lowest-cost weighted k-means run; fewer than ``k`` if there are too few points."""
    training_data = points.select(
        _feature_vector(coordinates), col(weight_col).cast("double").alias("weight")
    )
    # The default solver operates on blocks of rows and fails when there are fewer distinct points than centres.
    kmeans = KMeans(
        k=k,
        maxIter=60,
        tol=_CONVERGENCE_TOLERANCE[distance],
        weightCol="weight",
        distanceMeasure=distance,
    )
    models = (
        kmeans.setSolver("row").setSeed(seed).fit(training_data)
        for seed in range(attempts)
    )
    return np.array(
        min(models, key=lambda model: model.summary.trainingCost).clusterCenters()
    )


def _feature_vector(columns: Sequence[Column]) -> Column:
    return array_to_vector(array(*(column.cast("double") for column in columns))).alias(
        "features"
    )
