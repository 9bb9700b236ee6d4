"""Fit models on the cluster and convert the fitted parameters to column expressions."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    ceil,
    col,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    max_by,
    percentile,
    signum,
)

from crankline.session import run_concurrently, materialize

# Just enough regularization to keep the coefficients finite when the classes are perfectly separable.
_LOGISTIC_PENALTY = 1e-6

# Quantile regression line search: candidate step sizes, and the minimum mean loss reduction needed to continue.
_STEP_SIZES = [2.0**exponent for exponent in range(-8, 5)]
_MIN_IMPROVEMENT = 1e-4

Centroid = list[float]


def _assemble_training_data(
    df: DataFrame, features: Sequence[Column], **columns: Column
) -> DataFrame:
    feature_vector = array_to_vector(
        array(*[feature.cast("double") for feature in features])
    )
    extra_cols = [column.cast("double").alias(name) for name, column in columns.items()]
    return materialize(df.select(feature_vector.alias("features"), *extra_cols))


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    terms = (
        float(coefficient) * feature
        for coefficient, feature in zip(model.coefficients, features)
    )
    return sum(terms, lit(float(model.intercept)))


def fit_least_squares(
    df: DataFrame, features: Sequence[Column], target: Column, weight: Column
) -> Column:
    """Return the weighted least-squares prediction of `target`, or null if the training data is empty."""
    train_df = _assemble_training_data(df, features, label=target, weight=weight)
    if train_df.isEmpty():
        return lit(None).cast("double")
    return _linear_predictor(
        LinearRegression(solver="normal", weightCol="weight").fit(train_df), features
    )


def fit_quantile_regression(
    df: DataFrame,
    features: Sequence[Column],
    target: Column,
    weight: Column,
    quantile: float,
) -> Column:
    """Return a linear prediction of the given `quantile` of the integer `target`, or null if the training data is empty.

    Runs gradient descent on the quantile loss, starting from the best constant. The gradient does not depend on
    residual magnitude, so the fit is robust to outliers without clipping. Each iteration runs two aggregations.
    """
    terms = [lit(1.0), *[feature.cast("double") for feature in features]]

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def predict(coefficients: np.ndarray) -> Column:
        return sum(
            float(coefficient) * term for coefficient, term in zip(coefficients, terms)
        )

    def loss(residual: Column) -> Column:
        return greatest(quantile * residual, (quantile - 1) * residual)

    moments = array(
        *[
            array(*[weighted_mean(term_i * term_j) for term_j in terms])
            for term_i in terms
        ]
    )
    target_quantiles, moments = df.agg(
        percentile(target, [0.25, 0.75, quantile], weight), moments
    ).first()
    if target_quantiles is None:
        return lit(None).cast("double")
    iqr = max(target_quantiles[1] - target_quantiles[0], 1)
    preconditioner, coefficients = (
        np.linalg.pinv(moments, 1e-12) * iqr,
        np.eye(len(terms))[0] * target_quantiles[2],
    )
    while True:
        residual = target - predict(coefficients)
        negative_gradient = quantile - (1 - signum(residual)) / 2
        direction = (
            preconditioner
            @ df.agg(
                *[weighted_mean(negative_gradient * term) for term in terms]
            ).first()
        )
        by_step_size = df.select(
            "*", explode(lit(_STEP_SIZES)).alias("step_size")
        ).groupBy("step_size")
        improvements = dict(
            by_step_size.agg(
                weighted_mean(
                    loss(residual)
                    - loss(residual - col("step_size") * predict(direction))
                )
            ).collect()
        )
        best_step_size = max(_STEP_SIZES, key=improvements.get)
        if improvements[best_step_size] < _MIN_IMPROVEMENT:
            break
        coefficients = coefficients + best_step_size * direction
    # Round residuals up to two decimals to limit the distinct values the percentile keeps in memory.
    (intercept_correction,) = df.agg(
        percentile(ceil(residual * 100), quantile, weight) / 100
    ).first()
    return predict(coefficients) + intercept_correction


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Return the predicted probability of `label`, or its smoothed base rate if either class is missing."""
    train_df = _assemble_training_data(df, features, label=label)
    total, positives = train_df.agg(F.count("*"), count_if(col("label") == 1)).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    model = LogisticRegression(regParam=_LOGISTIC_PENALTY, tol=1e-5).fit(train_df)
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def fit_kmeans(
    df: DataFrame, features: Sequence[Column], weight: Column, count: int, runs: int = 4
) -> list[Centroid]:
    """Return `count` sorted centroids from the lowest-cost k-means run; fewer only if there are fewer distinct points."""
    train_df = _assemble_training_data(df, features, weight=weight)
    if train_df.isEmpty():
        return []

    def fit(seed: int) -> tuple[float, list[Centroid]]:
        # The block solver fails when initialization finds fewer than `count` centroids.
        model = KMeans(
            k=count, seed=seed, weightCol="weight", maxIter=100, tol=1e-3, solver="row"
        ).fit(train_df)
        sizes = model.summary.clusterSizes
        return model.summary.trainingCost, [
            c.tolist() for c, size in zip(model.clusterCenters(), sizes) if size
        ]

    _, centroids = min(
        run_concurrently(df.sparkSession, *[partial(fit, seed) for seed in range(runs)])
    )
    # MLlib may leave a cluster empty. Replace it with the point farthest from its nearest centroid.
    while len(centroids) < count:
        distance = array_min(_squared_distances(features, centroids))
        max_distance, farthest_point = df.agg(
            F.max(distance), max_by(array(*features), distance)
        ).first()
        if max_distance < 1e-18:
            break
        centroids.append(farthest_point)
    return sorted(centroids)


def nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Centroid]
) -> Column:
    """Return the index of the nearest centroid."""
    distances = _squared_distances(features, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _squared_distances(
    features: Sequence[Column], centroids: Sequence[Centroid]
) -> Column:
    distances = [
        sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
        for centroid in centroids
    ]
    return array(*distances).cast("array<double>")
