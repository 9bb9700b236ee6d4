"""Personalized heart rate models, in contrast to the alert rule's fixed thresholds."""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_samp, least, lit, sqrt

from crankline.functions import clock, rider
from crankline.models import fitting
from crankline.operators.joins import skew_aware_join
from crankline.plans.riders import get_max_per_rider
from crankline.plans.rides import deduplicate_rides
from crankline.plans.workouts import VALID_AGE_RANGE
from crankline.session import materialize

PLAUSIBLE_WEIGHTS_KG = (20, 300)
LIMIT_QUANTILE = 0.9
EFFORT_FEATURES = (
    "max_heart_rate_bpm",
    "min_heart_rate_bpm",
    "avg_heart_rate_bpm",
    "avg_resistance",
    "avg_rpm",
)
OUTLIER_DISTANCE = 5
# A correlation matrix with an eigenvalue below this is treated as numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def _get_rider_features(riders: DataFrame) -> DataFrame:
    is_plausible = col("age").between(*VALID_AGE_RANGE) & col("weight_kg").between(
        *PLAUSIBLE_WEIGHTS_KG
    )
    return get_max_per_rider(riders, "age", "weight_kg").filter(is_plausible)


def _build_examples(
    rides: DataFrame, riders: DataFrame, train_before: datetime, *metric_cols: str
) -> DataFrame:
    joined = skew_aware_join(
        deduplicate_rides(rides, ["ride_id", "user_id"], *metric_cols),
        _get_rider_features(riders),
        "user_id",
    )
    return joined.withColumn(
        "trains", col("start_time") < clock.timestamp_lit(train_before)
    )


def predict_heart_rate_limits(
    rides: DataFrame, riders: DataFrame, train_before: datetime
) -> DataFrame:
    """Predict each rider's upper limit as the 0.9 quantile of peak heart rate per ride, given age and weight."""
    peak_heart_rate = col("max_heart_rate_bpm")
    sample_weight = col("count")
    train_df = _build_examples(
        rides, riders, train_before, "max_heart_rate_bpm"
    ).filter("trains")
    ride_counts = materialize(
        train_df.groupBy("age", "weight_kg", peak_heart_rate).count()
    )
    limit = fitting.fit_quantile_regression(
        ride_counts,
        [col("age"), col("weight_kg")],
        peak_heart_rate,
        sample_weight,
        LIMIT_QUANTILE,
    )
    return _get_rider_features(riders).withColumn("upper_limit", limit)


def alert_risk(
    rides: DataFrame, riders: DataFrame, train_before: datetime
) -> DataFrame:
    """Return the `risk` of exceeding the healthy heart rate limit and the actual outcome, for rides from `train_before` on."""
    metric_cols = ("avg_resistance", "avg_rpm", "max_heart_rate_bpm")
    exceeded = col("max_heart_rate_bpm") > rider.upper_limit(col("age"))
    examples = materialize(
        _build_examples(rides, riders, train_before, *metric_cols).withColumn(
            "exceeded", exceeded
        )
    )
    features = [col(name) for name in ("age", "weight_kg", "avg_resistance", "avg_rpm")]
    risk = fitting.fit_logistic_regression(
        examples.filter("trains"), features, col("exceeded")
    )
    return examples.filter(~col("trains")).select(
        "ride_id", "user_id", "exceeded", risk.alias("risk")
    )


def score_ride_anomalies(rides: DataFrame) -> DataFrame:
    """Score each ride by its Mahalanobis distance from the mean of the heart rate and effort features.

    The distance is null for all rides if there are too few rides or the features are collinear.
    """
    ride_features = materialize(
        deduplicate_rides(rides, ["ride_id"], *EFFORT_FEATURES).drop("start_time")
    )
    all_features_vary = least(*[F.min(name) < F.max(name) for name in EFFORT_FEATURES])
    has_enough_data, means, covariance = ride_features.agg(
        (count("*") > len(EFFORT_FEATURES)) & all_features_vary,
        array(*[avg(name) for name in EFFORT_FEATURES]),
        array(
            *[
                array(*[covar_samp(*sorted((a, b))) for b in EFFORT_FEATURES])
                for a in EFFORT_FEATURES
            ]
        ),
    ).first()
    whitening = _whitening_matrix(np.array(covariance)) if has_enough_data else None
    if whitening is None:
        distance = lit(None).cast("double")
    else:
        deviations = [col(name) - mean for name, mean in zip(EFFORT_FEATURES, means)]
        distance = sqrt(
            sum(
                sum(w * deviation for w, deviation in zip(row, deviations)) ** 2
                for row in whitening.tolist()
            )
        )
    return ride_features.select(
        "ride_id",
        distance.alias("distance"),
        (distance > OUTLIER_DISTANCE).alias("is_unusual"),
    )


def _whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    """Return the matrix that decorrelates features and scales them to unit variance, or None if `covariance` is singular."""
    stddev = np.sqrt(np.diag(covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddev, stddev))
    return (
        (eigenvectors / np.sqrt(eigenvalues)).T / stddev
        if eigenvalues[0] > _SINGULARITY_TOLERANCE
        else None
    )
