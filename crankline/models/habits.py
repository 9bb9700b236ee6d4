"""Rider behaviour models: churn prediction, riding style clustering and hourly demand forecasting."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    log,
    log1p,
    pmod,
    rint,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from crankline.functions import clock
from crankline.models import fitting
from crankline.plans.rides import deduplicate_rides
from crankline.session import materialize

ACTIVE_DAYS = 28
CHURN_DAYS = 14
# Training snapshots are taken this many days before the cutoff, so their churn labels are already known.
_TRAINING_OFFSET_DAYS = (14, 21, 28)
_FEATURE_WINDOW_DAYS = (7, 14, ACTIVE_DAYS)

NUM_STYLES = 4
STYLE_FEATURES = {
    "mean_resistance": "avg_resistance",
    "mean_rpm": "avg_rpm",
    "mean_heart_rate": "avg_heart_rate_bpm",
}

HOURS_PER_WEEK = 168
# Exponential decay factor per week, so that all history is used but old outliers have negligible weight.
WEEKLY_DECAY = 0.85


def predict_churn(rides: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability of no ride in the 14 days after `cutoff`, for riders active in the 28 days before it.

    The model only uses rides before `cutoff`. `churned` is the observed outcome.
    """
    snapshots = materialize(_build_snapshots(rides, cutoff))
    idle_days = col("idle_days")
    ride_rate = col(f"rides_{ACTIVE_DAYS}") / (col("known_days") - col("idle_days") + 7)
    log_counts = [log1p(f"rides_{days}") for days in _FEATURE_WINDOW_DAYS]
    # Inactivity is most predictive when it is long relative to the rider's usual ride frequency.
    features = [
        idle_days,
        log1p(idle_days),
        log1p(idle_days * ride_rate),
        log(ride_rate),
        *log_counts,
    ]
    probability = fitting.fit_logistic_regression(
        snapshots.filter(col("days_back") > 0), features, col("churned")
    )
    return snapshots.filter(col("days_back") == 0).select(
        "user_id",
        col(f"rides_{ACTIVE_DAYS}").alias("recent_rides"),
        "last_start",
        "churned",
        probability.alias("churn_probability"),
    )


def _build_snapshots(rides: DataFrame, cutoff: datetime) -> DataFrame:
    """Build features and churn labels for each active rider, at the cutoff and at each training offset before it."""
    lead = col("lead")
    micros_to_cutoff = clock.micros_between(
        col("start_time"), clock.timestamp_lit(cutoff)
    )
    snapshot_rides = (
        rides.withColumn("days_back", explode(lit([0, *_TRAINING_OFFSET_DAYS])))
        .withColumn("lead", micros_to_cutoff - col("days_back") * clock.DAY)
        .filter((lead <= ACTIVE_DAYS * clock.DAY) & (lead > -CHURN_DAYS * clock.DAY))
    )

    def mask_future(value: Column) -> Column:
        return when(lead > 0, value)

    per_ride = snapshot_rides.groupBy("days_back", "user_id", "ride_id").agg(
        F.min(mask_future(lead)).alias("nearest"),
        F.max(mask_future(lead)).alias("farthest"),
        F.max(mask_future(col("start_time"))).alias("last_start"),
        bool_or(lead <= 0).alias("came_back"),
    )
    per_rider = per_ride.groupBy("days_back", "user_id").agg(
        *[
            count_if(col("nearest") <= days * clock.DAY).alias(f"rides_{days}")
            for days in _FEATURE_WINDOW_DAYS
        ],
        (F.min("nearest") / clock.DAY).alias("idle_days"),
        (F.max("farthest") / clock.DAY).alias("known_days"),
        F.max("last_start").alias("last_start"),
        (~bool_or("came_back")).alias("churned"),
    )
    return per_rider.dropna(subset="last_start")


def cluster_riding_styles(rides: DataFrame) -> DataFrame:
    """Compute each rider's mean resistance, cadence and heart rate, and assign one of four k-means clusters."""
    rider_means = materialize(
        rides.distinct()
        .groupBy("user_id")
        .agg(
            *[
                avg(source_col).alias(name)
                for name, source_col in STYLE_FEATURES.items()
            ]
        )
    )
    moments = rider_means.agg(
        *[struct(avg(name), stddev_pop(name)) for name in STYLE_FEATURES]
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(STYLE_FEATURES, moments)
    ]
    centroids = fitting.fit_kmeans(
        rider_means.groupBy(*STYLE_FEATURES).count(),
        scaled_features,
        col("count"),
        NUM_STYLES,
    )
    return rider_means.withColumn(
        "segment", fitting.nearest_centroid(scaled_features, centroids)
    )


def hourly_forecast(rides: DataFrame, week_start: datetime) -> DataFrame:
    """Return forecast and actual ride starts for each hour of the week from `week_start`, trained on earlier rides."""
    origin = clock.timestamp_lit(week_start)
    hour = clock.floor_div(clock.micros_between(origin, col("start_time")), clock.HOUR)
    group_keys = clock.floor_div(hour, HOURS_PER_WEEK).alias("week"), pmod(
        hour, lit(HOURS_PER_WEEK)
    ).alias("slot")
    week, count = col("week"), col("count")
    hourly_counts = materialize(
        deduplicate_rides(rides, ["ride_id"])
        .groupBy(*group_keys)
        .count()
        .filter(week <= 0)
    )
    # Use integer-valued weights so that floating-point sums do not depend on row order.
    weight = when(week < 0, rint(F.pow(WEEKLY_DECAY, -week) * 2**16))

    slot_stats = np.zeros((3, HOURS_PER_WEEK))
    terms = when(week == 0, count), weight * count, weight * weight * count
    for slot, *sums in (
        hourly_counts.groupBy("slot")
        .agg(*[zeroifnull(F.sum(term)) for term in terms])
        .collect()
    ):
        slot_stats[:, slot] = sums
    actual, weighted_counts, noise_variance = slot_stats
    weekly_counts = (
        hourly_counts.groupBy("week")
        .agg(F.sum(count).alias("count"))
        .filter(weight > 0)
    )
    forecast = (
        _forecast_weekly_total(weekly_counts, weight)
        * _estimate_weekly_seasonality(
            weighted_counts.reshape(7, 24), noise_variance.sum()
        )
        if weighted_counts.any()
        else weighted_counts
    )

    index = col("id").cast("int")
    return rides.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).select(
        clock.from_micros(clock.to_micros(origin) + col("id") * clock.HOUR).alias(
            "hour_start"
        ),
        lit(actual.astype(np.int64))[index].alias("actual_rides"),
        lit(forecast.ravel())[index].alias("forecast_rides"),
    )


def _forecast_weekly_total(weekly_counts: DataFrame, weight: Column) -> float:
    """Extrapolate the weighted linear trend of non-empty weeks to week 0. With under four weeks, use the weighted mean."""
    week, count = col("week"), col("count")
    means = [
        F.sum(weight * term) / F.sum(weight)
        for term in (week, count, week * week, week * count)
    ]
    num_weeks, mean_week, mean_count, mean_square, mean_product = weekly_counts.agg(
        F.count("*"), *means
    ).first()
    slope = (
        (mean_product - mean_week * mean_count) / (mean_square - mean_week**2)
        if num_weeks > 3
        else 0
    )
    return max(mean_count - slope * mean_week, 0)


def _estimate_weekly_seasonality(
    counts: np.ndarray, noise_variance: float
) -> np.ndarray:
    """Estimate each (day, hour) cell's share of weekly rides from weighted counts and their sampling variance.

    Counts are shrunk towards the product of the day and hour marginals. Deviations from that baseline
    are retained only to the extent that, taken together, they exceed sampling noise.
    """
    baseline = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
    signal_fraction = 1 - noise_variance / max(
        np.square(counts - baseline).sum(), noise_variance
    )
    return (baseline + signal_fraction * (counts - baseline)) / counts.sum()
