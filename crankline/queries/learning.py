"""Queries that fit models. Predictive queries hold out the most recent days for evaluation."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from crankline.models import habits, heart, phases, power
from crankline.queries.snapshot import AS_OF
from crankline.sources.datasets import RIDERS, RIDES, STAGED_LOGS

POWER_CUTOFF = AS_OF - timedelta(days=3)
FORECAST_CUTOFF = AS_OF - timedelta(days=7)
RIDES_CUTOFF = AS_OF - timedelta(days=14)


def predict_power(
    spark: SparkSession, data_dir: str, cut: datetime = POWER_CUTOFF
) -> DataFrame:
    """Predict power from cadence and resistance for held-out samples."""
    return power.predicted_power(STAGED_LOGS.read_in(spark, data_dir), cut)


def bike_power_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bias of each bike's power meter."""
    return power.calibrate_power_meters(STAGED_LOGS.read_in(spark, data_dir))


def learn_heart_rate_limits(
    spark: SparkSession, data_dir: str, cut: datetime = RIDES_CUTOFF
) -> DataFrame:
    """Predict each rider's typical upper heart rate from age and weight."""
    return heart.predict_heart_rate_limits(
        RIDES.read_in(spark, data_dir), RIDERS.read_in(spark, data_dir), cut
    )


def predict_alert_risk(
    spark: SparkSession, data_dir: str, cut: datetime = RIDES_CUTOFF
) -> DataFrame:
    """Predict the probability that a ride exceeds the heart rate limit, given its rider and settings."""
    return heart.alert_risk(
        RIDES.read_in(spark, data_dir), RIDERS.read_in(spark, data_dir), cut
    )


def unusual_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each ride's heart rates are relative to its effort."""
    return heart.score_ride_anomalies(RIDES.read_in(spark, data_dir))


def predict_rider_churn(
    spark: SparkSession, data_dir: str, cut: datetime = RIDES_CUTOFF
) -> DataFrame:
    """Predict the probability that a recently active rider will not ride in the next two weeks."""
    return habits.predict_churn(RIDES.read_in(spark, data_dir), cut)


def rider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster riders into four riding styles."""
    return habits.cluster_riding_styles(RIDES.read_in(spark, data_dir))


def forecast_hourly_rides(
    spark: SparkSession, data_dir: str, cut: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast fleet-wide hourly ride starts for the week after the cutoff."""
    return habits.hourly_forecast(RIDES.read_in(spark, data_dir), cut)


def workout_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each ride's telemetry into warm-up, work, recovery and pause phases."""
    return phases.detect_workout_phases(STAGED_LOGS.read_in(spark, data_dir))
