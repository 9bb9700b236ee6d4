"""Queries for heart rate readings and alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crankline.plans import alerts, workouts
from crankline.queries.snapshot import AS_OF
from crankline.sources.datasets import MESSAGES, STAGED_LOGS


def readings_with_rider(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each archived reading with its signed-in rider and alert status."""
    return alerts.readings_with_rider(MESSAGES.read_in(spark, data_dir), as_of)


def alert_episodes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Group consecutive abnormal readings into episodes for staff review."""
    return alerts.find_abnormal_episodes(MESSAGES.read_in(spark, data_dir), as_of)


def alert_rates_by_age(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute how often heart rate alerts fire in each age group."""
    return alerts.compute_alert_rates_by_age(MESSAGES.read_in(spark, data_dir), as_of)


def sensor_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heart rate sensor dropouts, during which no alert could have fired."""
    return workouts.sensor_dropouts(STAGED_LOGS.read_in(spark, data_dir))


def fill_heart_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heart rate series with dropouts filled by linear interpolation."""
    return workouts.interpolate_heart_rate(STAGED_LOGS.read_in(spark, data_dir))


def smooth_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heart rate series with their exponential moving averages."""
    return workouts.smoothed_heart_rate(STAGED_LOGS.read_in(spark, data_dir))


def heart_rate_zones(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute time in each training zone per ride, based on the rider's maximum heart rate."""
    return workouts.heart_rate_zones(STAGED_LOGS.read_in(spark, data_dir), as_of)


def approx_heart_rate_percentiles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate heart rate percentiles by age, for comparison with the alert limits."""
    return workouts.estimate_heart_rate_percentiles(
        STAGED_LOGS.read_in(spark, data_dir), as_of
    )
