"""Queries for per-ride workout metrics and rider progress over time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crankline.plans import engagement, workouts
from crankline.queries.snapshot import AS_OF
from crankline.session import new_scratch_path
from crankline.sources.datasets import RIDERS, RIDES, STAGED_LOGS
from crankline.sources.table import publish


def ride_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a telemetry table with duration, resistance and rider forward-filled, and read it back."""
    return publish(
        workouts.build_samples(STAGED_LOGS.read_in(spark, data_dir)),
        new_scratch_path(spark, "samples"),
    ).read()


def ride_minute_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each ride to one data point per minute."""
    return workouts.compute_minute_curves(STAGED_LOGS.read_in(spark, data_dir))


def best_power_efforts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's best sustained power over 10-second, one-minute and five-minute windows."""
    return workouts.best_power_efforts(STAGED_LOGS.read_in(spark, data_dir))


def ride_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's actual energy alongside an estimate that assumes one reading per second."""
    return workouts.ride_energy(STAGED_LOGS.read_in(spark, data_dir))


def weekly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten riders by energy for each week and age group."""
    return engagement.build_weekly_leaderboard(
        RIDES.read_in(spark, data_dir), RIDERS.read_in(spark, data_dir)
    )


def personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides in which a rider set a new personal best."""
    return engagement.personal_bests(RIDES.read_in(spark, data_dir))


def rider_streaks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each rider's longest and current streak of consecutive riding days."""
    return engagement.compute_streaks(RIDES.read_in(spark, data_dir), as_of)


def rider_training_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return short-term and long-term training load per rider and riding day, to detect sudden overexertion."""
    return engagement.compute_training_load(RIDES.read_in(spark, data_dir))
