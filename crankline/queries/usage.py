"""Queries for fleet utilization and rider activity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crankline.plans import engagement, fleet, riders
from crankline.queries.snapshot import AS_OF
from crankline.sources.datasets import MESSAGES, RIDERS, RIDES


def bike_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily usage and sensor health per bike, for fleet maintenance."""
    return fleet.compute_daily_usage(MESSAGES.read_in(spark, data_dir))


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent rides per hour, for capacity planning of the live services."""
    return fleet.compute_peak_concurrency(RIDES.read_in(spark, data_dir))


def approx_chatty_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter bikes that each send at least 0.1% of all messages."""
    return fleet.find_heavy_hitter_bikes(MESSAGES.read_in(spark, data_dir))


def approx_active_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and four-week distinct rider counts."""
    return engagement.estimate_active_riders(RIDES.read_in(spark, data_dir))


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return weekly retention rates, with riders grouped into cohorts by the week of their first ride."""
    return engagement.compute_cohort_retention(RIDES.read_in(spark, data_dir), as_of)


def signup_source_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account activation and time to first ride for each signup source."""
    return engagement.compute_activation_by_source(
        RIDERS.read_in(spark, data_dir), RIDES.read_in(spark, data_dir)
    )


def linked_rider_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared email or postal addresses, so reports can count households."""
    return riders.find_linked_accounts(RIDERS.read_in(spark, data_dir))
