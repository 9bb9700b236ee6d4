"""Data quality checks for the message feed, staging area and loaded tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crankline.jobs import loading
from crankline.plans import quality, staging
from crankline.queries.snapshot import AS_OF
from crankline.session import new_scratch_path
from crankline.sources.datasets import MESSAGES, RIDERS, RIDES, STAGED_LOGS


def rejected_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged rides that cannot be loaded and return their rejection reasons."""
    return loading.quarantine_rides(
        STAGED_LOGS.read_in(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


def reconcile_staged_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rides that are missing, duplicated or mismatched in the rides table."""
    return quality.reconcile_rides(
        STAGED_LOGS.read_in(spark, data_dir), RIDES.read_in(spark, data_dir)
    )


def message_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each bike's delivered messages by outcome: staged, waiting, or dropped (by reason)."""
    return staging.message_accounting(MESSAGES.read_in(spark, data_dir))


def message_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each bike's missing offsets so that they can be requested again."""
    return quality.message_gaps(MESSAGES.read_in(spark, data_dir))


def feed_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly bike-to-broker telemetry latency against the 15-second alert target."""
    return quality.feed_delay_by_hour(MESSAGES.read_in(spark, data_dir))


def audit_rides(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return stored rides that would distort reports, with the reasons."""
    return quality.audit(
        RIDES.read_in(spark, data_dir), RIDERS.read_in(spark, data_dir), as_of
    )


def overlapping_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping rides, which indicate shared accounts whose age-based alert limits may be wrong."""
    return quality.overlapping_rides(RIDES.read_in(spark, data_dir))
