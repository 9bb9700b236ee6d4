"""Queries that parse logs and load rides and riders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crankline.jobs import loading
from crankline.plans import parsing, rides, staging
from crankline.queries.snapshot import AS_OF, shallow_clone
from crankline.session import new_scratch_path
from crankline.sources.datasets import MESSAGES, RIDERS, RIDES, STAGED_LOGS


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each distinct message and return its log line or quarantine reason."""
    return loading.decode_message_archive(
        MESSAGES.read_in(spark, data_dir), new_scratch_path(spark, "decoded")
    )


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged lines into typed columns."""
    return parsing.parse_staged_lines(STAGED_LOGS.read_in(spark, data_dir))


def parse_rider_records(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Extract all rider profile versions from staged system lines, including invalid ones."""
    return parsing.extract_rider_records(STAGED_LOGS.read_in(spark, data_dir), as_of)


def line_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each bike's lines by kind, to detect bikes with unexpected output."""
    return parsing.count_lines_by_kind(MESSAGES.read_in(spark, data_dir))


def ride_close_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the notices that give the loader each finished ride's line count."""
    return staging.build_notices_from_messages(MESSAGES.read_in(spark, data_dir))


def staging_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike's resume point for restarting staging."""
    return staging.get_resume_points(
        STAGED_LOGS.read_in(spark, data_dir), MESSAGES.read_in(spark, data_dir)
    )


def latest_ride_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated lines of each bike's latest staged ride, as read by the triggered loader."""
    return staging.get_latest_ride_lines(
        STAGED_LOGS.read_in(spark, data_dir)
    ).distinct()


def ride_stats_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach ride-level metrics to each staged line, for comparison with individual readings."""
    return rides.compute_ride_metrics_per_line(STAGED_LOGS.read_in(spark, data_dir))


def load_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged rides and return the rows appended to the rides table."""
    return loading.load_rides(
        STAGED_LOGS.read_in(spark, data_dir), shallow_clone(spark, data_dir, RIDES)
    )


def load_riders(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load riders from staged lines and return the rows inserted into the riders table."""
    return loading.load_riders(
        STAGED_LOGS.read_in(spark, data_dir),
        shallow_clone(spark, data_dir, RIDERS),
        as_of,
    )


def load_latest_rides(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load only each bike's latest staged ride, plus its rider if new, and return the appended rows."""
    target_tables = shallow_clone(spark, data_dir, RIDES), shallow_clone(
        spark, data_dir, RIDERS
    )
    return loading.load_latest(
        STAGED_LOGS.read_in(spark, data_dir), *target_tables, as_of
    )


def backfill_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill rides for the whole fleet directly from archived messages."""
    return loading.backfill_rides(
        MESSAGES.read_in(spark, data_dir), new_scratch_path(spark, "backfill")
    )
