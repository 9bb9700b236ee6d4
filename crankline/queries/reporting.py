"""Queries for the daily report and the dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crankline.jobs import reporting
from crankline.jobs.ride_ids import RideIds
from crankline.plans import reports
from crankline.queries.snapshot import AS_OF, shallow_clone
from crankline.session import new_scratch_path
from crankline.sources.datasets import MESSAGES, REPORT_RUNS, RIDERS, RIDES, STAGED_LOGS


def _read_rides_with_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return RIDES.read_with_day(spark, RIDES.path_in(data_dir))


def daily_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the management report for the last 24 hours and return its counts."""
    rides = _read_rides_with_day(spark, data_dir)
    riders = RIDERS.read_in(spark, data_dir)
    return reporting.write_daily_report(
        rides, riders, as_of, new_scratch_path(spark, "reports")
    )


def daily_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the daily report's opening summary sentence."""
    rides = _read_rides_with_day(spark, data_dir)
    riders = RIDERS.read_in(spark, data_dir)
    return reports.format_summary(reports.build_daily_report(rides, riders, as_of))


def daily_rider_averages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each rider's mean heart rate and energy for the daily report."""
    return reports.compute_rider_averages(
        _read_rides_with_day(spark, data_dir), RIDERS.read_in(spark, data_dir), as_of
    )


def daily_rider_ages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the riders in the daily report's age chart, youngest first."""
    return reports.get_rider_ages(
        _read_rides_with_day(spark, data_dir), RIDERS.read_in(spark, data_dir), as_of
    )


def messages_to_daily_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Catch up after an outage: load raw messages, then report on both existing and new rides."""
    rides_table = shallow_clone(spark, data_dir, RIDES)
    riders_table = shallow_clone(spark, data_dir, RIDERS)
    scratch_dir = new_scratch_path(spark, "catch-up")
    existing_id_tables = [shallow_clone(spark, data_dir, STAGED_LOGS), rides_table]
    ride_ids = RideIds(
        spark, f"{scratch_dir}/ride_ids", MESSAGES.name, existing_id_tables
    )
    return reporting.catch_up(
        MESSAGES.read_in(spark, data_dir),
        rides_table,
        riders_table,
        ride_ids,
        as_of,
        f"{scratch_dir}/reports",
    )


def daily_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the headline metrics of every past report run from the current tables."""
    rides = RIDES.read_in(spark, data_dir)
    riders = RIDERS.read_in(spark, data_dir)
    return reports.backfill_reports(REPORT_RUNS.read_in(spark, data_dir), rides, riders)


def recent_rides(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List recent rides for the dashboard, with each rider's gender and age."""
    return reports.list_recent_rides(
        _read_rides_with_day(spark, data_dir), RIDERS.read_in(spark, data_dir), as_of
    )


def recent_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh the dashboard's rides by gender and age group, and its total and average energy."""
    rides = _read_rides_with_day(spark, data_dir)
    riders = RIDERS.read_in(spark, data_dir)
    return reporting.refresh_dashboard(
        rides, riders, as_of, new_scratch_path(spark, "dashboard")
    )


def ride_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full ride history by the report's dimensions, with subtotals."""
    return reports.build_ride_cube(
        RIDES.read_in(spark, data_dir), RIDERS.read_in(spark, data_dir)
    )


def power_heart_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a daily trend line for the report's chart of heart rate against energy."""
    return reports.fit_power_heart_rate_trend(RIDES.read_in(spark, data_dir))
