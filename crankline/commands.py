"""CLI commands for the scheduled batch jobs and long-running streams. Tables are specified by path.

An input may be a table written by a job or plain Parquet. Streams without `as_of` compute ages as of the current date.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crankline.functions import clock
from crankline.jobs import (
    erasure,
    handoff,
    loading,
    reporting,
    scripts,
    transfer,
    upkeep,
)
from crankline.jobs.ride_ids import RideIds
from crankline.jobs.service import LookupService, as_json
from crankline.plans.reports import DASHBOARD_HOURS
from crankline.queries.catalog import QUERIES
from crankline.sources import datasets
from crankline.sources.database import Database
from crankline.sources.datasets import (
    API_REQUESTS,
    MESSAGES,
    RIDERS,
    RIDES,
    STAGED_LOGS,
)
from crankline.sources.files import qualify_path
from crankline.sources.table import open_table, publish
from crankline.sources.versions import Batch
from crankline.sources.warehouse import Warehouse
from crankline.streaming import alerts, deletes, views
from crankline.streaming import rides as ride_streams
from crankline.streaming.runner import Feed

COMMANDS: list[Callable] = []


def _register_command(function: Callable) -> Callable:
    COMMANDS.append(function)
    return function


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        publish(df, output)
    else:
        df.show(truncate=100)


def _write_or_show_json(df: DataFrame, output: str | None) -> None:
    if output:
        publish(df, output, format="json")
    else:
        as_json(df).show(truncate=False)


@_register_command
def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query, and show or write its result."""
    if name not in QUERIES:
        raise SystemExit(f"No query {name!r}. Choose from: {', '.join(QUERIES)}")
    _write_or_show(QUERIES[name](spark, data_dir), output)


@_register_command
def run_sql(
    spark: SparkSession,
    script_file: str,
    staged: str,
    rides: str,
    riders: str,
    parameters: Sequence[str] = (),
    output: str | None = None,
) -> None:
    """Run a SQL script over staging_logs, production_rides and production_users."""
    tables = scripts.build_views(
        STAGED_LOGS.read(spark, staged),
        RIDES.read(spark, rides),
        RIDERS.read(spark, riders),
    )
    sql_params = dict(parameter.split("=", 1) for parameter in parameters)
    _write_or_show(
        scripts.run_script(spark, Path(script_file).read_text(), sql_params, tables),
        output,
    )


@_register_command
def adopt(spark: SparkSession, dataset: str, files: str, table: str) -> None:
    """Create a table over a dataset's existing Parquet files, without copying them."""
    datasets.get_dataset(dataset).table(spark, table).create(files)


@_register_command
def compact(spark: SparkSession, table: str) -> None:
    """Rewrite a table to purge its deleted rows."""
    open_table(spark, table).compact()


@_register_command
def merge_recent(spark: SparkSession, table: str) -> None:
    """Compact the small files that a stream has appended to a table."""
    open_table(spark, table).merge_recent()


@_register_command
def list_superseded(spark: SparkSession, table: str) -> None:
    """Print the directories that a table no longer needs, for a retention policy to expire."""
    for folder in open_table(spark, table).superseded_folders():
        print(folder)


@_register_command
def copy_to_database(
    spark: SparkSession, dataset: str, table: str, target: str
) -> None:
    """Overwrite a table in the configured JDBC database with a dataset's table."""
    dataset_spec = datasets.get_dataset(dataset)
    transfer.copy_to_database(
        dataset_spec.read(spark, table),
        dataset_spec,
        Database.configured(spark),
        target,
    )


@_register_command
def copy_from_database(
    spark: SparkSession, dataset: str, source: str, table: str
) -> None:
    """Overwrite a dataset's table with a table from the configured JDBC database."""
    dataset_spec = datasets.get_dataset(dataset)
    dataset_spec.table(spark, table).replace(
        Database.configured(spark).read(source, dataset_spec)
    )


@_register_command
def load(
    spark: SparkSession, staged: str, rides: str, riders: str, as_of: datetime
) -> None:
    """Load all staged rides and riders that are not stored yet."""
    staged_df = STAGED_LOGS.read(spark, staged)
    new_riders_df = loading.load_riders(staged_df, RIDERS.table(spark, riders), as_of)
    new_rides_df = loading.load_rides(staged_df, RIDES.table(spark, rides))
    print(
        f"Appended {new_rides_df.count()} ride rows and {new_riders_df.count()} riders."
    )


@_register_command
def load_latest(
    spark: SparkSession, staged: str, rides: str, riders: str, as_of: datetime
) -> None:
    """Load each bike's latest staged ride, and its rider if new."""
    target_tables = RIDES.table(spark, rides), RIDERS.table(spark, riders)
    new_rides_df = loading.load_latest(
        STAGED_LOGS.read(spark, staged), *target_tables, as_of
    )
    print(f"Appended {new_rides_df.count()} ride rows.")


@_register_command
def backfill(spark: SparkSession, messages: str, output: str) -> None:
    """Rebuild the fleet's ride rows from archived messages."""
    loading.backfill_rides(MESSAGES.read(spark, messages), output)


@_register_command
def catch_up(
    spark: SparkSession,
    messages: str,
    staged: str,
    rides: str,
    riders: str,
    ride_ids: str,
    output: str,
    as_of: datetime,
) -> None:
    """Load the message backlog from an outage, then write the daily report."""
    rides_table = RIDES.table(spark, rides)
    riders_table = RIDERS.table(spark, riders)
    allocator = RideIds(
        spark,
        ride_ids,
        qualify_path(spark, messages),
        taken=[STAGED_LOGS.table(spark, staged), rides_table],
    )
    reporting.catch_up(
        MESSAGES.read(spark, messages),
        rides_table,
        riders_table,
        allocator,
        as_of,
        output,
    )


@_register_command
def daily_report(
    spark: SparkSession, rides: str, riders: str, output: str, as_of: datetime
) -> None:
    """Write the management report for the last 24 hours, stored by report date."""
    reporting.write_daily_report(
        RIDES.read_with_day(spark, rides), RIDERS.read(spark, riders), as_of, output
    )


@_register_command
def dashboard(
    spark: SparkSession,
    rides: str,
    riders: str,
    output: str,
    as_of: datetime,
    hours: int = DASHBOARD_HOURS,
) -> None:
    """Refresh the metrics of the recent-rides dashboard."""
    reporting.refresh_dashboard(
        RIDES.read_with_day(spark, rides),
        RIDERS.read(spark, riders),
        as_of,
        output,
        hours,
    )


@_register_command
def export_rides(spark: SparkSession, rides: str, output: str) -> None:
    """Export the rides as JSON Lines, partitioned by day."""
    reporting.export_rides(RIDES.read(spark, rides), output)


@_register_command
def get_ride(
    spark: SparkSession, rides: str, ride_id: int, output: str | None = None
) -> None:
    """Look up one ride."""
    _write_or_show_json(LookupService(spark, rides).ride(ride_id), output)


@_register_command
def get_rider(
    spark: SparkSession,
    rides: str,
    riders: str,
    user_id: int,
    output: str | None = None,
) -> None:
    """Look up one rider's profile, ride count and average heart rate."""
    _write_or_show_json(LookupService(spark, rides, riders).rider(user_id), output)


@_register_command
def get_rider_rides(
    spark: SparkSession, rides: str, user_id: int, output: str | None = None
) -> None:
    """Look up one rider's rides."""
    _write_or_show_json(LookupService(spark, rides).rider_rides(user_id), output)


@_register_command
def get_daily_rides(
    spark: SparkSession, rides: str, date: str | None = None, output: str | None = None
) -> None:
    """Look up the rides for one day."""
    _write_or_show_json(LookupService(spark, rides).daily(date), output)


@_register_command
def delete_ride(spark: SparkSession, rides: str, ride_id: int) -> None:
    """Delete one ride."""
    print(f"Removed {LookupService(spark, rides).delete_ride(ride_id)} ride rows.")


@_register_command
def erase_riders(
    spark: SparkSession,
    requests: str,
    riders: str,
    rides: str,
    staged: str,
    messages: str,
    output: str,
) -> None:
    """Apply erasure requests to riders, rides, staged logs and messages, and write a receipt per rider."""
    paths = (
        (RIDERS, riders),
        (RIDES, rides),
        (STAGED_LOGS, staged),
        (MESSAGES, messages),
        (erasure.RECEIPTS, output),
    )
    erasure.erase_riders(
        API_REQUESTS.read(spark, requests),
        *[dataset.table(spark, path) for dataset, path in paths],
    )


@_register_command
def hand_off_alerts(spark: SparkSession, outbox: str, output: str) -> None:
    """Append new outbox alerts to the mail sender's table."""
    outbox_table = open_table(spark, outbox)
    print(
        f"Handed on {handoff.take_new_alerts(outbox_table, handoff.sent_table(outbox_table, output)).count()} alerts."
    )


@_register_command
def delete_rides(spark: SparkSession, requests: str, rides: str) -> None:
    """Apply deletion requests to the rides table."""
    upkeep.delete_rides(API_REQUESTS.read(spark, requests), RIDES.table(spark, rides))


@_register_command
def prune_staged(spark: SparkSession, staged: str, rides: str) -> None:
    """Delete the staged lines of loaded rides, except for each bike's latest ride."""
    upkeep.prune_staged(STAGED_LOGS.table(spark, staged), RIDES.read(spark, rides))


@_register_command
def update_profiles(spark: SparkSession, staged: str, riders: str, output: str) -> None:
    """Upsert the latest staged contact details and weights into the profile table."""
    upkeep.upsert_profiles(
        STAGED_LOGS.read(spark, staged), RIDERS.read(spark, riders), output
    )


@_register_command
def merge_totals(
    spark: SparkSession,
    staged: str,
    requests: str,
    rides: str,
    output: str,
    change_no: int,
) -> None:
    """Load staged rides, apply deletions, and merge both into the daily totals."""
    changes = STAGED_LOGS.read(spark, staged), API_REQUESTS.read(spark, requests)
    upkeep.merge_daily_totals(
        RIDES.table(spark, rides), *changes, output, Batch("daily-totals", change_no)
    )


@_register_command
def set_up_warehouse(
    spark: SparkSession, data_dir: str, output: str, prefix: str = "fleet"
) -> None:
    """Create and populate the staging and production namespaces, then list their contents."""
    transfer.set_up_warehouse(Warehouse(spark, output, prefix), data_dir).show()


@_register_command
def stream_stage(
    feed: Feed, staged: str, notices: str, ride_ids: str
) -> StreamingQuery:
    """Stage each ride's log lines when it ends."""
    staged_table = STAGED_LOGS.table(feed.spark, staged)
    allocator = RideIds(
        feed.spark,
        ride_ids,
        feed=qualify_path(feed.spark, feed.state_dir),
        taken=[staged_table],
    )
    return ride_streams.stage_logs(
        feed, staged_table, ride_streams.NOTICES.table(feed.spark, notices), allocator
    )


@_register_command
def stream_load(
    feed: Feed, staged: str, notices: str, rides: str, ride_ids: str
) -> StreamingQuery:
    """Stage and load each ride when it ends."""
    staged_table = STAGED_LOGS.table(feed.spark, staged)
    rides_table = RIDES.table(feed.spark, rides)
    allocator = RideIds(
        feed.spark,
        ride_ids,
        feed=qualify_path(feed.spark, feed.state_dir),
        taken=[staged_table, rides_table],
    )
    return ride_streams.load_rides(
        feed,
        staged_table,
        ride_streams.NOTICES.table(feed.spark, notices),
        rides_table,
        allocator,
    )


@_register_command
def stream_riders(
    feed: Feed, riders: str, as_of: datetime | None = None
) -> StreamingQuery:
    """Insert first-time riders as their rides end."""
    return ride_streams.load_riders(feed, RIDERS.table(feed.spark, riders), as_of)


@_register_command
def stream_alerts(
    feed: Feed, output: str, cooldown: int = 0, as_of: datetime | None = None
) -> StreamingQuery:
    """Append heart rate alerts to an outbox."""
    if not cooldown:
        return alerts.emit_alerts(feed, alerts.OUTBOX.table(feed.spark, output), as_of)
    outbox = alerts.THROTTLED_OUTBOX.table(feed.spark, output)
    return alerts.emit_throttled_alerts(feed, outbox, as_of, cooldown * clock.SECOND)


@_register_command
def stream_ride_summaries(
    feed: Feed, output: str, as_of: datetime | None = None
) -> StreamingQuery:
    """Write each ride's alert counts when it ends."""
    return alerts.summarize_rides(
        feed, alerts.RIDE_SUMMARIES.table(feed.spark, output), as_of
    )


@_register_command
def stream_current_rides(
    feed: Feed, output: str, as_of: datetime | None = None
) -> StreamingQuery:
    """Maintain the live dashboard's view of each bike."""
    return views.track_current_rides(
        feed, views.CURRENT_RIDES.table(feed.spark, output), as_of
    )


@_register_command
def stream_open_rides(feed: Feed, output: str) -> StreamingQuery:
    """Maintain running metrics for rides in progress."""
    return ride_streams.track_open_rides(
        feed, ride_streams.OPEN_RIDES.table(feed.spark, output)
    )


@_register_command
def stream_bike_minutes(feed: Feed, output: str) -> StreamingQuery:
    """Maintain per-minute telemetry totals for every bike."""
    return views.track_bike_minutes(feed, views.MINUTE_TOTALS.table(feed.spark, output))


@_register_command
def stream_sessions(feed: Feed, output: str) -> StreamingQuery:
    """Maintain each bike's activity sessions."""
    return views.track_sessions(feed, views.SESSIONS.table(feed.spark, output))


@_register_command
def stream_hourly_activity(feed: Feed, output: str) -> StreamingQuery:
    """Maintain approximate hourly counts of active bikes and riders."""
    return views.track_hourly_activity(
        feed, views.HOURLY_ACTIVITY.table(feed.spark, output)
    )


@_register_command
def stream_recent_activity(feed: Feed, riders: str, output: str) -> StreamingQuery:
    """Maintain 12-hour ride metrics by gender, from the rides table or a directory of loaded rides."""
    return views.track_recent_activity(
        feed, riders, views.ACTIVITY_WINDOWS.table(feed.spark, output)
    )


@_register_command
def stream_deletes(feed: Feed, rides: str, output: str) -> StreamingQuery:
    """Delete rides as requests arrive in a directory, and record each deletion."""
    return deletes.apply_deletes(
        feed,
        RIDES.table(feed.spark, rides),
        deletes.DELETIONS.table(feed.spark, output),
    )
