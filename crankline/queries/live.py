"""Queries that run a streaming job to completion over a stored dataset and return its output."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crankline import schemas
from crankline.functions import clock
from crankline.jobs import handoff
from crankline.jobs.ride_ids import RideIds
from crankline.plans import fleet
from crankline.queries.snapshot import (
    AS_OF,
    create_temp_table,
    deep_clone,
    shallow_clone,
)
from crankline.session import new_scratch_path
from crankline.sources.datasets import (
    API_REQUESTS,
    MESSAGES,
    RIDERS,
    RIDES,
    STAGED_LOGS,
    Dataset,
)
from crankline.sources.streams import Folder
from crankline.streaming import alerts, deletes, rides, views
from crankline.streaming.runner import Feed

HANDOFF_CUTOFFS = (
    datetime(2024, 1, 29, 9),
    datetime(2024, 1, 29, 21),
    datetime(2024, 1, 30, 9),
)


def _feed(spark: SparkSession, data_dir: str, dataset: Dataset = MESSAGES) -> Feed:
    return Feed(
        spark, Folder(dataset.path_in(data_dir)), new_scratch_path(spark, "stream")
    )


def stream_stage_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the message stream into rides and return the lines appended to the staged table."""
    staged_table = shallow_clone(spark, data_dir, STAGED_LOGS)
    notices_table = create_temp_table(spark, rides.NOTICES)
    ride_ids = RideIds(
        spark, new_scratch_path(spark, "ride-ids"), MESSAGES.name, taken=[staged_table]
    )
    rides.stage_logs(
        _feed(spark, data_dir), staged_table, notices_table, ride_ids
    ).awaitTermination()
    return ride_ids.identify(staged_table.read()).select(
        "bike_id", "msg_offset", "ride_no", "ride_id", "log"
    )


def stream_load_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and load rides as they end, and return the rows added to the rides table."""
    staged_table = shallow_clone(spark, data_dir, STAGED_LOGS)
    rides_table = shallow_clone(spark, data_dir, RIDES)
    notices_table = create_temp_table(spark, rides.NOTICES)
    ride_ids = RideIds(
        spark,
        new_scratch_path(spark, "ride-ids"),
        MESSAGES.name,
        taken=[staged_table, rides_table],
    )
    rides.load_rides(
        _feed(spark, data_dir), staged_table, notices_table, rides_table, ride_ids
    ).awaitTermination()
    return ride_ids.identify(rides_table.read()).select(
        "bike_id", "ride_no", *schemas.RIDES.names
    )


def stream_load_riders(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Insert new riders as their rides end, and return the rows added to the riders table."""
    riders_table = shallow_clone(spark, data_dir, RIDERS)
    existing_riders = riders_table.read()
    rides.load_riders(_feed(spark, data_dir), riders_table, as_of).awaitTermination()
    return (
        riders_table.read()
        .dropna(subset="user_id")
        .join(existing_riders, "user_id", "left_anti")
    )


def stream_open_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running metrics for each ride that has started but not ended."""
    view = create_temp_table(spark, rides.OPEN_RIDES)
    rides.track_open_rides(_feed(spark, data_dir), view).awaitTermination()
    return view.read()


def stream_heart_rate_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Emit an alert for each reading outside the healthy range of the bike's current rider."""
    outbox = create_temp_table(spark, alerts.OUTBOX)
    alerts.emit_alerts(_feed(spark, data_dir), outbox, as_of).awaitTermination()
    return outbox.read()


def stream_alert_handoff(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = HANDOFF_CUTOFFS
) -> DataFrame:
    """Return the alerts a mail sender receives by polling at each cutoff in `cuts` and once at the end.

    Messages are replayed by broker arrival time, so some reach the alert stream out of order.
    """
    scratch_dir = new_scratch_path(spark, "handoff")
    outbox = create_temp_table(spark, alerts.OUTBOX)
    feed = Feed(spark, Folder(f"{scratch_dir}/arrivals"), f"{scratch_dir}/state")
    sent_table = handoff.sent_table(outbox, f"{scratch_dir}/sent")
    arrival_round = sum(
        (
            (col("received_at") >= clock.timestamp_lit(cutoff)).cast("int")
            for cutoff in cuts
        ),
        lit(1),
    )
    for round_no in range(1, len(cuts) + 2):
        MESSAGES.read_in(spark, data_dir).filter(arrival_round == round_no).write.mode(
            "append"
        ).parquet(feed.source.path)
        alerts.emit_alerts(feed, outbox, AS_OF).awaitTermination()
        handoff.take_new_alerts(outbox, sent_table, round_no)
    alert_cols = (
        "user_id",
        "name",
        "recipient",
        "heart_rate",
        "lower_limit",
        "upper_limit",
    )
    return sent_table.read().select("bike_id", "msg_offset", "round_no", *alert_cols)


def stream_alert_cooldown(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Emit heart rate alerts, throttled to at most one per minute for each sign-in."""
    outbox = create_temp_table(spark, alerts.THROTTLED_OUTBOX)
    alerts.emit_throttled_alerts(
        _feed(spark, data_dir), outbox, as_of
    ).awaitTermination()
    return outbox.read()


def stream_ride_alert_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write a health summary for each ride when it ends."""
    summaries_table = create_temp_table(spark, alerts.RIDE_SUMMARIES)
    alerts.summarize_rides(
        _feed(spark, data_dir), summaries_table, as_of
    ).awaitTermination()
    return summaries_table.read()


def stream_current_ride(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Maintain each bike's current state for the live dashboard."""
    view = create_temp_table(spark, views.CURRENT_RIDES)
    views.track_current_rides(_feed(spark, data_dir), view, as_of).awaitTermination()
    return view.read()


def stream_bike_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute telemetry metrics for each bike, handling redelivered and late messages."""
    view = create_temp_table(spark, views.MINUTE_TOTALS)
    views.track_bike_minutes(_feed(spark, data_dir), view).awaitTermination()
    return fleet.compute_bike_minute_metrics(view.read())


def stream_bike_sessions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Sessionize each bike's activity and flag inactive sessions."""
    view = create_temp_table(spark, views.SESSIONS)
    views.track_sessions(_feed(spark, data_dir), view).awaitTermination()
    return fleet.flag_inactive_sessions(view.read(), as_of)


def stream_approx_hourly_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active bikes and riders per hour."""
    view = create_temp_table(spark, views.HOURLY_ACTIVITY)
    views.track_hourly_activity(_feed(spark, data_dir), view).awaitTermination()
    return view.read()


def stream_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard's 12-hour ride and energy metrics by gender as rides are loaded."""
    view = create_temp_table(spark, views.ACTIVITY_WINDOWS)
    views.track_recent_activity(
        _feed(spark, data_dir, RIDES), RIDERS.path_in(data_dir), view
    ).awaitTermination()
    return view.read()


def stream_ride_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply delete requests to a copy of the rides table as they arrive, and return the deletion log."""
    deletion_log = create_temp_table(spark, deletes.DELETIONS)
    feed = _feed(spark, data_dir, API_REQUESTS)
    deletes.apply_deletes(
        feed, deep_clone(spark, data_dir, RIDES), deletion_log
    ).awaitTermination()
    return deletion_log.read()
