"""Live dashboard tables, maintained by streams whose results do not depend on arrival order.

Late messages are never dropped, so these streams set no watermark and aggregation state is never evicted. The
session defaults use the RocksDB state store, which keeps that state off-heap.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from crankline.functions import clock, energy, line
from crankline.operators.joins import broadcast_if_small, key_range_filter
from crankline.plans import alerts, fleet, parsing
from crankline.schemas import BIGINT, DOUBLE, INT, STRING, TIME, record
from crankline.session import materialize
from crankline.sources.datasets import RIDERS, RIDES, Dataset
from crankline.sources.table import Table
from crankline.sources.versions import Batch
from crankline.streaming.memory import track_seen_offsets
from crankline.streaming.runner import Feed
from crankline.streaming.totals import deduplicate_and_aggregate

CURRENT_RIDES = Dataset(
    "current_rides",
    record(
        bike_id=BIGINT,
        name=STRING,
        gender=STRING,
        age=INT,
        duration_secs=INT,
        heart_rate=INT,
        upper_limit=INT,
        status=STRING,
    ),
    key=("bike_id",),
)
MINUTE_TOTALS = Dataset(
    "minute_totals",
    record(
        bike_id=BIGINT,
        minute_start=TIME,
        part=BIGINT,
        readings=BIGINT,
        dropouts=BIGINT,
        max_heart_rate=INT,
        **{f"{name}_sum": DOUBLE for name in fleet.MINUTE_MEASURES},
        **{f"{name}_count": BIGINT for name in fleet.MINUTE_MEASURES},
    ),
    key=fleet.MINUTE_PART_KEYS,
)
HOURLY_ACTIVITY = Dataset(
    "hourly_activity",
    record(hour_start=TIME, active_bikes=BIGINT, active_riders=BIGINT),
    key=("hour_start",),
)
ACTIVITY_WINDOWS = Dataset(
    "activity_windows",
    record(
        window_start=TIME,
        gender=STRING,
        ride_count=BIGINT,
        total_kilojoules=DOUBLE,
        mean_kilojoules=DOUBLE,
    ),
    key=("window_start", "gender"),
)
SESSIONS = Dataset(
    "sessions",
    record(
        bike_id=BIGINT,
        first_at=TIME,
        last_at=TIME,
        messages=BIGINT,
        rides_started=BIGINT,
    ),
    key=("bike_id", "last_at"),
)


def track_current_rides(
    feed: Feed, view: Table, as_of: date | None = None
) -> StreamingQuery:
    """Maintain each bike's current rider, ride duration, heart rate and heart rate status."""
    return feed.keep_updated(alerts.get_current_rides(feed.rows(), as_of), view)


def track_bike_minutes(feed: Feed, view: Table) -> StreamingQuery:
    """Maintain each bike's deduplicated `MINUTE_TOTALS`. Use `fleet.compute_bike_minute_metrics` for the means."""
    totals = deduplicate_and_aggregate(
        fleet.extract_minute_readings(feed.rows()),
        "minute",
        fleet.MINUTE_SUM_COLUMNS,
        ["max_heart_rate"],
    )
    return feed.keep_updated(
        totals.withColumn(
            "minute_start", clock.from_micros(col("minute") * clock.MINUTE)
        ),
        view,
    )


def track_hourly_activity(feed: Feed, view: Table) -> StreamingQuery:
    """Maintain approximate counts of active bikes and riders per hour."""
    return feed.keep_updated(fleet.estimate_hourly_activity(feed.rows()), view)


def track_recent_activity(feed: Feed, riders_path: str, view: Table) -> StreamingQuery:
    """Maintain 12-hour ride and energy metrics by gender, from a directory of loaded rides or the rides table.

    Rides replaced or deleted in the table are retracted from the totals. Each batch looks up its riders in the
    current snapshot and writes only the affected windows.
    """

    def apply_changes(ride_changes: DataFrame, batch: Batch) -> None:
        hourly_totals = materialize(fleet.aggregate_by_rider_hour(ride_changes))
        riders = RIDERS.read(feed.spark, riders_path).filter(
            key_range_filter(hourly_totals, "user_id")
        )
        riders = riders.join(
            broadcast_if_small(hourly_totals.select("user_id")), "user_id", "left_semi"
        )
        deltas = materialize(fleet.aggregate_activity_windows(hourly_totals, riders))
        existing = view.read(key_range_filter(deltas, "window_start")).join(
            deltas, list(view.key), "left_semi"
        )
        combined = (
            existing.withColumn("hundredths", energy.to_hundredths("total_kilojoules"))
            .select(*deltas.columns)
            .union(deltas)
        )
        ride_count = F.sum("ride_count")
        kilojoules = F.sum("hundredths") / 100
        windows = combined.groupBy(*view.key).agg(
            ride_count.alias("ride_count"),
            kilojoules.alias("total_kilojoules"),
            try_divide(kilojoules, ride_count).alias("mean_kilojoules"),
        )
        view.change(
            remove=deltas, add=windows.filter(col("ride_count") != 0), batch=batch
        )

    view.create()
    return feed.follow(RIDES, apply_changes)


def track_sessions(feed: Feed, view: Table) -> StreamingQuery:
    """Maintain each bike's activity sessions. A late message may merge two stored sessions.

    Whether a session is inactive depends on the query time; see `fleet.flag_inactive_sessions`.
    """

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        rows = materialize(batch_df)
        new_offsets = rows.select("bike_id", explode("fresh").alias("msg_offset"))
        new_messages = (
            rows.drop("fresh")
            .distinct()
            .join(new_offsets, ["bike_id", "msg_offset"], "left_semi")
        )
        partial_sessions = materialize(fleet.build_partial_sessions(new_messages))
        cutoff = clock.from_micros(
            clock.to_micros(F.min("first_at")) - fleet.SESSION_GAP
        )
        earliest_cutoff = lit(
            partial_sessions.agg(cutoff.cast("string")).first()[0]
        ).cast(TIME)
        bike_cutoffs = partial_sessions.groupBy("bike_id").agg(cutoff.alias("reach"))
        recent_sessions = view.read(col("last_at") >= earliest_cutoff).join(
            bike_cutoffs, "bike_id"
        )
        merge_candidates = materialize(
            recent_sessions.filter(col("last_at") >= col("reach")).drop("reach")
        )
        view.change(
            remove=merge_candidates,
            add=fleet.merge_sessions(partial_sessions.unionByName(merge_candidates)),
            batch=batch,
        )

    view.create()
    messages = feed.rows()
    events = parsing.decode_payloads(messages).select(
        "bike_id", "msg_offset", "received_at", line.is_start()
    )
    return feed.start(
        events.unionByName(
            track_seen_offsets(messages).drop("report"), allowMissingColumns=True
        ),
        merge_batch,
    )
