"""Streaming jobs that turn live messages into staged log lines, rides, new riders and open rides."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from crankline.functions import envelope
from crankline.jobs.ride_ids import RideIds
from crankline.operators.joins import broadcast_if_small, key_range_filter, anti_join
from crankline.plans import parsing, staging
from crankline.plans import riders as rider_plans
from crankline.plans import rides as ride_plans
from crankline.schemas import BIGINT, DOUBLE, INT, MESSAGES, STRING, TIME, record
from crankline.session import run_concurrently, materialize
from crankline.sources.datasets import Dataset
from crankline.sources.table import Table
from crankline.sources.versions import Batch
from crankline.streaming.in_order import Step, on_each_line, on_each_ride
from crankline.streaming.memory import ReplayBoundary
from crankline.streaming.runner import Feed

NOTICES = Dataset(
    "notices",
    record(
        bike_id=BIGINT,
        msg_offset=BIGINT,
        closed_at=TIME,
        ride_no=BIGINT,
        ride_id=BIGINT,
        number_of_rows=BIGINT,
    ),
    key=("bike_id", "msg_offset"),
)
DEAD_LETTERS = Dataset("unreadable", record(MESSAGES, status=STRING))
OPEN_RIDES = Dataset(
    "open_rides",
    record(
        bike_id=BIGINT,
        ride_no=BIGINT,
        first_offset=BIGINT,
        line_count=BIGINT,
        user_id=BIGINT,
        duration_secs=INT,
        max_heart_rate=INT,
        kilojoules=DOUBLE,
        last_heard_at=TIME,
    ),
    key=("bike_id",),
)


def get_dead_letter_table(feed: Feed) -> Table:
    """Return the dead-letter table where `stage_logs` and `load_rides` write messages with no readable log line."""
    return DEAD_LETTERS.table(feed.spark, f"{feed.state_dir}/{DEAD_LETTERS.name}")


def stage_logs(
    feed: Feed, staged: Table, notices: Table, ride_ids: RideIds
) -> StreamingQuery:
    """When a ride ends, append its lines to `staged` and a notice with the line count to `notices`."""
    return _start_staging(feed, staged, notices, ride_ids, rides=None)


def load_rides(
    feed: Feed, staged: Table, notices: Table, rides: Table, ride_ids: RideIds
) -> StreamingQuery:
    """Stage log lines as `stage_logs` does, and load each finished ride into `rides`.

    If a later end marker stages more lines for a ride, its rows are replaced.
    """
    return _start_staging(feed, staged, notices, ride_ids, rides.create())


def _start_staging(
    feed: Feed, staged: Table, notices: Table, ride_ids: RideIds, rides: Table | None
) -> StreamingQuery:
    def parse(messages: DataFrame) -> DataFrame:
        return parsing.decode_payloads(messages).select("*", *staging.marks())

    def split_into_rides(df: DataFrame) -> DataFrame:
        lines = df.select(
            "bike_id", "msg_offset", "received_at", "starts", "is_end", "log"
        )
        return materialize(staging.assign_ride_numbers(lines).dropna(subset="log"))

    def stage_finished_rides(step: Step) -> None:
        finished_rides = step.map(split_into_rides)
        ride_notices = finished_rides.map(
            lambda df: materialize(staging.build_notices(df))
        )
        # Every finished ride has a notice, so ids can be reserved without rescanning the log text.
        ride_ids.reserve(ride_notices.after)
        lines = finished_rides.map(
            lambda df: ride_ids.assign(df.filter(~col("is_end")))
        )
        lines.publish(staged)
        notice_tasks = [lambda: ride_notices.map(ride_ids.assign).publish(notices)]
        load_tasks = (
            [lambda: lines.map(ride_plans.from_distinct_lines).publish(rides)]
            if rides
            else []
        )
        run_concurrently(feed.spark, *notice_tasks, *load_tasks)

    def write_dead_letters(batch_df: DataFrame, batch: Batch) -> None:
        unreadable = batch_df.filter(col("status") != envelope.STATUS_OK)
        if not unreadable.isEmpty():
            get_dead_letter_table(feed).change(
                add=unreadable.select(*DEAD_LETTERS.schema.names).distinct(),
                batch=batch,
            )

    staged.create()
    notices.create()
    return on_each_ride(
        feed, parse, staging.marks(), stage_finished_rides, write_dead_letters
    )


def load_riders(feed: Feed, riders: Table, as_of: date | None = None) -> StreamingQuery:
    """Add first-time riders to `riders` as their rides end.

    The record with the earliest arrival takes precedence, so a row inserted by this job is updated if an earlier
    record is processed later. Rows inserted by other writers are never modified.
    """
    lines = rider_plans.record_lines(feed.rows())
    arrival_type = lines.select(*rider_plans.ARRIVAL_ORDER).schema
    record_type = lines.schema["record"].dataType
    schema = record(
        user_id=BIGINT, arrival=arrival_type, record=record_type, batch=BIGINT
    )
    added_riders = Table(
        feed.spark, f"{feed.state_dir}/added", schema, key=("user_id",)
    )

    def upsert_riders(step: Step) -> None:
        lineage_columns = {
            "arrival": struct(*rider_plans.ARRIVAL_ORDER),
            "batch": lit(step.batch.number),
        }
        candidates = materialize(
            rider_plans.get_earliest_finished_ride_records(step.after).withColumns(
                lineage_columns
            )
        )
        range_filter = key_range_filter(candidates, "user_id")
        stored_arrivals = added_riders.read(range_filter).select(
            "user_id", col("arrival").alias("arrival_so_far")
        )
        corrections = (
            candidates.join(stored_arrivals, "user_id")
            .filter(col("arrival") < col("arrival_so_far"))
            .select(*candidates.columns)
        )
        # Semi-join on the batch's small set of ids to avoid aggregating or shuffling the stored riders.
        existing_riders = riders.read(range_filter).join(
            broadcast_if_small(candidates.select("user_id")), "user_id", "left_semi"
        )
        added_riders.upsert(
            anti_join(candidates, existing_riders, "user_id").unionByName(corrections),
            step.batch,
        )
        changed_riders = added_riders.written_since(step.batch).filter(
            col("batch") == step.batch.number
        )
        riders.upsert(rider_plans.to_rider_rows(changed_riders, as_of), step.batch)

    riders.create()
    return on_each_ride(feed, rider_plans.record_lines, staging.marks(), upsert_riders)


def track_open_rides(feed: Feed, view: Table) -> StreamingQuery:
    """Maintain an `OPEN_RIDES` table of rides in progress, removing each ride when it ends.

    The metrics are aggregated incrementally: a ride's row summarizes its earlier lines, so they are not reread.
    """

    def parse(messages: DataFrame) -> DataFrame:
        return parsing.extract_message_lines(messages).select(
            "bike_id", "msg_offset", *staging.open_ride_fields()
        )

    def refresh_view(step: Step) -> None:
        prior_state = step.after.filter("is_past").select(
            "bike_id", "msg_offset", "starts", "continues"
        )

        def merge_batch(existing_rides: DataFrame) -> DataFrame:
            resumed_rides = prior_state.join(
                existing_rides.withColumn("continues", lit(True)),
                ["bike_id", "continues"],
                "left",
            )
            partials = resumed_rides.withColumn("is_end", col("ride_no").isNull())
            partials = staging.to_open_ride_partials(
                step.after.filter(~col("is_past"))
            ).unionByName(partials, True)
            return staging.aggregate_open_rides(partials).unionByName(
                existing_rides.join(prior_state, "bike_id", "left_anti")
            )

        view.rewrite(merge_batch, step.batch)

    view.create()
    return on_each_line(feed, parse, staging.marks(), ReplayBoundary.RIDE, refresh_view)
