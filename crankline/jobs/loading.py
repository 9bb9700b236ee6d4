"""Load rides and riders from staged log lines or archived messages."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from crankline.jobs.ride_ids import RideIds
from crankline.operators.joins import broadcast_if_small, skew_aware_join
from crankline.plans import parsing, staging
from crankline.plans import riders as rider_plans
from crankline.plans import rides as ride_plans
from crankline.session import materialize, materialize_to_parquet
from crankline.sources.table import Table, publish


def load_rides(staged_df: DataFrame, rides: Table) -> DataFrame:
    """Insert one row per complete staged ride and rider not already in `rides`. Returns the inserted rows."""
    return rides.insert_absent(ride_plans.from_staged(staged_df), "ride_id", "user_id")


def load_riders(staged_df: DataFrame, riders: Table, as_of: date) -> DataFrame:
    """Insert the earliest staged record of each rider not already in `riders`. Returns the inserted rows."""
    return riders.insert_absent(rider_plans.from_staged(staged_df, as_of), "user_id")


def load_latest(
    staged_df: DataFrame, rides: Table, riders: Table, as_of: date
) -> DataFrame:
    """Load each bike's latest staged ride and its riders. Call this whenever a ride has been staged.

    Returns the appended ride rows, with a `new_rider` flag for previously unknown riders.
    """
    latest_df = materialize_to_parquet(staging.get_latest_ride_lines(staged_df))
    existing_riders_df = (
        riders.read().groupBy("user_id").agg(lit(False).alias("new_rider"))
    )
    # Load riders first, so readers never see a ride whose rider is not loaded yet.
    load_riders(latest_df, riders, as_of)
    appended_df = load_rides(latest_df, rides)
    flagged_df = skew_aware_join(
        appended_df, existing_riders_df, "user_id", "left"
    ).fillna({"new_rider": True})
    return flagged_df.select(*appended_df.columns, "new_rider")


def load_messages(
    messages_df: DataFrame, rides: Table, riders: Table, allocator: RideIds, as_of: date
) -> None:
    """Load the finished rides and first-time riders in `messages_df`, without staging them."""
    partial_aggs_df = ride_plans.preaggregate_finished_rides(
        messages_df, sighting=rider_plans.timestamped_record()
    )
    riders.insert_absent(
        rider_plans.from_timestamped_records(partial_aggs_df, as_of), "user_id"
    )
    new_rides_df = materialize(ride_plans.from_partial_aggregates(partial_aggs_df))
    allocator.reserve(new_rides_df)
    rides.insert_absent(allocator.assign(new_rides_df), "ride_id", "user_id")


def backfill_rides(messages_df: DataFrame, path: str) -> DataFrame:
    """Rebuild the fleet's ride rows from archived messages, partitioned by start date."""
    rides_df = ride_plans.from_partial_aggregates(
        ride_plans.preaggregate_finished_rides(messages_df)
    )
    dated_rides_df = rides_df.withColumn("ride_date", col("start_time").cast("date"))
    return (
        publish(dated_rides_df, path, partition_by=("ride_date",))
        .read()
        .drop("ride_date")
    )


def decode_message_archive(messages_df: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated messages partitioned by status, separating valid lines from invalid payloads.

    Returns all of them, read back from the output, without the payloads.
    """
    decoded_table = publish(
        parsing.decode_distinct_messages(messages_df), path, partition_by=("status",)
    )
    return decoded_table.read().select(
        "bike_id", "msg_offset", "received_at", "deliveries", "status", "log"
    )


def quarantine_rides(staged_df: DataFrame, path: str) -> DataFrame:
    """Write the log lines of rides that cannot be loaded, with the reason. Returns one row per rejected ride."""
    rejected_df = materialize(ride_plans.find_rejected_rides(staged_df))
    reasons_df = broadcast_if_small(rejected_df.select("ride_id", "missing"))
    publish(staged_df.join(reasons_df, "ride_id").distinct(), path)
    return rejected_df
