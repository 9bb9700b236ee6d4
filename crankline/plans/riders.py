"""Build rider rows and profiles from log records and the riders table."""

import string
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    translate,
    trim,
    when,
)

from crankline.functions import line, rider
from crankline.operators import components, ordered
from crankline.operators.joins import skew_aware_join
from crankline.operators.ordered import Nearest, Span, Sum, with_window_aggregates
from crankline.plans import parsing, staging
from crankline.session import materialize

PROFILE_FIELDS = ("name", "address", "email_address", "weight_kg")

# Sort keys that define record order for staged lines and for messages, respectively.
STAGED_ORDER = ("ride_id", "msg_offset")
ARRIVAL_ORDER = ("received_at", "bike_id", "msg_offset")


def get_earliest_records(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return each rider's earliest `record`, with its `user_id` and the `order_by` columns."""
    earliest = min_by(struct(*order_by, "record"), struct(*order_by))
    by_rider = records.filter(col("record.user_id").isNotNull()).groupBy(
        col("record.user_id").alias("user_id")
    )
    return by_rider.agg(earliest.alias("first")).select("user_id", "first.*")


def to_rider_rows(records: DataFrame, as_of: date | None) -> DataFrame:
    return records.select(*rider.table_columns(col("record"), as_of))


def from_staged(staged: DataFrame, as_of: date) -> DataFrame:
    """Build riders table rows from staged lines, keeping each rider's earliest record."""
    return to_rider_rows(
        get_earliest_records(parsing.parse_system_lines(staged), STAGED_ORDER), as_of
    )


def record_lines(messages: DataFrame) -> DataFrame:
    """Extract ride markers and system lines from `messages`, including duplicates. Supports streaming input."""
    relevant_lines = parsing.extract_message_lines(messages).filter(
        line.is_system() | line.is_start() | line.is_end()
    )
    record = when(line.is_system(), rider.record()).alias("record")
    return relevant_lines.select(
        "bike_id", "msg_offset", "received_at", *staging.marks(), record
    )


def get_earliest_finished_ride_records(lines: DataFrame) -> DataFrame:
    """Return each rider's earliest record by arrival from finished rides. Expects deduplicated `record_lines`."""
    return get_earliest_records(
        staging.filter_finished_lines(lines).filter(~col("is_end")), ARRIVAL_ORDER
    )


def timestamped_record() -> Column:
    """Return a struct of `received_at` and the rider `record` for system lines, and null otherwise."""
    return when(line.is_system(), struct("received_at", rider.record()))


def from_timestamped_records(partial_aggregates: DataFrame, as_of: date) -> DataFrame:
    """Build riders table rows from partial aggregates of finished rides. Requires a `sighting` column."""
    return to_rider_rows(
        get_earliest_records(
            partial_aggregates.select("bike_id", "msg_offset", "sighting.*"),
            ARRIVAL_ORDER,
        ),
        as_of,
    )


def refresh_ages(riders: DataFrame, as_of: date) -> DataFrame:
    """Recompute each rider's age, age bin and heart rate limits on `as_of`. Stored ages are fixed at first load."""
    age = rider.age_on(col("date_of_birth"), as_of)
    return (
        riders.filter(col("user_id").isNotNull())
        .groupBy("user_id", "date_of_birth", age.alias("current_age"))
        .agg(bool_or(~col("age").eqNullSafe(age)).alias("is_stale"))
        .withColumns(
            {
                "age_bin": rider.age_bin(col("current_age")),
                "lower_limit": lit(rider.MIN_HEART_RATE),
                "upper_limit": rider.upper_limit(col("current_age")),
            }
        )
    )


def get_max_per_rider(riders: DataFrame, *fields: str) -> DataFrame:
    """Return one row per rider with the maximum value of each field."""
    riders_with_id = riders.filter(col("user_id").isNotNull())
    return riders_with_id.groupBy("user_id").agg(
        *[F.max(field).alias(field) for field in fields]
    )


def _extract_profile_records(staged: DataFrame) -> DataFrame:
    records = parsing.get_records_with_user_id(
        staged, rider.record(["user_id", *PROFILE_FIELDS])
    )
    return records.select(*STAGED_ORDER, "record.*")


def merged_profiles(profiles: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert the latest non-null value of each field into `profiles`, reporting the `action` for each rider."""
    latest_values = [
        max_by(field, when(col(field).isNotNull(), struct(*STAGED_ORDER))).alias(field)
        for field in PROFILE_FIELDS
    ]
    updates = _extract_profile_records(staged).groupBy("user_id").agg(*latest_values)
    stored = profiles.select("user_id", struct(*PROFILE_FIELDS).alias("stored"))
    merged_fields = [
        coalesce(field, f"stored.{field}").alias(field) for field in PROFILE_FIELDS
    ]
    action = (
        when(col("stored").isNull(), "inserted")
        .when(struct(*merged_fields) == col("stored"), "unchanged")
        .otherwise("updated")
    )
    return stored.join(updates, "user_id", "full").select(
        "user_id", *merged_fields, action.alias("action")
    )


def build_profile_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of rider profiles, with the ride ID range for which each version was valid."""
    # Use two levels of blocks to handle skew: an account may have many rides, and a ride many sign-ins.
    blocks = struct("ride_id", ordered.block_id("msg_offset")), ordered.block_id(
        "ride_id"
    )
    window = ordered.Sequence(("user_id",), STAGED_ORDER, blocks)
    records = parsing.extract_staged_fields(
        _extract_profile_records(staged),
        "user_id",
        struct(*PROFILE_FIELDS).alias("profile"),
    )
    with_previous = with_window_aggregates(
        materialize(records),
        window,
        previous=Nearest(col("profile"), Span.BEFORE),
        records_left=Sum(lit(1), Span.FROM_HERE),
    )
    changes = with_previous.filter(~col("profile").eqNullSafe(col("previous"))).drop(
        "previous"
    )
    versions = with_window_aggregates(
        materialize(changes),
        window,
        version_no=Sum(lit(1)),
        following=Nearest(struct("ride_id", "records_left"), Span.AFTER),
    )
    return versions.select(
        "user_id",
        col("version_no").cast("int"),
        "profile.*",
        col("ride_id").alias("from_ride_id"),
        col("following.ride_id").alias("to_ride_id"),
        (col("records_left") - coalesce("following.records_left", lit(0))).alias(
            "record_count"
        ),
    )


def find_linked_accounts(riders: DataFrame) -> DataFrame:
    """Group accounts into households, linked directly or transitively by a shared email or postal address."""

    def normalize(field: str) -> Column:
        return translate(trim(field), string.ascii_uppercase, string.ascii_lowercase)

    accounts = riders.filter(col("user_id").isNotNull())
    contacts = accounts.select(
        "user_id",
        posexplode(array(normalize("email_address"), normalize("address"))).alias(
            "kind", "value"
        ),
    ).filter(col("value") != "")
    # One edge per account to the lowest `user_id` sharing its value gives the same components as all pairs would.
    id_bounds = contacts.groupBy("kind", "value").agg(
        F.min("user_id").alias("lowest"), F.max("user_id").alias("top")
    )
    edges = skew_aware_join(
        contacts, id_bounds.filter(col("lowest") < col("top")), ["kind", "value"]
    )
    roots = components.find_connected_components(
        edges, "user_id", "lowest"
    ).withColumnRenamed("node", "user_id")

    members = accounts.select("user_id").distinct().join(roots, "user_id", "left")
    members = members.select("user_id", coalesce("root", "user_id").alias("group_id"))
    group_sizes = roots.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("size")
    )
    members_with_size = skew_aware_join(members, group_sizes, "group_id", "left")
    return members_with_size.select(
        "user_id", "group_id", coalesce("size", lit(1)).alias("group_size")
    )
