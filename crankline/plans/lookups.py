"""Batch computation of the staff lookup service's responses from a request log."""

import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    inline,
    lit,
    regexp_replace,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from crankline import schemas
from crankline.functions import clock
from crankline.operators.joins import semi_join, key_range_filter, skew_aware_join
from crankline.operators.ordered import (
    Span,
    Sum,
    window_by_time,
    with_window_aggregates,
)
from crankline.session import materialize
from crankline.sources.table import DAY_COLUMN, with_day

# Service endpoints as (HTTP method, route) pairs.
INDEX = ("GET", "/")
RIDES_BY_DATE = ("GET", "/daily")
RIDE_BY_ID = ("GET", "/ride")
DELETE_RIDE = ("DELETE", "/ride")
RIDER_INFO = ("GET", "/rider")
ERASE_RIDER = ("DELETE", "/rider")
RIDER_RIDES = ("GET", "/rider/rides")

# Request date format: day-month-year.
DATE_PATTERN_UNANCHORED = "([0-9]{1,2})-([0-9]{1,2})-(?!0000)([0-9]{4})"
DATE_PATTERN = rf"\A{DATE_PATTERN_UNANCHORED}\z"

PROFILE_COLUMNS = (
    "user_id",
    "name",
    "gender",
    "age",
    "height_cm",
    "weight_kg",
    "address",
    "email_address",
)


def matches_endpoint(endpoint: tuple[str, str]) -> Column:
    method, route = endpoint
    return (col("http_method") == method) & (col("route") == route)


def requested_date() -> Column:
    """Parse `date_text`, defaulting to the date of the request if absent. Malformed dates return null."""
    date_text = col("date_text")
    parsed_date = regexp_replace(date_text, DATE_PATTERN, "$3-$2-$1").try_cast("date")
    return when(date_text.isNull(), clock.to_date(col("requested_at"))).when(
        date_text.rlike(DATE_PATTERN), parsed_date
    )


def parse_date(text: str) -> date:
    if not (match := re.fullmatch(DATE_PATTERN_UNANCHORED, text)):
        raise ValueError(f"{text!r} is no date of the form DD-MM-YYYY.")
    return date(*map(int, reversed(match.groups())))


def get_rides_by_date(requests: DataFrame, rides: DataFrame) -> DataFrame:
    """Return the rides that start on any requested date, ordered by date and `ride_id`."""
    dates = requests.filter(matches_endpoint(RIDES_BY_DATE)).select(
        requested_date().alias(DAY_COLUMN)
    )
    rides_in_range = with_day(rides, "start_time").filter(
        key_range_filter(dates, DAY_COLUMN)
    )
    # Safe to broadcast at any request volume: there are fewer than four million possible dates.
    matched_rides = rides_in_range.join(
        broadcast(dates.distinct()), DAY_COLUMN, "left_semi"
    )
    return matched_rides.select(
        col(DAY_COLUMN).alias("ride_date"), *schemas.RIDES.names
    ).orderBy("ride_date", "ride_id", "user_id")


def get_rides_by_id(requests: DataFrame, rides: DataFrame) -> DataFrame:
    """Join each single-ride request to that ride's rows."""
    ride_requests = requests.filter(matches_endpoint(RIDE_BY_ID)).select(
        "request_id", "ride_id"
    )
    return ride_requests.join(rides, "ride_id").select(
        "request_id", *schemas.RIDES.names
    )


def rider_rides(requests: DataFrame, rides: DataFrame) -> DataFrame:
    """Return the rides of every rider whose history was requested."""
    return semi_join(rides, requests.filter(matches_endpoint(RIDER_RIDES)), "user_id")


def compute_ride_totals(rides: DataFrame) -> DataFrame:
    return rides.groupBy("user_id").agg(
        count("*").alias("number_of_rides"),
        F.round(avg("avg_heart_rate_bpm")).cast("int").alias("avg_heart_rate_bpm"),
    )


def with_ride_totals(riders: DataFrame, totals: DataFrame) -> DataFrame:
    return skew_aware_join(riders.select(*PROFILE_COLUMNS), totals, "user_id")


def get_rider_info(
    requests: DataFrame, riders: DataFrame, rides: DataFrame
) -> DataFrame:
    """Return the profile, ride count and average heart rate of each requested rider who has rides."""
    return with_ride_totals(
        riders,
        semi_join(
            compute_ride_totals(rides),
            requests.filter(matches_endpoint(RIDER_INFO)),
            "user_id",
        ),
    )


def get_ride_deletions(requests: DataFrame) -> DataFrame:
    """Return the delete request count and earliest delete request for each ride. Supports streaming input."""
    first_request = F.min(struct("requested_at", "request_id"))
    return (
        requests.filter(matches_endpoint(DELETE_RIDE) & col("ride_id").isNotNull())
        .groupBy("ride_id")
        .agg(
            count("*").alias("requests"),
            first_request["request_id"].alias("first_request_id"),
            first_request["requested_at"].alias("first_requested_at"),
        )
    )


def _entity_key(kind: str, entity_id: Column) -> Column:
    return struct(lit(kind).alias("kind"), entity_id.cast("bigint").alias("id"))


def _count_rows_by_deletion(requests: DataFrame, rides: DataFrame) -> DataFrame:
    """Count ride rows by entity (ride, rider or date) and by the request that deletes them, if any."""
    entity_keys = array(
        _entity_key("ride", col("ride_id")),
        _entity_key("rider", col("user_id")),
        _entity_key("date", unix_date(clock.to_date(col("start_time")))),
    )
    return (
        skew_aware_join(rides, get_ride_deletions(requests), "ride_id", "left")
        .select(
            inline(entity_keys),
            col("first_requested_at").alias("requested_at"),
            col("first_request_id").alias("request_id"),
        )
        .groupBy("kind", "id", "requested_at", "request_id")
        .agg(count("*").alias("rows"))
    )


def replay_requests(
    requests: DataFrame, rides: DataFrame, riders: DataFrame
) -> DataFrame:
    """Replay the log in order, applying deletions, and return each request's status and response row count.

    A request sees its entity's rows that are never deleted, plus those deleted by itself or by a later
    request. The latter is a reverse cumulative sum, so no row-by-row processing is needed.
    """
    entity_key = (
        when(
            matches_endpoint(RIDE_BY_ID) | matches_endpoint(DELETE_RIDE),
            _entity_key("ride", col("ride_id")),
        )
        .when(
            matches_endpoint(RIDER_INFO) | matches_endpoint(RIDER_RIDES),
            _entity_key("rider", col("user_id")),
        )
        .when(
            matches_endpoint(RIDES_BY_DATE),
            _entity_key("date", unix_date(requested_date())),
        )
    )
    keyed_requests = materialize(
        requests.withColumn("subject", entity_key).select(
            *requests.columns, "subject.*"
        )
    )
    entity_requests = keyed_requests.filter(col("id").isNotNull()).select(
        "kind",
        "id",
        "requested_at",
        "request_id",
        matches_endpoint(RIDER_INFO).alias("wants_profile"),
    )

    row_counts = materialize(_count_rows_by_deletion(keyed_requests, rides))
    is_deleted = col("request_id").isNotNull()
    # `rows` is null for requests, so a delete request sorts before the deletion it causes.
    timeline = with_window_aggregates(
        entity_requests.unionByName(
            row_counts.filter(is_deleted), allowMissingColumns=True
        ),
        window_by_time(("kind", "id"), "requested_at", "request_id", "rows"),
        deleted_later=Sum(col("rows"), Span.AFTER),
    )
    profiles = riders.select(
        lit("rider").alias("kind"), col("user_id").alias("id"), lit(1).alias("profiles")
    )
    retained_counts = (
        row_counts.filter(~is_deleted)
        .unionByName(profiles, allowMissingColumns=True)
        .groupBy("kind", "id")
        .agg(F.sum("rows").alias("never_deleted"), count("profiles").alias("profiles"))
    )
    visible_count = zeroifnull("never_deleted") + zeroifnull("deleted_later")
    response_size = when(
        col("wants_profile") & (visible_count > 0), zeroifnull("profiles")
    ).otherwise(visible_count)
    responses = skew_aware_join(
        timeline.filter(col("rows").isNull()), retained_counts, ["kind", "id"], "left"
    ).select("request_id", lit("ok").alias("status"), response_size.alias("row_count"))

    status = (
        when(matches_endpoint(INDEX), "ok")
        .when(col("kind").isNotNull(), "bad_request")
        .otherwise("unsupported")
    )
    other_requests = keyed_requests.filter(col("id").isNull())
    return responses.unionByName(
        other_requests.select(
            "request_id",
            status.alias("status"),
            when(matches_endpoint(INDEX), 0).alias("row_count"),
        )
    )
