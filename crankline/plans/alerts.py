"""Classify heart rate readings against the healthy range of the rider signed in on each bike.

A sign-in replaces the bike's entire rider record, even if it is malformed, and stays active after a ride ends.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    format_string,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from crankline.functions import clock, line, rider
from crankline.operators.ordered import (
    Max,
    Nearest,
    Sequence,
    window_by_offset,
    block_id,
    with_window_aggregates,
)
from crankline.operators.throttle import throttle
from crankline.plans import parsing, staging

COOLDOWN = clock.MINUTE
CONTACT_FIELDS = ("name", "email_address")


def sign_in(*extra_fields: str) -> Column:
    """Return a struct of `msg_offset` and the rider `record` for sign-in lines, and null otherwise."""
    record = rider.record(["user_id", "date_of_birth", *extra_fields])
    return when(line.is_sign_in(), struct("msg_offset", record)).alias("sign_in")


def pulse_lines(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Extract heart rate readings and sign-ins from `messages` without deduplicating. Supports streaming input."""
    relevant_lines = parsing.extract_message_lines(messages).filter(
        line.log_contains("hrt = ") | line.is_sign_in()
    )
    return relevant_lines.select(
        "bike_id",
        "msg_offset",
        "received_at",
        line.heart_rate(),
        sign_in(*extra_fields),
    )


def classify_readings(lines: DataFrame, as_of: date | None) -> DataFrame:
    """Enrich deduplicated lines with the active sign-in, its rider, and the `direction` of abnormal readings."""
    age = rider.age_on(col("sign_in.record.date_of_birth"), as_of)
    return with_window_aggregates(
        lines, window_by_offset("bike_id"), sign_in=Nearest(col("sign_in"))
    ).withColumns(
        {
            "sign_in_offset": col("sign_in.msg_offset"),
            "user_id": col("sign_in.record.user_id"),
            "age": age,
            "direction": when(
                col("sign_in").isNotNull(),
                rider.heart_rate_abnormality(col("heart_rate"), age),
            ),
        }
    )


def _get_classified_readings(messages: DataFrame, as_of: date) -> DataFrame:
    return classify_readings(pulse_lines(messages).distinct(), as_of).filter(
        col("heart_rate").isNotNull()
    )


def readings_with_rider(messages: DataFrame, as_of: date) -> DataFrame:
    """Return each reading with its signed-in rider and alert classification (`verdict`)."""
    verdict = when(col("sign_in").isNull(), "no_rider").otherwise(
        coalesce("direction", lit("normal"))
    )
    return _get_classified_readings(messages, as_of).select(
        "bike_id",
        "msg_offset",
        "heart_rate",
        "sign_in_offset",
        "user_id",
        "age",
        verdict.alias("verdict"),
    )


def build_alerts(lines: DataFrame, as_of: date | None) -> DataFrame:
    """Build one ready-to-send alert per abnormal reading. Expects `pulse_lines` output with `CONTACT_FIELDS`."""
    name = col("sign_in.record.name")
    upper_limit = rider.upper_limit(col("age"))
    upper_limit_text = coalesce(
        concat(lit("to "), upper_limit.cast("string")), lit("or more")
    )
    message = format_string(
        "%s, your heart rate was %d bpm. A healthy rate for you is %d %s. Please consider getting medical help.",
        coalesce(name, lit("Rider")),
        "heart_rate",
        lit(rider.MIN_HEART_RATE),
        upper_limit_text,
    )
    abnormal_readings = classify_readings(lines, as_of).filter(
        col("direction").isNotNull()
    )
    return abnormal_readings.select(
        "bike_id",
        "msg_offset",
        "user_id",
        name.alias("name"),
        col("sign_in.record.email_address").alias("recipient"),
        "age",
        "heart_rate",
        lit(rider.MIN_HEART_RATE).alias("lower_limit"),
        upper_limit.alias("upper_limit"),
        message.alias("message"),
    )


def build_throttled_alerts(
    lines: DataFrame,
    as_of: date | None,
    cooldown: int = COOLDOWN,
    previous_alerts: DataFrame | None = None,
) -> DataFrame:
    """Build alerts, rate-limited to one per sign-in every `cooldown` microseconds.

    `previous_alerts` holds the latest alerts from earlier lines. They are returned with `skipped_after` updated.
    """
    abnormal_readings = classify_readings(lines, as_of).filter(
        col("direction").isNotNull()
    )
    candidates = abnormal_readings.select(
        "bike_id",
        "sign_in_offset",
        "msg_offset",
        "received_at",
        "user_id",
        "heart_rate",
    )
    if previous_alerts is not None:
        candidates = candidates.unionByName(previous_alerts, allowMissingColumns=True)
    throttled = throttle(
        candidates,
        window_by_offset("bike_id", "sign_in_offset"),
        "received_at",
        cooldown,
    )
    return throttled.withColumnRenamed("skipped_before", "suppressed_before")


def preaggregate_lines(lines: DataFrame, as_of: date | None) -> DataFrame:
    """Collapse deduplicated lines guaranteed to share a ride and classification into one row with a `line_count`.

    Lines are grouped within a block, from one marker or sign-in to the next. `heart_rate` is set to null for
    normal readings, except before the block's first sign-in, where the rider is not yet known.
    """
    heart_rate = col("heart_rate")
    is_sign_in = col("sign_in").isNotNull()
    age = rider.age_on(col("sign_in.record.date_of_birth"), as_of)
    segmented_lines = with_window_aggregates(
        lines.withColumn("block", block_id("msg_offset")),
        Sequence(("bike_id", "block"), ("msg_offset",)),
        stretch=Max(when(staging.is_marker() | is_sign_in, col("msg_offset"))),
        rider=Nearest(when(is_sign_in, struct(age.alias("age")))),
    )
    may_alert = (
        col("rider").isNull()
        | rider.heart_rate_abnormality(heart_rate, col("rider.age")).isNotNull()
    )
    return (
        segmented_lines.withColumn("heart_rate", when(may_alert, heart_rate))
        .groupBy("bike_id", "block", "stretch", "is_end", "sign_in", "heart_rate")
        .agg(
            F.min("msg_offset").alias("msg_offset"),
            F.sum("starts").alias("starts"),
            count("*").alias("line_count"),
        )
        .drop("block", "stretch")
    )


def summarize_ride_alerts(finished_lines: DataFrame) -> DataFrame:
    """Count alerts per ride.

    Expects lines processed by `preaggregate_lines`, `classify_readings` and `staging.filter_finished_lines`.
    """
    direction = col("direction")
    line_count = col("line_count")
    partial_counts = (
        finished_lines.filter(~col("is_end"))
        .groupBy("bike_id", "end_offset")
        .agg(
            F.max("starts_so_far").alias("ride_no"),
            F.sum(line_count).alias("line_count"),
            F.sum(when(direction == "low", line_count).otherwise(0)).alias(
                "low_alerts"
            ),
            F.sum(when(direction == "high", line_count).otherwise(0)).alias(
                "high_alerts"
            ),
            F.min(when(direction.isNotNull(), col("msg_offset"))).alias(
                "first_alert_offset"
            ),
        )
    )
    return partial_counts.groupBy("bike_id", "ride_no").agg(
        *[
            F.sum(name).alias(name)
            for name in ("line_count", "low_alerts", "high_alerts")
        ],
        F.min("first_alert_offset").alias("first_alert_offset"),
    )


def find_abnormal_episodes(messages: DataFrame, as_of: date) -> DataFrame:
    """Find runs of consecutive abnormal readings with the same direction and sign-in."""
    direction = col("direction")
    is_low = col("direction") == "low"
    # Identify each run by the offset of the last preceding reading with a different direction.
    readings = with_window_aggregates(
        _get_classified_readings(messages, as_of),
        window_by_offset("bike_id"),
        last_not_low=Max(when(~direction.eqNullSafe("low"), col("msg_offset"))),
        last_not_high=Max(when(~direction.eqNullSafe("high"), col("msg_offset"))),
    )
    run_id = when(is_low, col("last_not_low")).otherwise(col("last_not_high"))
    episodes = (
        readings.filter(direction.isNotNull())
        .groupBy("bike_id", "sign_in_offset", "user_id", "direction", run_id)
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            min_by("received_at", "msg_offset").alias("started_at"),
            count("*").alias("readings"),
            when(is_low, F.min("heart_rate"))
            .otherwise(F.max("heart_rate"))
            .alias("extreme_heart_rate"),
        )
    )
    return episodes.select(
        "bike_id",
        "first_offset",
        "last_offset",
        "user_id",
        "direction",
        "started_at",
        "readings",
        "extreme_heart_rate",
    )


def compute_alert_rates_by_age(messages: DataFrame, as_of: date) -> DataFrame:
    """Compute alert counts and the alert rate for each age group."""
    rider_counts = (
        _get_classified_readings(messages, as_of)
        .groupBy(rider.age_bin(col("age")).alias("age_bin"), "user_id")
        .agg(
            count("*").alias("readings"),
            count_if(col("direction") == "low").alias("low_alerts"),
            count_if(col("direction") == "high").alias("high_alerts"),
        )
        .filter(col("age_bin").isNotNull())
    )
    all_age_bins = messages.sparkSession.range(1).select(
        explode(rider.age_bin_labels_array()).alias("age_bin")
    )
    alert_count = col("low_alerts") + col("high_alerts")
    return (
        rider_counts.unionByName(all_age_bins, allowMissingColumns=True)
        .groupBy("age_bin")
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("readings", "low_alerts", "high_alerts")
            ],
            count(when(alert_count > 0, col("user_id"))).alias("alerted_riders"),
            (F.sum(alert_count) / F.sum("readings")).alias("alert_rate"),
        )
    )


def get_current_rides(messages: DataFrame, as_of: date | None) -> DataFrame:
    """Return the live dashboard row for each bike. Supports streaming input, with one row of state per bike.

    Each field takes the value with the highest offset, so duplicates and arrival order do not affect the result.
    """

    def latest_value(value_col: str, required_col: str) -> Column:
        return max_by(
            value_col, when(col(required_col).isNotNull(), col("msg_offset"))
        ).alias(value_col)

    parsed_lines = parsing.extract_message_lines(messages).select(
        "bike_id",
        "msg_offset",
        when(
            line.is_sign_in(), rider.record(["name", "gender", "date_of_birth"])
        ).alias("rider"),
        when(line.is_ride(), line.duration_secs()).alias("duration_secs"),
        when(line.is_telemetry(), line.hrt()).alias("heart_rate"),
    )
    latest_per_bike = parsed_lines.groupBy("bike_id").agg(
        latest_value("rider", "rider.name"),
        latest_value("duration_secs", "duration_secs"),
        latest_value("heart_rate", "heart_rate"),
    )
    age = rider.age_on(col("rider.date_of_birth"), as_of)
    heart_rate = col("heart_rate")
    is_abnormal = rider.heart_rate_abnormality(heart_rate, zeroifnull(age)).isNotNull()
    return latest_per_bike.select(
        "bike_id",
        "rider.name",
        "rider.gender",
        age.alias("age"),
        "duration_secs",
        "heart_rate",
        rider.upper_limit(zeroifnull(age)).alias("upper_limit"),
        when(is_abnormal, "danger")
        .when(heart_rate.isNotNull(), "success")
        .alias("status"),
    )
