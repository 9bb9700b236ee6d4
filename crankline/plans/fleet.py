"""Fleet metrics: bike usage and the resulting load on live services."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    min_by,
    nullif,
    sequence,
    struct,
    try_divide,
    when,
    window,
)

from crankline.functions import clock, energy, envelope, line, rider
from crankline.operators.barrier import with_optimizer_barrier
from crankline.operators.joins import skew_aware_join
from crankline.plans import parsing
from crankline.plans.engagement import SKETCH_PRECISION
from crankline.plans.quality import MAX_RIDE_DURATION
from crankline.plans.rides import deduplicate_rides

# A bike is a heavy hitter if it sends at least 1 / HEAVY_HITTER_DIVISOR of the topic's messages.
HEAVY_HITTER_DIVISOR = 1_000
# A bike's session ends when it is inactive for longer than this.
SESSION_GAP = 300 * clock.SECOND
ACTIVITY_WINDOW = "12 hours"
MINUTE_PART_KEYS = ("bike_id", "minute_start", "part")
MINUTE_MEASURES = ("heart_rate", "rpm", "power")
MINUTE_SUM_COLUMNS = (
    "readings",
    "dropouts",
    *[f"{name}_{suffix}" for suffix in ("sum", "count") for name in MINUTE_MEASURES],
)


def compute_daily_usage(messages: DataFrame) -> DataFrame:
    """Compute daily usage and heart rate sensor health for each bike."""
    lines = parsing.extract_message_fields(
        parsing.decode_payloads(messages),
        clock.to_date(col("received_at")).alias("usage_date"),
        line.is_start(),
        when(line.is_sign_in(), rider.user_id()).alias("user_id"),
        when(line.is_telemetry(), line.hrt()).alias("hrt"),
        line.power(),
    )
    return lines.groupBy("bike_id", "usage_date").agg(
        count("*").alias("messages"),
        count_if("is_start").alias("rides_started"),
        count_distinct("user_id").alias("riders"),
        count("hrt").alias("pulse_readings"),
        avg((col("hrt") == 0).cast("int")).alias("dropout_share"),
        energy.to_kilojoules(F.sum(energy.to_power_units(col("power")))).alias(
            "kilojoules"
        ),
    )


def find_heavy_hitter_bikes(messages: DataFrame) -> DataFrame:
    """Return the bikes whose share of the topic's messages meets the heavy-hitter threshold.

    Counting one column with map-side combining is as cheap as a frequent-items sketch and avoids a
    single-task merge, so the reported estimates are exact counts.
    """
    counts = messages.groupBy("bike_id").agg(count("*").alias("estimated_deliveries"))
    with_total = counts.withColumn(
        "total_deliveries", messages.select(count("*")).scalar()
    )
    return with_total.filter(
        col("estimated_deliveries") * HEAVY_HITTER_DIVISOR >= col("total_deliveries")
    )


def compute_peak_concurrency(rides: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent rides per hour.

    Rides are split at hour boundaries so that each hour can be processed independently. The running
    count then covers one row per distinct timestamp within a single hour.
    """
    start = col("start")
    end = col("end")
    hour = col("hour")
    intervals = deduplicate_rides(rides, ["ride_id"], "end_time").select(
        clock.to_micros(col("start_time")).alias("start"),
        clock.to_micros(col("end_time")).alias("end"),
    )
    hours = sequence(
        clock.floor_div(start, clock.HOUR), clock.floor_div(end, clock.HOUR)
    )
    hour_start = hour * clock.HOUR
    events = array(
        struct(
            greatest(start, hour_start).alias("at"),
            lit(1).alias("change"),
            (start >= hour_start).alias("is_start"),
        ),
        struct(
            least(end, hour_start + clock.HOUR).alias("at"),
            lit(-1).alias("change"),
            lit(False).alias("is_start"),
        ),
    )
    concurrency = (
        intervals.filter((end - start).between(1, MAX_RIDE_DURATION))
        .withColumn("hour", explode(hours))
        .select("hour", inline(events))
        .groupBy("hour", "at")
        .agg(F.sum("change").alias("change"), count_if("is_start").alias("started"))
        .withColumn(
            "riding", F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
        )
    )
    peak_at = min_by("at", struct(-col("riding"), "at"))
    return (
        concurrency.filter(col("started") > 0)
        .groupBy("hour")
        .agg(
            F.sum("started").alias("rides_started"),
            F.max("riding").alias("peak_rides"),
            peak_at.alias("at"),
        )
        .select(
            clock.from_micros(hour_start).alias("hour_start"),
            "rides_started",
            "peak_rides",
            clock.from_micros(col("at")).alias("peak_at"),
        )
    )


def extract_minute_readings(messages: DataFrame) -> DataFrame:
    """Extract each telemetry message's contribution to the per-minute totals.

    `minute` is based on event time from the bike's clock. Supports streaming input.
    """
    candidates = messages.filter(
        envelope.may_contain(col("payload"), line.TELEMETRY_MARKER)
    )
    telemetry = parsing.extract_message_lines(candidates).filter(line.is_telemetry())
    minute = clock.floor_div(clock.to_micros(line.line_time()), clock.MINUTE).alias(
        "minute"
    )
    readings = with_optimizer_barrier(
        telemetry.select(
            "bike_id", "msg_offset", minute, line.hrt(), line.rpm(), line.power()
        )
    )
    return (
        readings.dropna(subset="minute")
        .withColumn("heart_rate", nullif("hrt", lit(0)))
        .select(
            "bike_id",
            "msg_offset",
            "minute",
            lit(1).alias("readings"),
            (col("hrt") == 0).alias("dropouts"),
            col("heart_rate").alias("max_heart_rate"),
            *[col(name).alias(f"{name}_sum") for name in MINUTE_MEASURES],
            *[col(name).isNotNull().alias(f"{name}_count") for name in MINUTE_MEASURES],
        )
    )


def compute_bike_minute_metrics(totals: DataFrame) -> DataFrame:
    """Compute metrics per bike and minute from aggregated `extract_minute_readings` output."""
    mean_heart_rate, mean_rpm, mean_power = (
        try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(f"mean_{name}")
        for name in MINUTE_MEASURES
    )
    return totals.groupBy("bike_id", "minute_start").agg(
        F.sum("readings").alias("readings"),
        F.sum("dropouts").alias("dropouts"),
        mean_heart_rate,
        F.max("max_heart_rate").alias("max_heart_rate"),
        mean_rpm,
        mean_power,
    )


def estimate_hourly_activity(messages: DataFrame) -> DataFrame:
    """Estimate distinct bikes and riders per hour. For streaming input, the state is two HLL sketches per hour."""
    activity = parsing.decode_payloads(messages).select(
        clock.floor_time(col("received_at"), clock.HOUR).alias("hour_start"),
        "bike_id",
        when(line.is_sign_in(), rider.user_id()).alias("user_id"),
    )
    return activity.groupBy("hour_start").agg(
        hll_sketch_estimate(hll_sketch_agg("bike_id", SKETCH_PRECISION)).alias(
            "active_bikes"
        ),
        hll_sketch_estimate(hll_sketch_agg("user_id", SKETCH_PRECISION)).alias(
            "active_riders"
        ),
    )


def aggregate_by_rider_hour(ride_changes: DataFrame) -> DataFrame:
    """Aggregate `ride_count` and energy (`hundredths`) by rider and hour. A `sign` of -1 retracts a ride."""
    hour = clock.floor_time(col("start_time"), clock.HOUR).alias("hour")
    return ride_changes.groupBy("user_id", hour).agg(
        F.sum("sign").alias("ride_count"),
        F.sum(col("sign") * energy.to_hundredths()).alias("hundredths"),
    )


def aggregate_activity_windows(
    hourly_totals: DataFrame, riders: DataFrame
) -> DataFrame:
    """Roll up `aggregate_by_rider_hour` output by gender into sliding windows that start every hour on the hour."""
    genders = (
        riders.dropna(subset="gender")
        .groupBy("user_id", "gender")
        .agg(count("*").alias("rider_rows"))
    )
    metric_cols = ("ride_count", "hundredths")
    return (
        skew_aware_join(hourly_totals, genders, "user_id")
        .groupBy("hour", "gender")
        .agg(
            *[F.sum(col(name) * col("rider_rows")).alias(name) for name in metric_cols]
        )
        .groupBy(
            window("hour", ACTIVITY_WINDOW, "1 hour")["start"].alias("window_start"),
            "gender",
        )
        .agg(*[F.sum(name).alias(name) for name in metric_cols])
    )


def build_partial_sessions(heartbeats: DataFrame) -> DataFrame:
    """Aggregate deduplicated messages (`received_at`, `is_start`) into partial sessions.

    Each one covers a time bucket that is too short to contain a session gap.
    """
    time_bucket = clock.floor_div(
        clock.to_micros(col("received_at")), SESSION_GAP
    ).alias("slot")
    return (
        heartbeats.groupBy("bike_id", time_bucket)
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("messages"),
            count_if("is_start").alias("rides_started"),
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge partial and existing sessions that overlap or are within `SESSION_GAP` of each other.

    A bike has at most one of each per five minutes regardless of message volume, so a standard window is enough.
    """
    bike_window = Window.partitionBy("bike_id").orderBy("first_at")
    previous_end = F.max("last_at").over(
        bike_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "follows_gap",
            clock.micros_between(previous_end, col("first_at")) > SESSION_GAP,
        )
        .withColumn("session", count_if("follows_gap").over(bike_window))
        .groupBy("bike_id", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *[F.sum(name).alias(name) for name in ("messages", "rides_started")],
        )
        .drop("session")
    )


def flag_inactive_sessions(bike_sessions: DataFrame, as_of: datetime) -> DataFrame:
    """Flag sessions that have been inactive for longer than `SESSION_GAP` at `as_of`."""
    idle_micros = clock.micros_between(col("last_at"), clock.timestamp_lit(as_of))
    return bike_sessions.withColumn("is_silent", idle_micros > SESSION_GAP)
