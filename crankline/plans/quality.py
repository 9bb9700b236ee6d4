"""Data quality checks for the message feed and the loaded tables, which do not enforce constraints."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    explode,
    forall,
    least,
    struct,
    when,
    zeroifnull,
)

from crankline import schemas
from crankline.functions import clock, line
from crankline.operators import ranks
from crankline.operators.joins import semi_join, skew_aware_join
from crankline.operators.ordered import (
    Max,
    Nearest,
    Span,
    window_by_offset,
    with_window_aggregates,
)
from crankline.plans import parsing
from crankline.plans import rides as ride_plans

# Latency target for alerting a rider to an abnormal heart rate.
ALERT_TARGET_MS = 15_000
# Longer durations indicate a faulty clock.
MAX_RIDE_DURATION = clock.DAY
ENERGY_TOLERANCE_KJ = 0.005


def message_gaps(messages: DataFrame) -> DataFrame:
    """Find each bike's missing offset ranges, with the arrival times of the adjacent messages."""
    with_previous = with_window_aggregates(
        parsing.extract_message_fields(messages, "received_at"),
        window_by_offset("bike_id"),
        previous=Nearest(col("msg_offset"), Span.BEFORE),
        before_at=Nearest(col("received_at"), Span.BEFORE),
    )
    first_missing = col("previous") + 1
    last_missing = col("msg_offset") - 1
    return with_previous.filter(first_missing < col("msg_offset")).select(
        "bike_id",
        first_missing.alias("first_missing"),
        last_missing.alias("last_missing"),
        (last_missing - first_missing + 1).alias("missing_count"),
        "before_at",
        col("received_at").alias("after_at"),
    )


def feed_delay_by_hour(messages: DataFrame) -> DataFrame:
    """Compute hourly telemetry latency from event time to broker arrival, with exact percentiles."""
    telemetry = parsing.extract_message_lines(messages).filter(line.is_telemetry())
    timestamps = parsing.extract_message_fields(
        telemetry, "received_at", line.line_time()
    ).dropna(subset="line_time")
    delay_micros = clock.micros_between(col("line_time"), col("received_at"))
    delays = timestamps.select(
        clock.floor_time(col("received_at"), clock.HOUR).alias("hour_start"),
        clock.floor_div(delay_micros, clock.MILLISECOND).alias("delay"),
    )
    return (
        ranks.rank_distinct_values(delays, "hour_start", "delay", block_width=60_000)
        .groupBy("hour_start")
        .agg(
            F.sum("copies").alias("readings"),
            F.sum(
                when(col("delay") > ALERT_TARGET_MS, col("copies")).otherwise(0)
            ).alias("over_target"),
            F.sum(when(col("delay") < 0, col("copies")).otherwise(0)).alias(
                "clock_ahead"
            ),
            ranks.percentile("delay", 50).alias("median_delay_ms"),
            ranks.percentile("delay", 99).alias("p99_delay_ms"),
            F.max("delay").alias("max_delay_ms"),
        )
    )


def reconcile_rides(staged: DataFrame, rides: DataFrame) -> DataFrame:
    """Reconcile staged rides with stored rides. The status is missing, unexpected, matches or differs."""
    expected = ride_plans.from_staged(staged).select(
        "ride_id", "user_id", struct(*schemas.RIDE_METRICS.names).alias("expected")
    )
    energy_column = "total_power_kilojoules"
    exact_match_columns = [
        name for name in schemas.RIDE_METRICS.names if name != energy_column
    ]
    # All stored rows match if the min and max do, so rerun duplicates can be aggregated before the join.
    stored = (
        semi_join(rides, staged, "ride_id")
        .groupBy("ride_id", "user_id")
        .agg(
            count("*").alias("stored_rows"),
            array(
                F.min(struct(*exact_match_columns)), F.max(struct(*exact_match_columns))
            ).alias("figures"),
            array(F.min(energy_column), F.max(energy_column)).alias("energies"),
        )
    )
    expected_metrics = col("expected")
    metrics_match = forall(
        "figures", lambda metrics: metrics == expected_metrics.dropFields(energy_column)
    )
    energy_matches = forall(
        "energies",
        lambda value: F.abs(value - expected_metrics[energy_column])
        < ENERGY_TOLERANCE_KJ,
    )
    status = (
        when(col("stored_rows").isNull(), "missing")
        .when(expected_metrics.isNull(), "unexpected")
        .when(metrics_match & energy_matches, "matches")
        .otherwise("differs")
    )
    return expected.join(stored, ["ride_id", "user_id"], "full").select(
        "ride_id",
        "user_id",
        zeroifnull("stored_rows").alias("stored_rows"),
        status.alias("status"),
    )


def audit(rides: DataFrame, riders: DataFrame, as_of: datetime) -> DataFrame:
    """Find data quality problems that would distort reports, returning one row per ride, rider and problem."""
    duration_micros = clock.micros_between(col("start_time"), col("end_time"))
    ride_stats = (
        rides.groupBy(*schemas.RIDES.names)
        .count()
        .groupBy("ride_id", "user_id")
        .agg(
            F.max("count").alias("most_copies"),
            count("*").alias("variants"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            bool_and(duration_micros.between(0, MAX_RIDE_DURATION)).alias(
                "spans_sound"
            ),
        )
    )
    shared_flags = rides.groupBy("ride_id").agg(
        (F.min("user_id") < F.max("user_id")).alias("is_shared")
    )
    accounts = riders.groupBy("user_id").agg(
        count("*").alias("rider_rows"), F.min("account_created").alias("signed_up")
    )
    checks = {
        "repeated": col("most_copies") > 1,
        "conflicting": col("variants") > 1,
        "shared_ride": col("is_shared"),
        "unknown_rider": col("rider_rows").isNull(),
        "repeated_rider": col("rider_rows") > 1,
        "future_start": col("last_start") > clock.timestamp_lit(as_of),
        "bad_span": ~col("spans_sound"),
        "before_signup": col("first_start") < col("signed_up"),
    }
    problems = explode(
        array(*[when(condition, problem) for problem, condition in checks.items()])
    )
    joined = skew_aware_join(
        skew_aware_join(
            ride_stats, shared_flags.filter("is_shared"), "ride_id", "left"
        ),
        accounts,
        "user_id",
        "left",
    )
    return joined.select("ride_id", "user_id", problems.alias("problem")).dropna(
        subset="problem"
    )


def overlapping_rides(rides: DataFrame) -> DataFrame:
    """Find rides that overlap an earlier ride on the same account, which indicates account sharing."""
    start = col("start_time")
    end = col("end_time")
    intervals = ride_plans.deduplicate_rides(rides, ["user_id", "ride_id"], "end_time")
    with_busy_until = with_window_aggregates(
        intervals.filter(
            clock.micros_between(start, end).between(0, MAX_RIDE_DURATION)
        ),
        ride_plans.window_by_rider_and_start(),
        busy_until=Max(end, Span.BEFORE),
    )
    overlap_secs = clock.floor_div(
        clock.micros_between(start, least(end, "busy_until")), clock.SECOND
    )
    return with_busy_until.filter(start < col("busy_until")).select(
        "user_id",
        "ride_id",
        "start_time",
        "busy_until",
        overlap_secs.alias("overlap_secs"),
    )
