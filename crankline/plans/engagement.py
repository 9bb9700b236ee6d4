"""Rider engagement metrics: personal bests, streaks, training load, retention and activation.

Windows partitioned only by rider run over one row per day or week, so partition size is bounded by
the date range, even for a heavily shared account.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from crankline.functions import clock, energy, rider
from crankline.operators import ranks
from crankline.operators.decay import DecayedSum, with_decayed_sums
from crankline.operators.joins import skew_aware_join
from crankline.operators.ordered import Max, Span, Sum, with_window_aggregates
from crankline.plans.quality import MAX_RIDE_DURATION
from crankline.plans.riders import get_max_per_rider
from crankline.plans.rides import window_by_rider_and_start, deduplicate_rides

LEADERBOARD_SIZE = 10
# The time constants of the two training loads, in days.
TRAINING_LOAD_DAYS = {"acute_load": 7, "chronic_load": 42}
ACTIVE_WINDOW_DAYS = (1, 7, 28)
# A HyperLogLog (HLL) sketch with 2**14 registers uses 16 KB and has a relative error of about 0.8%.
SKETCH_PRECISION = 14


def _get_energy_per_ride(rides: DataFrame) -> DataFrame:
    return deduplicate_rides(rides, ["user_id", "ride_id"], "total_power_kilojoules")


def build_weekly_leaderboard(
    rides: DataFrame, riders: DataFrame, top_n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top riders by total energy for each week and age group."""
    weekly_totals = (
        _get_energy_per_ride(rides)
        .groupBy(clock.start_of_week(col("start_time")).alias("week_start"), "user_id")
        .agg(
            count("*").alias("ride_count"),
            (F.sum(energy.to_hundredths()) / 100).alias("kilojoules"),
        )
    )
    age_bins = (
        get_max_per_rider(riders, "age")
        .select("user_id", rider.age_bin(col("age")).alias("age_bin"))
        .dropna()
    )
    # Spark applies the limit on `place` in each task before the shuffle, so no group is shuffled in full.
    rank_window = Window.partitionBy("week_start", "age_bin").orderBy(
        desc("kilojoules"), "user_id"
    )
    return (
        weekly_totals.join(age_bins, "user_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("week_start", "age_bin", "place", "user_id", "ride_count", "kilojoules")
    )


def personal_bests(rides: DataFrame) -> DataFrame:
    """Return the rides on which a rider set a new personal best for energy."""
    kilojoules = col("kilojoules")
    previous_best = col("previous_best")
    history = with_window_aggregates(
        _get_energy_per_ride(rides).withColumnRenamed(
            "total_power_kilojoules", "kilojoules"
        ),
        window_by_rider_and_start(),
        previous_best=Max(kilojoules, Span.BEFORE),
        ride_number=Sum(lit(1)),
    )
    return history.filter(previous_best.isNull() | (kilojoules > previous_best))


def compute_streaks(rides: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each rider's longest streak of active days and the streak that includes the last day before `as_of`."""
    past_rides = rides.filter(col("start_time") < clock.timestamp_lit(as_of))
    active_days = past_rides.select(
        "user_id", clock.to_date(col("start_time")).alias("day")
    ).distinct()
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    streak_id = unix_date("day") - row_number().over(
        Window.partitionBy("user_id").orderBy("day")
    )
    streaks = (
        active_days.withColumn("run", streak_id)
        .groupBy("user_id", "run")
        .agg(
            count("*").cast("int").alias("length"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
    )
    is_current = col("last") == lit((as_of - timedelta(microseconds=1)).date())
    return streaks.groupBy("user_id").agg(
        F.sum("length").cast("int").alias("active_days"),
        F.max("length").alias("longest_streak"),
        min_by("first", struct(-col("length"), "first")).alias("longest_start"),
        F.max(when(is_current, col("length")).otherwise(0)).alias("current_streak"),
    )


def compute_training_load(rides: DataFrame) -> DataFrame:
    """Compute each rider's acute and chronic load at the end of every active day. Loads decay on rest days."""
    daily_energy = (
        _get_energy_per_ride(rides)
        .groupBy("user_id", clock.to_date(col("start_time")).alias("ride_date"))
        .agg((F.sum(energy.to_hundredths()) / 100).alias("kilojoules"))
        .withColumn("day_no", unix_date("ride_date"))
    )
    loads = {
        name: DecayedSum(col("kilojoules") / days, 1 - 1 / days)
        for name, days in TRAINING_LOAD_DAYS.items()
    }
    return with_decayed_sums(daily_energy, "user_id", "day_no", **loads).drop("day_no")


def compute_cohort_retention(rides: DataFrame, as_of: datetime) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each rider's first ride."""
    start = col("start_time")
    is_valid = (start < clock.timestamp_lit(as_of)) & (
        clock.micros_between(start, col("end_time")) <= MAX_RIDE_DURATION
    )
    active_weeks = (
        rides.filter(is_valid)
        .select("user_id", clock.start_of_week(start).alias("week"))
        .distinct()
    )
    cohort_activity = (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_riders"))
    )
    # Every member is active in the cohort's first week, so the maximum weekly count is the cohort size.
    cohorts = cohort_activity.withColumn(
        "cohort_size", F.max("active_riders").over(Window.partitionBy("cohort_week"))
    )
    return cohorts.withColumn("retention", col("active_riders") / col("cohort_size"))


def compute_activation_by_source(riders: DataFrame, rides: DataFrame) -> DataFrame:
    """Compute account activation counts and the median time to first ride for each acquisition channel."""
    source = col("original_source")
    created_at = col("account.account_created")
    earliest_record = F.min(
        struct(
            "account_created", source.isNull().alias("lacks_source"), source, "user_id"
        )
    )
    accounts = (
        riders.dropna(subset=["user_id", "account_created"])
        .groupBy("user_id")
        .agg(earliest_record.alias("account"))
    )
    rides_since_signup = skew_aware_join(rides, accounts, "user_id").filter(
        col("start_time") >= created_at
    )
    activation_delays = (
        rides_since_signup.select("account", "start_time")
        .unionByName(accounts.select("account"), allowMissingColumns=True)
        .groupBy("account")
        .agg(clock.micros_between(created_at, F.min("start_time")).alias("wait"))
        # Wrap the source in a struct so that a null source is still a valid join key.
        .select(struct("account.original_source").alias("channel"), "wait")
    )
    return (
        ranks.rank_distinct_values(
            activation_delays, "channel", "wait", block_width=clock.HOUR
        )
        .groupBy("channel.original_source")
        .agg(
            F.sum("copies").alias("accounts"),
            F.max("ranked").alias("activated"),
            F.sum(when(col("wait") <= clock.WEEK, col("copies")).otherwise(0)).alias(
                "activated_in_week"
            ),
            (ranks.median("wait") / clock.HOUR).alias("median_wait_hours"),
        )
    )


def estimate_active_riders(rides: DataFrame) -> DataFrame:
    """Estimate distinct riders over each trailing window in `ACTIVE_WINDOW_DAYS`, for every day with rides.

    Rides are scanned once to build one HLL sketch per day. Longer windows are unions of the daily sketches.
    """
    daily_sketches = rides.groupBy(clock.to_date(col("start_time")).alias("day")).agg(
        count("*").alias("rows"),
        hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch"),
    )
    days_ago = col("days_ago")
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(days_ago < days, col("sketch")), True)
        ).alias(f"riders_{days}d")
        for days in ACTIVE_WINDOW_DAYS
    ]
    return (
        daily_sketches.withColumn(
            "days_ago", explode(sequence(lit(0), lit(max(ACTIVE_WINDOW_DAYS) - 1)))
        )
        .groupBy(date_add("day", days_ago).alias("ride_date"))
        .agg(F.sum(when(days_ago == 0, col("rows"))).alias("ride_rows"), *estimates)
        .dropna(subset="ride_rows")
    )
