"""Per-ride workout metrics and time series derived from staged log lines."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    nullif,
    percentile_approx,
    pmod,
    try_divide,
    when,
    zeroifnull,
)

from crankline.functions import clock, energy, line, rider
from crankline.operators.decay import DecayedSum, with_decayed_sums
from crankline.operators.ordered import (
    Farthest,
    WindowAggregate,
    Max,
    Min,
    Nearest,
    Sequence,
    Span,
    Sum,
    window_by_offset,
    with_window_aggregates,
)
from crankline.plans.parsing import extract_staged_fields

# A longer gap between two readings is treated as a pause or clock jump, not riding time.
MAX_READING_DURATION = 30 * clock.SECOND
# Lower bounds of training zones 1 to 5, as percentages of maximum heart rate.
ZONE_LOWER_BOUNDS = (50, 60, 70, 80, 90)
VALID_AGE_RANGE = (1, 120)
EFFORT_WINDOWS_SECS = (10, 60, 300)
EMA_ALPHA = 0.2
HEART_RATE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _extract_telemetry(staged: DataFrame, *fields: Column) -> DataFrame:
    return extract_staged_fields(staged.filter(line.is_telemetry()), *fields)


def _line_time_micros() -> Column:
    return clock.to_micros(line.line_time()).alias("at")


def _telemetry_time() -> Column:
    return when(line.is_telemetry(), _line_time_micros()).alias("at")


def _next_timestamp() -> WindowAggregate:
    return Nearest(col("at"), Span.AFTER)


def _reading_duration() -> Column:
    """Return the microseconds from `at` to `next_at`, or 0 if the gap is null or out of range."""
    gap = col("next_at") - col("at")
    return when(gap.between(0, MAX_READING_DURATION), gap).otherwise(0)


def _get_heart_rates_with_age(
    staged: DataFrame, as_of: date, *fields: Column, **window_aggs: WindowAggregate
) -> DataFrame:
    """Return heart rate readings with `age`, taken from the ride's first rider record with a birth date."""
    lines = extract_staged_fields(
        staged.filter(line.is_telemetry() | line.log_contains(rider.RECORD_MARKER)),
        line.is_telemetry(),
        line.heart_rate(),
        rider.record_field("date_of_birth"),
        *fields,
    )
    with_birth_date = with_window_aggregates(
        lines,
        window_by_offset("ride_id"),
        born=Farthest(col("date_of_birth"), Span.WHOLE),
        **window_aggs,
    )
    readings = with_birth_date.filter("is_telemetry").dropna(
        subset=["heart_rate", "born"]
    )
    return readings.withColumn("age", rider.age_on(col("born"), as_of))


def build_samples(staged: DataFrame) -> DataFrame:
    """Return telemetry readings with forward-filled duration, resistance and user ID."""
    lines = extract_staged_fields(
        staged,
        line.is_telemetry(),
        when(line.is_telemetry(), line.line_time()).alias("sample_time"),
        line.heart_rate(),
        line.rpm(),
        line.power(),
        when(line.is_ride(), line.duration_secs()).alias("duration_secs"),
        when(line.is_ride(), line.resistance()).alias("resistance"),
        rider.user_id(),
    )
    forward_fills = {
        name: Nearest(col(name)) for name in ("duration_secs", "resistance", "user_id")
    }
    return (
        with_window_aggregates(lines, window_by_offset("ride_id"), **forward_fills)
        .filter("is_telemetry")
        .drop("is_telemetry")
    )


def compute_minute_curves(staged: DataFrame) -> DataFrame:
    """Aggregate heart rate, cadence, resistance and power by ride and elapsed minute, for charting."""
    lines = extract_staged_fields(
        staged.filter(line.is_ride() | line.is_telemetry()),
        _line_time_micros(),
        line.heart_rate(),
        line.rpm(),
        line.resistance(),
        line.power(),
    )
    with_start_time = with_window_aggregates(
        lines, window_by_offset("ride_id"), first_at=Min(col("at"), Span.WHOLE)
    )
    return (
        with_start_time.withColumn(
            "minute_no", clock.floor_div(col("at") - col("first_at"), clock.MINUTE)
        )
        .dropna(subset="minute_no")
        .groupBy("ride_id", "minute_no")
        .agg(
            count("*").alias("line_count"),
            avg("heart_rate").alias("mean_heart_rate"),
            F.max("heart_rate").alias("max_heart_rate"),
            *[
                avg(field).alias(f"mean_{field}")
                for field in ("rpm", "resistance", "power")
            ],
        )
    )


def heart_rate_zones(staged: DataFrame, as_of: date) -> DataFrame:
    """Compute the time spent in each training zone per ride."""
    readings = _get_heart_rates_with_age(
        staged, as_of, _telemetry_time(), next_at=_next_timestamp()
    )
    scaled_heart_rate = col("heart_rate").cast("bigint") * 100
    max_heart_rate = rider.upper_limit(col("age"))
    zone = sum(
        (scaled_heart_rate >= max_heart_rate * lower_bound).cast("int")
        for lower_bound in ZONE_LOWER_BOUNDS
    )
    return (
        readings.filter(col("at").isNotNull() & col("age").between(*VALID_AGE_RANGE))
        .groupBy("ride_id", zone.alias("zone_no"))
        .agg(
            count("*").alias("readings"),
            (F.sum(_reading_duration()) / clock.SECOND).alias("zone_secs"),
        )
    )


def ride_energy(staged: DataFrame) -> DataFrame:
    """Compute each ride's energy as power integrated over time, and as a sum assuming 1 Hz sampling."""
    lines = extract_staged_fields(staged, _telemetry_time(), line.power())
    power = col("power")
    duration = _reading_duration()
    return (
        with_window_aggregates(
            lines, window_by_offset("ride_id"), next_at=_next_timestamp()
        )
        .groupBy("ride_id")
        .agg(
            (
                F.sum(when(power.isNotNull(), duration).otherwise(0)) / clock.SECOND
            ).alias("covered_secs"),
            (zeroifnull(F.sum(power * duration)) / clock.SECOND / 1_000).alias(
                "energy_kilojoules"
            ),
            energy.to_kilojoules(F.sum(energy.to_power_units(power))).alias(
                "summed_kilojoules"
            ),
        )
    )


def best_power_efforts(staged: DataFrame) -> DataFrame:
    """Find each ride's highest rolling mean power for each window size in `EFFORT_WINDOWS_SECS`.

    Time is bucketed by window size, so each window is a suffix of one bucket plus a prefix of the next.
    Both are running sums. Nothing is subtracted, so an outlier affects only the windows that contain it.
    """
    timestamp = col("at")
    window_size = col("window_secs").cast("bigint") * clock.SECOND
    power_by_timestamp = (
        _extract_telemetry(staged, _line_time_micros(), line.power())
        .dropna()
        .groupBy("ride_id", "at")
        .agg(
            F.sum(energy.to_power_units(col("power"))).alias("units"),
            count("*").alias("readings"),
        )
    )
    time_window = Sequence(
        ("ride_id",), ("at",), (clock.floor_div(timestamp, clock.HOUR),)
    )
    bucketed = (
        with_window_aggregates(
            power_by_timestamp, time_window, first_at=Min(timestamp, Span.WHOLE)
        )
        .withColumn("window_secs", explode(lit(list(EFFORT_WINDOWS_SECS))))
        .withColumn("is_carried", explode(lit([False, True])))
        .withColumn("phase", pmod(timestamp, window_size))
        .withColumn(
            "bucket",
            timestamp
            - col("phase")
            + when(col("is_carried"), window_size).otherwise(0),
        )
    )
    bucket_window = Window.partitionBy("ride_id", "window_secs", "bucket")
    is_carried = col("is_carried")

    def rolling_sum(column: str) -> Column:
        prefix_sum = F.sum(when(~is_carried, col(column))).over(
            bucket_window.orderBy("phase")
        )
        suffix_window = bucket_window.orderBy(desc("phase")).rangeBetween(
            Window.unboundedPreceding, -1
        )
        return prefix_sum + zeroifnull(
            F.sum(when(is_carried, col(column))).over(suffix_window)
        )

    efforts = bucketed.withColumn(
        "effort", rolling_sum("units") / rolling_sum("readings") / energy.UNITS_PER_WATT
    )
    complete_windows = efforts.filter(
        ~is_carried & (timestamp - col("first_at") >= window_size)
    )
    return complete_windows.groupBy("ride_id", "window_secs").agg(
        F.max("effort").alias("best_mean_power")
    )


def sensor_dropouts(staged: DataFrame) -> DataFrame:
    """Find runs of zero heart rate readings, with the nearest nonzero reading before and after each."""
    heart_rate = nullif("hrt", lit(0))
    lines = with_window_aggregates(
        _extract_telemetry(staged, line.hrt()),
        window_by_offset("ride_id"),
        last_pulse_offset=Max(when(heart_rate.isNotNull(), col("msg_offset"))),
        heart_rate_before=Nearest(heart_rate),
        heart_rate_after=Nearest(heart_rate, Span.FROM_HERE),
    )
    return (
        lines.filter(col("hrt") == 0)
        .groupBy("ride_id", "last_pulse_offset")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count("*").alias("readings"),
            F.max("heart_rate_before").alias("heart_rate_before"),
            F.max("heart_rate_after").alias("heart_rate_after"),
        )
        .drop("last_pulse_offset")
    )


def interpolate_heart_rate(staged: DataFrame) -> DataFrame:
    """Return each telemetry line's heart rate, filling dropouts by linear interpolation."""
    heart_rate = col("heart_rate")
    position = col("position")
    numbered = with_window_aggregates(
        _extract_telemetry(staged, line.heart_rate()),
        window_by_offset("ride_id"),
        position=Sum(lit(1)),
    )
    measured_position = when(heart_rate.isNotNull(), position)
    with_neighbors = with_window_aggregates(
        numbered,
        window_by_offset("ride_id"),
        from_position=Nearest(measured_position),
        from_pulse=Nearest(heart_rate),
        to_position=Nearest(measured_position, Span.FROM_HERE),
        to_pulse=Nearest(heart_rate, Span.FROM_HERE),
    )
    fraction = try_divide(
        position - col("from_position"), col("to_position") - col("from_position")
    )
    interpolated = col("from_pulse") + (col("to_pulse") - col("from_pulse")) * fraction
    origin = (
        when(heart_rate.isNotNull(), "measured")
        .when(interpolated.isNotNull(), "filled")
        .otherwise("unknown")
    )
    return with_neighbors.select(
        "ride_id",
        "msg_offset",
        coalesce(heart_rate.cast("double"), interpolated).alias("heart_rate"),
        origin.alias("origin"),
    )


def smoothed_heart_rate(staged: DataFrame) -> DataFrame:
    """Return heart rate readings with a per-ride exponential moving average, for spotting spikes."""
    heart_rate = col("heart_rate")
    numbered = with_window_aggregates(
        _extract_telemetry(staged, line.heart_rate()).dropna(),
        window_by_offset("ride_id"),
        position=Sum(lit(1)),
        lowest=Min(heart_rate),
        highest=Max(heart_rate),
    )
    weighted = heart_rate * when(col("position") == 1, 1.0).otherwise(EMA_ALPHA)
    with_ema = with_decayed_sums(
        numbered, "ride_id", "position", average=DecayedSum(weighted, 1 - EMA_ALPHA)
    )
    # Clamp the average so that floating-point error cannot push it outside the range of its inputs.
    smoothed = greatest("lowest", least("highest", "average"))
    return with_ema.select(
        "ride_id", "msg_offset", "heart_rate", smoothed.alias("smoothed")
    )


def estimate_heart_rate_percentiles(staged: DataFrame, as_of: date) -> DataFrame:
    """Estimate heart rate percentiles by age using mergeable quantile sketches."""
    readings = _get_heart_rates_with_age(staged, as_of)
    quantiles = percentile_approx(
        "heart_rate", list(HEART_RATE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return readings.groupBy("age").agg(
        count("*").alias("readings"),
        F.min("heart_rate").alias("lowest"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(HEART_RATE_QUANTILES)
        ],
        F.max("heart_rate").alias("highest"),
    )
