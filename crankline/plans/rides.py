"""Aggregate log lines into per-ride metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, struct, try_divide, when

from crankline import schemas
from crankline.functions import clock, energy, line, rider
from crankline.operators import ordered
from crankline.operators.barrier import with_optimizer_barrier
from crankline.operators.joins import skew_aware_join
from crankline.operators.ordered import (
    WindowAggregate,
    Max,
    Min,
    Span,
    Sum,
    window_by_offset,
    with_window_aggregates,
)
from crankline.plans import parsing, staging
from crankline.session import materialize

# Maps each field required to load a ride to the aggregate column that is null when the field is missing.
_REQUIRED_COLUMNS = {
    "rider": "user_id",
    "time": "first_time",
    "duration": "longest_duration",
    "heart_rate": "heart_rate_sum",
    "resistance": "resistance_sum",
    "rpm": "rpm_sum",
}


def _reading_columns() -> list[Column]:
    """Return the log line fields used to compute ride metrics."""
    return [
        line.line_time(),
        line.duration_secs(),
        line.resistance(),
        line.heart_rate(),
        line.rpm(),
        line.power(),
    ]


def _ride_aggregates() -> dict[str, WindowAggregate]:
    """Return aggregates over `_reading_columns`. Partial results can be merged into whole-ride results."""
    aggregates = {
        "line_count": Sum(lit(1), Span.WHOLE),
        "first_time": Min(col("line_time"), Span.WHOLE),
        "last_time": Max(col("line_time"), Span.WHOLE),
        "longest_duration": Max(col("duration_secs"), Span.WHOLE),
        "highest_heart_rate": Max(col("heart_rate"), Span.WHOLE),
        "lowest_heart_rate": Min(col("heart_rate"), Span.WHOLE),
        "power_units": Sum(energy.to_power_units(col("power")), Span.WHOLE),
    }
    for field in ("heart_rate", "resistance", "rpm"):
        aggregates[f"{field}_sum"] = Sum(col(field), Span.WHOLE)
        aggregates[f"{field}_count"] = Sum(
            col(field).isNotNull().cast("int"), Span.WHOLE
        )
    return aggregates


def _aggregate_columns() -> list[Column]:
    return [agg.aggregate().alias(name) for name, agg in _ride_aggregates().items()]


def _merged() -> list[Column]:
    return [
        type(agg)(col(name)).aggregate().alias(name)
        for name, agg in _ride_aggregates().items()
    ]


def _metric_columns() -> list[Column]:
    def truncated_mean(field: str) -> Column:
        return try_divide(f"{field}_sum", f"{field}_count").cast("int")

    return [
        clock.round_to_second(col("first_time")).alias("start_time"),
        clock.round_to_second(col("last_time")).alias("end_time"),
        clock.format_duration(col("longest_duration")).alias("total_duration"),
        col("highest_heart_rate").alias("max_heart_rate_bpm"),
        col("lowest_heart_rate").alias("min_heart_rate_bpm"),
        truncated_mean("heart_rate").alias("avg_heart_rate_bpm"),
        truncated_mean("resistance").alias("avg_resistance"),
        truncated_mean("rpm").alias("avg_rpm"),
        energy.to_rounded_kilojoules(col("power_units")).alias(
            "total_power_kilojoules"
        ),
    ]


def _rows(partial_aggregates: DataFrame, *ride_keys: str) -> DataFrame:
    """Return one row per complete ride and rider, each with the whole ride's metrics and `line_count`.

    `partial_aggregates` holds materialized aggregates by `user_id` within each ride. Metrics and riders are
    both derived from it, so the lines are scanned once and a ride's riders are never collected in one task.
    """
    metrics = (
        partial_aggregates.groupBy(*ride_keys)
        .agg(*_merged())
        .select(*ride_keys, *_metric_columns(), "line_count")
    )
    return skew_aware_join(
        partial_aggregates.select(*ride_keys, "user_id").dropna().distinct(),
        metrics,
        ride_keys,
    ).dropna()


def from_distinct_lines(lines: DataFrame) -> DataFrame:
    """Build rides table rows from staged lines that are already deduplicated."""
    return _from_fields(lines.select("ride_id", rider.user_id(), *_reading_columns()))


def from_staged(staged: DataFrame) -> DataFrame:
    """Deduplicate staged lines and build rides table rows from them."""
    return _from_fields(
        parsing.extract_staged_fields(staged, rider.user_id(), *_reading_columns())
    )


def _from_fields(parsed_lines: DataFrame) -> DataFrame:
    partial_aggregates = materialize(
        parsed_lines.groupBy("ride_id", "user_id").agg(*_aggregate_columns())
    )
    return _rows(partial_aggregates, "ride_id").select(*schemas.RIDES.names)


def preaggregate_finished_rides(messages: DataFrame, **extra_keys: Column) -> DataFrame:
    """Pre-aggregate raw messages to a few rows per finished ride, also grouping by the sparse `extra_keys`."""
    fields = [
        rider.user_id(),
        *_reading_columns(),
        *[field.alias(name) for name, field in extra_keys.items()],
    ]
    lines = with_optimizer_barrier(
        parsing.extract_message_lines(messages).select(
            "bike_id", "msg_offset", *staging.marks(), *fields
        )
    )
    partial_aggregates = staging.assign_ride_numbers(
        staging.aggregate_segments(
            lines, ["user_id", *extra_keys], *_aggregate_columns()
        )
    )
    return materialize(partial_aggregates.filter(~col("is_end")))


def from_partial_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates into ride rows, identifying rides by `bike_id` and `ride_no`."""
    return _rows(partial_aggregates, "bike_id", "ride_no")


def compute_ride_metrics_per_line(staged: DataFrame) -> DataFrame:
    """Return each line's heart rate and power with its ride-level metrics, including for incomplete rides."""
    with_aggregates = with_window_aggregates(
        parsing.extract_staged_fields(staged, *_reading_columns()),
        window_by_offset("ride_id"),
        **_ride_aggregates(),
    )
    return with_aggregates.select(
        "ride_id", "msg_offset", "heart_rate", "power", *_metric_columns()
    )


def find_rejected_rides(staged: DataFrame) -> DataFrame:
    """Find staged rides that cannot be loaded and list their missing required fields."""
    lines = parsing.extract_staged_fields(staged, rider.user_id(), *_reading_columns())
    aggregates = lines.groupBy("ride_id").agg(
        F.max("user_id").alias("user_id"), *_aggregate_columns()
    )
    missing_fields = concat_ws(
        ",",
        *[
            when(col(column).isNull(), field)
            for field, column in _REQUIRED_COLUMNS.items()
        ],
    )
    return aggregates.select(
        "ride_id", missing_fields.alias("missing"), "line_count"
    ).filter(col("missing") != "")


def deduplicate_rides(
    rides: DataFrame, keys: Sequence[str], *max_columns: str
) -> DataFrame:
    """Merge rerun duplicates by `keys`, keeping the earliest start and the maximum of each of `max_columns`."""
    return rides.groupBy(*keys).agg(
        F.min("start_time").alias("start_time"),
        *[F.max(name).alias(name) for name in max_columns],
    )


def window_by_rider_and_start() -> ordered.Sequence:
    """Return a window partitioned by rider and ordered by ride start time."""
    return ordered.window_by_time(("user_id",), "start_time", "ride_id")


def compacted(rides: DataFrame) -> DataFrame:
    """Keep the row with the latest `end_time` per ride and rider, adding its date and duration in seconds."""
    sort_columns = [
        "end_time",
        *(name for name in schemas.RIDE_METRICS.names if name != "end_time"),
    ]
    deduplicated = rides.groupBy("ride_id", "user_id").agg(
        F.max(struct(*sort_columns)).alias("kept"), count("*").alias("source_rows")
    )
    return deduplicated.select("ride_id", "user_id", "kept.*", "source_rows").select(
        *schemas.RIDES.names,
        "source_rows",
        clock.to_date(col("start_time")).alias("ride_date"),
        clock.parse_duration(col("total_duration")).alias("duration_secs"),
    )
