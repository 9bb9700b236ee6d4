"""Segment rides into warm-up, work, recovery and pause phases."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnan,
    lit,
    log1p,
    rint,
    try_divide,
    when,
)

from crankline.functions import line
from crankline.models import fitting
from crankline.operators.ordered import (
    Max,
    Nearest,
    Span,
    Sum,
    window_by_offset,
    with_run_numbers,
    with_window_aggregates,
)
from crankline.plans.parsing import extract_staged_fields
from crankline.session import run_concurrently, materialize

_MEASURES = ("power", "rpm", "heart_rate")
# Effort signals in order of preference. Drive is cadence times resistance.
_EFFORT_SIGNALS = ("power", "drive", "heart_rate")
# Effort is binned into a log-scale histogram before clustering, with this many bins per unit.
_BINS_PER_UNIT = 200


def detect_workout_phases(staged: DataFrame) -> DataFrame:
    """Return one row per phase of each ride. Every telemetry line belongs to exactly one phase.

    A ride is first split into stretches wherever the resistance changes or pedalling stops or starts.
    A stretch's effort is its mean power relative to the ride's mean, falling back to cadence times
    resistance and then to heart rate. K-means (k=2) over the whole fleet separates low from high
    effort. High effort is labelled `work`; anything else is `warm_up` before the first work phase and
    `recovery` after it. Stretches without pedalling are labelled `pause`.
    """
    stretches = materialize(_with_effort(materialize(_segment_rides(staged))))
    high_effort_flags = run_concurrently(
        staged.sparkSession,
        *[partial(_is_high_effort, stretches, signal) for signal in _EFFORT_SIGNALS],
    )

    is_pause = col("pedalling").eqNullSafe(False)
    is_work = ~is_pause & coalesce(*high_effort_flags, lit(False))
    phase = (
        when(is_pause, "pause")
        .when(is_work, "work")
        .when(col("has_worked"), "recovery")
        .otherwise("warm_up")
    )
    labelled = materialize(
        with_window_aggregates(
            stretches, window_by_offset("ride_id"), has_worked=Max(is_work)
        ).withColumn("phase", phase)
    )
    means = [
        try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(f"mean_{name}")
        for name in _MEASURES
    ]
    return (
        with_run_numbers(labelled, window_by_offset("ride_id"), "phase_no", "phase")
        .groupBy("ride_id", "phase_no", "phase")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("readings").alias("readings"),
            *means,
        )
    )


def _is_high_effort(stretches: DataFrame, sign: str) -> Column:
    """Return whether the effort signal `sign` falls in the higher of its two clusters, or null where it is missing."""
    effort = col(f"{sign}_effort")
    histogram = (
        stretches.filter(effort.isNotNull())
        .groupBy(effort)
        .agg(F.sum("readings").alias("weight"))
    )
    centroids = fitting.fit_kmeans(histogram, [effort], col("weight"), count=2, runs=2)
    return when(
        effort.isNotNull(),
        fitting.nearest_centroid([effort], centroids) == len(centroids) - 1,
    )


def _segment_rides(staged: DataFrame) -> DataFrame:
    lines = extract_staged_fields(
        staged.filter(line.is_ride() | line.is_telemetry()),
        line.is_telemetry(),
        when(line.is_ride(), line.resistance()).alias("resistance"),
        line.power(),
        line.rpm(),
        line.heart_rate(),
    ).withColumn("pedalling", when(col("is_telemetry"), col("rpm") > 0))
    numbered = with_run_numbers(
        lines, window_by_offset("ride_id"), "stretch", "resistance", "pedalling"
    )
    return (
        with_window_aggregates(
            numbered, window_by_offset("ride_id"), setting=Nearest(col("resistance"))
        )
        .withColumn("drive", col("rpm").cast("double") * col("setting"))
        .filter("is_telemetry")
        .groupBy("ride_id", "stretch")
        .agg(
            F.min("msg_offset").alias("msg_offset"),
            F.max("msg_offset").alias("last_offset"),
            count("*").alias("readings"),
            F.max("pedalling").alias("pedalling"),
            *[F.sum(name).alias(f"{name}_sum") for name in (*_MEASURES, "drive")],
            *[count(name).alias(f"{name}_count") for name in (*_MEASURES, "drive")],
        )
    )


def _with_effort(stretches: DataFrame) -> DataFrame:
    is_moving = ~col("pedalling").eqNullSafe(False)
    stat_cols = [
        f"{signal}_{stat}" for signal in _EFFORT_SIGNALS for stat in ("sum", "count")
    ]
    ride_totals = {
        f"ride_{name}": Sum(when(is_moving, col(name)), Span.WHOLE)
        for name in stat_cols
    }

    def compute_effort(sign: str) -> Column:
        stretch_mean, ride_mean = (
            try_divide(f"{prefix}{sign}_sum", f"{prefix}{sign}_count")
            for prefix in ("", "ride_")
        )
        binned = (
            rint(log1p(try_divide(stretch_mean, ride_mean)) * _BINS_PER_UNIT)
            / _BINS_PER_UNIT
        )
        return when(is_moving & ~isnan(binned), binned).alias(f"{sign}_effort")

    return with_window_aggregates(
        stretches, window_by_offset("ride_id"), **ride_totals
    ).select(*stretches.columns, *map(compute_effort, _EFFORT_SIGNALS))
