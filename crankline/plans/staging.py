"""Sessionize each bike's log lines into rides.

An end marker stages all pending lines before it. The ride number is the bike's cumulative count of start
markers at that point. As a result, lines before the first start are dropped, two starts without an end
merge under the later number, lines between rides belong to the next ride, and open rides are not staged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from crankline.functions import energy, line, rider
from crankline.operators.joins import broadcast_if_small
from crankline.operators.ordered import (
    Max,
    Min,
    Sequence,
    Span,
    Sum,
    window_by_offset,
    block_id,
    with_window_aggregates,
)
from crankline.plans import parsing
from crankline.session import materialize


def marks() -> list[Column]:
    """Return the `starts` and `is_end` marker columns required by the functions in this module.

    `starts` is a count rather than a flag, so a streaming job can summarize a bike's history in one row.
    """
    return [line.is_start().cast("bigint").alias("starts"), line.is_end()]


def is_marker() -> Column:
    return (col("starts") > 0) | col("is_end")


def aggregate_segments(
    lines: DataFrame, group_cols: list[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate lines with `agg_exprs`, grouped by marker-delimited segment and `group_cols`.

    All lines in a segment have the same staging outcome, so the aggregated rows can replace them
    downstream. Segments can safely be split, so finding them takes one sort and no data from other blocks.

    Each block's lines are collected into a set, bounded by the block size, which deduplicates them
    before the only shuffle.
    """
    line_struct = struct(*lines.drop("bike_id").columns)
    block_window = Span.SO_FAR.window(Sequence(("bike_id", "block"), ("msg_offset",)))
    last_marker_offset = F.max(when(is_marker(), col("msg_offset"))).over(block_window)
    return (
        lines.groupBy("bike_id", block_id("msg_offset").alias("block"))
        .agg(collect_set(line_struct).alias("lines"))
        .select("bike_id", "block", inline("lines"))
        .withColumn("stretch", last_marker_offset)
        .groupBy("bike_id", "block", "stretch", "is_end", *group_cols)
        .agg(
            F.min("msg_offset").alias("msg_offset"),
            F.sum("starts").alias("starts"),
            *agg_exprs,
        )
        .drop("block", "stretch")
    )


def _value_at_next_end(column: str) -> Min:
    return Min(when(col("is_end"), col(column)), Span.FROM_HERE)


def _with_ride_boundaries(lines: DataFrame) -> DataFrame:
    return with_window_aggregates(
        lines,
        window_by_offset("bike_id"),
        starts_so_far=Sum(col("starts")),
        end_offset=_value_at_next_end("msg_offset"),
    )


def _is_finished() -> Column:
    return (col("starts_so_far") > 0) & col("end_offset").isNotNull()


def filter_finished_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of finished rides, including end markers, with each ride's `end_offset`."""
    return _with_ride_boundaries(lines).filter(_is_finished())


def assign_ride_numbers(lines: DataFrame) -> DataFrame:
    """Return the lines of finished rides with `ride_no`, computed in a second pass over the same shuffle."""
    with_start_counts = with_window_aggregates(
        lines, window_by_offset("bike_id"), starts_so_far=Sum(col("starts"))
    )
    end_marker_aggs = {
        "end_offset": _value_at_next_end("msg_offset"),
        "ride_no": _value_at_next_end("starts_so_far"),
    }
    return with_window_aggregates(
        with_start_counts, window_by_offset("bike_id"), **end_marker_aggs
    ).filter(_is_finished())


def build_notices(finished_lines: DataFrame) -> DataFrame:
    """Build one ride-close notice per end marker, giving the loader the number of lines staged."""
    return finished_lines.groupBy("bike_id", col("end_offset").alias("msg_offset")).agg(
        F.max(when(col("is_end"), col("received_at"))).alias("closed_at"),
        F.max("starts_so_far").alias("ride_no"),
        count_if(~col("is_end")).alias("number_of_rows"),
    )


def build_notices_from_messages(messages: DataFrame) -> DataFrame:
    """Build ride-close notices from archived messages."""
    return build_notices(
        filter_finished_lines(
            parsing.extract_message_fields(
                parsing.extract_message_lines(messages), "received_at", *marks()
            )
        )
    )


def open_ride_fields() -> list[Column | str]:
    """Return the input columns required by `to_open_ride_partials`."""
    return [
        "received_at",
        *marks(),
        rider.user_id(),
        line.duration_secs(),
        line.heart_rate(),
        line.power(),
    ]


def to_open_ride_partials(lines: DataFrame) -> DataFrame:
    """Convert each line to a single-line partial aggregate of the open-ride metrics."""
    return lines.select(
        *("bike_id", "msg_offset", "starts", "is_end", "user_id", "duration_secs"),
        col("msg_offset").alias("first_offset"),
        lit(1).cast("bigint").alias("line_count"),
        col("heart_rate").alias("max_heart_rate"),
        energy.to_kilojoules(energy.to_power_units(col("power"))).alias("kilojoules"),
        col("received_at").alias("last_heard_at"),
    )


def aggregate_open_rides(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into running metrics for each bike's open (started but not ended) ride."""
    offset = col("msg_offset")
    with_boundaries = with_window_aggregates(
        partials,
        window_by_offset("bike_id"),
        starts_so_far=Sum(col("starts")),
        last_start=Max(when(col("starts") > 0, offset)),
        final_end=Max(when(col("is_end"), offset), Span.WHOLE),
    )
    is_open = coalesce(
        col("last_start") > col("final_end"), col("last_start").isNotNull()
    )
    return (
        with_boundaries.filter(is_open)
        .groupBy("bike_id")
        .agg(
            F.max("starts_so_far").alias("ride_no"),
            F.min("first_offset").alias("first_offset"),
            F.sum("line_count").alias("line_count"),
            max_by("user_id", when(col("user_id").isNotNull(), offset)).alias(
                "user_id"
            ),
            F.max("duration_secs").alias("duration_secs"),
            F.max("max_heart_rate").alias("max_heart_rate"),
            energy.to_kilojoules(
                F.sum(energy.to_power_units(col("kilojoules") * 1_000))
            ).alias("kilojoules"),
            F.max("last_heard_at").alias("last_heard_at"),
        )
    )


def message_accounting(messages: DataFrame) -> DataFrame:
    """Count each bike's delivered messages by outcome: staged, waiting, or dropped (by reason)."""
    deduplicated = (
        parsing.decode_payloads(messages)
        .groupBy("bike_id", "msg_offset", *marks())
        .agg(count("*").alias("deliveries"))
    )
    outcome_conditions = {
        "no_line": col("is_end").isNull(),
        "before_first_start": col("starts_so_far") == 0,
        "end_markers": col("is_end"),
        "staged": col("end_offset").isNotNull(),
        "waiting": lit(True),
    }
    first_matching_outcome = coalesce(
        *[when(condition, outcome) for outcome, condition in outcome_conditions.items()]
    )
    return (
        _with_ride_boundaries(deduplicated)
        .withColumn("fate", first_matching_outcome)
        .groupBy("bike_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum(col("deliveries") - 1).alias("redelivered"),
            *[
                count_if(col("fate") == outcome).alias(outcome)
                for outcome in outcome_conditions
            ],
        )
    )


def get_latest_ride_ids(staged: DataFrame) -> DataFrame:
    """Return the highest staged `ride_id` for each bike."""
    return staged.groupBy("bike_id").agg(F.max("ride_id").alias("ride_id"))


def get_latest_ride_lines(staged: DataFrame) -> DataFrame:
    """Return the staged rows of each bike's latest ride."""
    latest_ids = materialize(get_latest_ride_ids(staged).select("ride_id"))
    return staged.join(broadcast_if_small(latest_ids), "ride_id", "left_semi")


def get_resume_points(staged: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each bike's staging resume point: its latest staged ride and last staged offset."""
    rides = staged.groupBy("bike_id", "ride_id").agg(
        count_distinct("msg_offset").alias("lines"),
        F.max("msg_offset").alias("last_offset"),
    )
    return (
        rides.unionByName(messages.select("bike_id"), allowMissingColumns=True)
        .groupBy("bike_id")
        .agg(
            count("ride_id").alias("staged_rides"),
            coalesce(F.max("ride_id"), lit(0)).alias("last_ride_id"),
            coalesce(max_by("lines", "ride_id"), lit(0)).alias("last_ride_lines"),
            F.max("last_offset").alias("last_offset"),
        )
    )


def plan_pruning(staged: DataFrame, rides: DataFrame) -> DataFrame:
    """Return the pruning `action` and current row count for each staged ride."""
    loaded_ids = rides.groupBy("ride_id").agg(lit(True).alias("is_loaded"))
    latest_ids = (
        get_latest_ride_ids(staged).groupBy("ride_id").agg(lit(True).alias("is_latest"))
    )
    action = when(col("is_loaded").isNull(), "kept_unloaded").when(
        col("is_latest"), "kept_latest"
    )
    return (
        staged.groupBy("ride_id")
        .agg(count("*").alias("rows_before"))
        .join(loaded_ids, "ride_id", "left")
        .join(latest_ids, "ride_id", "left")
        .select("ride_id", action.otherwise("pruned").alias("action"), "rows_before")
    )
