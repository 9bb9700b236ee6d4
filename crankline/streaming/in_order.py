"""Run order-dependent plans over a stream of per-bike log lines.

Each micro-batch's lines are appended exactly once to the job's archive, along with the per-bike state reports
from `memory`. A bike whose lines arrive in order resumes from a single row summarizing its prior state. A bike
is reprocessed only if it has a late line (an unseen offset below its highest offset): its lines are replayed
from the nearest boundary before that line, and the plan's results with and without the batch are diffed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    element_at,
    first,
    from_json,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crankline import schemas
from crankline.functions import envelope, line
from crankline.operators.barrier import with_optimizer_barrier
from crankline.operators.joins import MAX_BROADCAST_ROWS, anti_join
from crankline.plans import parsing
from crankline.session import run_concurrently, materialize
from crankline.sources.table import Table
from crankline.sources.versions import Batch
from crankline.streaming.memory import ReplayBoundary, track_seen_offsets
from crankline.streaming.runner import BatchHandler, Feed, drain

Transform = Callable[[DataFrame], DataFrame]

# Maps each marker column to the text a line must contain for that column to be set.
_MARKER_TEXTS = {
    "starts": line.START_MARKER,
    "is_end": line.END_MARKER,
    "sign_in": line.SIGN_IN_MARKER,
}


@dataclass(frozen=True)
class Step:
    """The rows to process for a batch. `before` holds the previous rows of reprocessed bikes, if there are any."""

    before: DataFrame | None
    after: DataFrame
    batch: Batch

    def map(self, transform: Transform) -> "Step":
        if self.before is None:
            return Step(None, transform(self.after), self.batch)
        results = run_concurrently(
            self.after.sparkSession,
            lambda: transform(self.before),
            lambda: transform(self.after),
        )
        return Step(*results, self.batch)

    def publish(self, table: Table) -> None:
        """Insert new rows into `table` and delete stale ones in a single commit."""
        if self.before is None:
            table.change(add=self.after, batch=self.batch)
            return
        row_struct = struct(*table.schema.names).alias("row")
        before = self.before.select(row_struct, lit(True).alias("held"))
        after = self.after.select(row_struct, lit(True).alias("holds"))
        diff = materialize(before.join(after, "row", "full")).select(
            "*", *[f"row.{name}" for name in table.key]
        )
        stale_rows = diff.filter(col("holds").isNull())
        if stale_rows.isEmpty():
            stale_rows = None
            rows_to_add = diff.filter(col("held").isNull())
        else:
            retained_rows = anti_join(diff.filter("held"), stale_rows, *table.key)
            rows_to_add = diff.filter("holds").join(retained_rows, "row", "left_anti")
        table.change(
            remove=stale_rows, add=rows_to_add.select("row.*"), batch=self.batch
        )


StepHandler = Callable[[Step], None]


def on_each_line(
    feed: Feed,
    parse: Transform,
    marker_exprs: list[Column],
    boundary: ReplayBoundary,
    handler: StepHandler,
) -> StreamingQuery:
    """Call `handler` with each batch's deduplicated new lines, replaying from a `boundary` for bikes with late data.

    `parse` converts messages to lines, and `marker_exprs` are the expressions it uses to derive `starts` and
    `is_end`, `sign_in`, or all three. Each bike also gets a prior-state row, flagged `is_past`. It carries the
    `starts` and `sign_in` of all earlier lines, if those columns exist, and its `continues` flag indicates whether
    the bike resumes from its previous batch.
    """
    return _start_query(
        feed, parse, marker_exprs, boundary, handler, waits_for_end=False
    )


def on_each_ride(
    feed: Feed,
    parse: Transform,
    marker_exprs: list[Column],
    handler: StepHandler,
    on_arrival: BatchHandler | None = None,
) -> StreamingQuery:
    """Like `on_each_line`, but buffer a ride's lines until it ends. `on_arrival` receives each batch as it arrives."""
    return _start_query(
        feed,
        parse,
        marker_exprs,
        ReplayBoundary.RIDE,
        handler,
        waits_for_end=True,
        on_arrival=on_arrival,
    )


def _start_query(
    feed: Feed,
    parse: Transform,
    marker_exprs: list[Column],
    boundary: ReplayBoundary,
    handler: StepHandler,
    waits_for_end: bool,
    on_arrival: BatchHandler | None = None,
) -> StreamingQuery:
    messages = feed.rows()
    lines = parse(messages)
    state_updates = track_seen_offsets(
        _extract_markers(messages, marker_exprs, lines.columns), boundary
    )
    state_updates = state_updates.select(
        "bike_id", array_min("fresh").alias("first_new"), "report"
    )
    combined = lines.unionByName(state_updates, allowMissingColumns=True)
    column_types = {
        column.name: column.dataType for column in combined.schema.toNullable()
    }
    archive = Table(
        feed.spark,
        f"{feed.state_dir}/archive",
        schemas.record(**column_types, batch=schemas.BIGINT),
    )
    is_line = col("msg_offset").isNotNull()

    def process_pending_bikes(archived_batch: DataFrame, batch: Batch) -> None:
        bikes = materialize(
            _get_pending_bikes(
                archived_batch.filter(~is_line), waits_for_end, batch.number
            )
        )
        bike_count, start_batch, any_revised = bikes.agg(
            count("*"), F.min("since"), bool_or("is_revised")
        ).first()
        if bike_count:
            candidate_rows = (
                archive.written_since(Batch(batch.writer, start_batch))
                if start_batch < batch.number
                else archived_batch
            )
            handler(
                _build_step(
                    candidate_rows.filter(is_line),
                    bikes,
                    bike_count,
                    any_revised,
                    lines.schema,
                    batch,
                )
            )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if archive.has_taken(batch):
            drain(batch_df)
            archived_batch = archive.written_since(batch).filter(
                col("batch") == batch.number
            )
        else:
            archived_batch = archive.append(
                batch_df.withColumn("batch", lit(batch.number)), batch
            )
        arrival_tasks = (
            [lambda: on_arrival(archived_batch.filter(is_line), batch)]
            if on_arrival
            else []
        )
        run_concurrently(
            feed.spark,
            lambda: process_pending_bikes(archived_batch, batch),
            *arrival_tasks,
        )

    return feed.start(combined, process_batch)


def _extract_markers(
    messages: DataFrame, marker_exprs: list[Column], columns: list[str]
) -> DataFrame:
    """Return each message's offset, with `mark` set for markers. Decode only payloads that may contain a marker."""
    payload = col("payload")
    marker_texts = [text for name, text in _MARKER_TEXTS.items() if name in columns]
    decoded = parsing.decode_payloads(
        messages.withColumn(
            "payload", when(envelope.may_contain(payload, *marker_texts), payload)
        )
    )
    defaults = (
        {"starts": lit(0), "is_end": lit(False)} if "starts" not in columns else {}
    )
    sign_in = (
        to_json("sign_in", schemas.JSON_OPTIONS)
        if "sign_in" in columns
        else lit(None).cast("string")
    )
    marker_fields = decoded.select("bike_id", "msg_offset", *marker_exprs).withColumns(
        defaults | {"sign_in": sign_in}
    )
    is_marker = (col("starts") > 0) | col("is_end") | col("sign_in").isNotNull()
    marker_struct = struct(
        col("msg_offset").alias("offset"), "starts", "is_end", "sign_in"
    )
    marker_json = when(is_marker, to_json(marker_struct, schemas.JSON_OPTIONS)).alias(
        "mark"
    )
    return with_optimizer_barrier(marker_fields, "bike_id", "msg_offset").select(
        "bike_id", "msg_offset", marker_json
    )


def _get_pending_bikes(
    state_updates: DataFrame, waits_for_end: bool, batch_number: int
) -> DataFrame:
    """Return the bikes to process, each with the `offset` and batch (`since`) to resume from and its prior state."""
    bikes = state_updates.groupBy("bike_id").agg(
        F.min("first_new").alias("first_new"), first("report", True).alias("report")
    )
    first_new = col("first_new")
    report = col("report")
    is_late = coalesce(first_new <= report.high, lit(False))
    continues = ~is_late & report.high.isNotNull() & lit(not waits_for_end)
    replay_point = element_at(
        F.filter(
            report.points, lambda p, i: (i == 0) | ~is_late | (p.sealed_at < first_new)
        ),
        -1,
    )

    def get_resume_value(latest_value: Column, field_name: str) -> Column:
        return when(continues, latest_value).otherwise(replay_point[field_name])

    return bikes.filter(
        first_new.isNotNull() & (is_late | report.has_end | lit(not waits_for_end))
    ).select(
        "bike_id",
        get_resume_value(report.high, "offset").alias("offset"),
        get_resume_value(lit(batch_number), "batch").alias("since"),
        get_resume_value(report.starts, "starts").alias("starts"),
        get_resume_value(report.sign_in, "sign_in").alias("sign_in"),
        continues.alias("continues"),
        (is_late | report.extends_ride & lit(waits_for_end)).alias("is_revised"),
    )


def _build_step(
    archived_lines: DataFrame,
    bikes: DataFrame,
    bike_count: int,
    any_revised: bool,
    schema: StructType,
    batch: Batch,
) -> Step:
    bounds = bikes.select("bike_id", "offset", "is_revised")
    bounds = broadcast(bounds) if bike_count <= MAX_BROADCAST_ROWS else bounds
    lines_in_range = archived_lines.join(bounds, "bike_id").filter(
        col("msg_offset") > col("offset")
    )
    distinct_lines = lines_in_range.groupBy(*schema.names, "is_revised").agg(
        (F.min("batch") < batch.number).alias("is_old")
    )
    rows = distinct_lines.withColumn("is_past", lit(False)).unionByName(
        _build_prior_state_rows(bikes, schema), allowMissingColumns=True
    )
    if not any_revised:
        return Step(None, rows.drop("is_revised", "is_old"), batch)
    rows = materialize(rows)
    before = rows.filter(col("is_revised") & col("is_old"))
    return Step(
        before.drop("is_revised", "is_old"), rows.drop("is_revised", "is_old"), batch
    )


def _build_prior_state_rows(bikes: DataFrame, schema: StructType) -> DataFrame:
    """Build one prior-state row per bike.

    For ride-aware plans, the row also acts as an end marker so that no earlier lines are treated as pending.
    """
    state_columns = (
        [col("starts"), lit(True).alias("is_end")] if "starts" in schema.names else []
    )
    if "sign_in" in schema.names:
        state_columns.append(
            from_json("sign_in", schema["sign_in"].dataType).alias("sign_in")
        )
    flags = (
        "continues",
        "is_revised",
        lit(True).alias("is_old"),
        lit(True).alias("is_past"),
    )
    return bikes.select(
        "bike_id", col("offset").alias("msg_offset"), *state_columns, *flags
    )
