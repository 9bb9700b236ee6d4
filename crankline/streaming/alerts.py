"""Streaming heart rate alerts, written to an outbox table for delivery by a mailer."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from crankline.functions import line
from crankline.plans import alerts, parsing, staging
from crankline.schemas import BIGINT, INT, STRING, TIME, record
from crankline.session import materialize
from crankline.sources.datasets import Dataset
from crankline.sources.table import Table
from crankline.streaming.in_order import Step, on_each_line, on_each_ride
from crankline.streaming.memory import ReplayBoundary
from crankline.streaming.runner import Feed

OUTBOX = Dataset(
    "outbox",
    record(
        bike_id=BIGINT,
        msg_offset=BIGINT,
        user_id=BIGINT,
        name=STRING,
        recipient=STRING,
        age=INT,
        heart_rate=INT,
        lower_limit=INT,
        upper_limit=INT,
        message=STRING,
    ),
    key=("bike_id", "msg_offset"),
)
THROTTLED_OUTBOX = Dataset(
    "throttled_outbox",
    record(
        bike_id=BIGINT,
        msg_offset=BIGINT,
        received_at=TIME,
        user_id=BIGINT,
        heart_rate=INT,
        suppressed_before=BIGINT,
    ),
    key=("bike_id", "msg_offset"),
)
# Throttling state: each bike's last sent alert and the number of alerts suppressed since.
COOLDOWNS = Dataset(
    "cooldowns",
    record(THROTTLED_OUTBOX.schema[:-1], sign_in_offset=BIGINT, skipped_after=BIGINT),
)
RIDE_SUMMARIES = Dataset(
    "ride_summaries",
    record(
        bike_id=BIGINT,
        ride_no=BIGINT,
        line_count=BIGINT,
        low_alerts=BIGINT,
        high_alerts=BIGINT,
        first_alert_offset=BIGINT,
    ),
    key=("bike_id", "ride_no"),
)


def emit_alerts(feed: Feed, outbox: Table, as_of: date | None = None) -> StreamingQuery:
    """Append an alert to an `OUTBOX` table per abnormal reading. A late-arriving sign-in corrects subsequent alerts."""

    def parse(messages: DataFrame) -> DataFrame:
        return alerts.pulse_lines(messages, *alerts.CONTACT_FIELDS)

    def process_step(step: Step) -> None:
        step.map(lambda lines: alerts.build_alerts(lines, as_of)).publish(outbox)

    outbox.create()
    return on_each_line(
        feed,
        parse,
        [alerts.sign_in(*alerts.CONTACT_FIELDS)],
        ReplayBoundary.SIGN_IN,
        process_step,
    )


def emit_throttled_alerts(
    feed: Feed,
    outbox: Table,
    as_of: date | None = None,
    cooldown_micros: int = alerts.COOLDOWN,
) -> StreamingQuery:
    """Append alerts to a `THROTTLED_OUTBOX` table, at most once every `cooldown_micros` for each sign-in."""
    cooldowns = COOLDOWNS.table(feed.spark, f"{feed.state_dir}/{COOLDOWNS.name}")

    def process_step(step: Step) -> None:
        state = cooldowns.read()
        history = step.after.filter("is_past")
        active_state = state.join(
            history.filter("continues"), "bike_id", "left_semi"
        ).withColumn("was_sent", lit(True))
        throttled_alerts = materialize(
            alerts.build_throttled_alerts(
                step.after, as_of, cooldown_micros, active_state
            )
        )
        previous_alerts = (
            None
            if step.before is None
            else alerts.build_throttled_alerts(step.before, as_of, cooldown_micros)
        )
        Step(
            previous_alerts,
            throttled_alerts.filter(col("was_sent").isNull()),
            step.batch,
        ).publish(outbox)
        latest_alerts = throttled_alerts.groupBy("bike_id").agg(
            max_by(struct(*state.columns), "msg_offset").alias("alert")
        )
        cooldowns.replace(
            latest_alerts.select("alert.*").unionByName(
                state.join(history, "bike_id", "left_anti")
            ),
            step.batch,
        )

    outbox.create()
    return on_each_line(
        feed,
        alerts.pulse_lines,
        [alerts.sign_in()],
        ReplayBoundary.SIGN_IN,
        process_step,
    )


def summarize_rides(
    feed: Feed, summaries: Table, as_of: date | None = None
) -> StreamingQuery:
    """Maintain a `RIDE_SUMMARIES` table with one row of alert counts per ride, written when the ride ends."""

    def parse(messages: DataFrame) -> DataFrame:
        fields = *staging.marks(), line.heart_rate(), alerts.sign_in()
        return parsing.extract_message_lines(messages).select(
            "bike_id", "msg_offset", *fields
        )

    def build_summaries(lines: DataFrame) -> DataFrame:
        classified = alerts.classify_readings(
            alerts.preaggregate_lines(lines, as_of), as_of
        )
        summary_input = classified.select(
            "bike_id", "msg_offset", "starts", "is_end", "direction", "line_count"
        )
        return alerts.summarize_ride_alerts(
            staging.filter_finished_lines(summary_input)
        )

    summaries.create()
    marker_columns = [*staging.marks(), alerts.sign_in()]
    return on_each_ride(
        feed,
        parse,
        marker_columns,
        lambda step: step.map(build_summaries).publish(summaries),
    )
