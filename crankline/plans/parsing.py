"""Parse message envelopes and staged log lines into typed columns.

Duplicate messages and staged lines are exact copies. They are deduplicated after projecting the fields
a job needs, which keeps shuffled rows narrow and lets duplicates be dropped map-side.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, when

from crankline.functions import envelope, line, rider
from crankline.operators.barrier import with_optimizer_barrier

# Maps output columns of `count_lines_by_kind` to the log text they match.
DASHBOARD_KINDS = {
    "ride_starts": line.START_BANNER,
    "ride_ends": line.END_BANNER,
    "sign_ins": line.SIGN_IN_MARKER,
    "ride_lines": line.RIDE_MARKER,
    "telemetry_lines": line.TELEMETRY_MARKER,
}


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Decode payloads into `status` and `log`, keeping `payload` only if `log` is null. Supports streaming input."""
    with_envelope = messages.withColumn(
        "envelope", envelope.parse_envelope(col("payload"))
    )
    decoded = with_optimizer_barrier(with_envelope, *messages.columns).select(
        *messages.columns, "envelope.*"
    )
    return decoded.withColumn("payload", when(col("log").isNull(), col("payload")))


def extract_message_lines(messages: DataFrame) -> DataFrame:
    """Return the messages that contain a log line, including duplicates. Supports streaming input."""
    return (
        decode_payloads(messages)
        .filter(col("log").isNotNull())
        .drop("payload", "status")
    )


def extract_message_fields(lines: DataFrame, *fields: Column | str) -> DataFrame:
    """Select `fields` and deduplicate to one row per message."""
    return _select_distinct_fields(lines, "bike_id", fields)


def extract_staged_fields(staged: DataFrame, *fields: Column | str) -> DataFrame:
    """Select `fields` and deduplicate to one row per staged line."""
    return _select_distinct_fields(staged, "ride_id", fields)


def _select_distinct_fields(
    lines: DataFrame, key_column: str, fields: tuple[Column | str, ...]
) -> DataFrame:
    return with_optimizer_barrier(
        lines.select(key_column, "msg_offset", *fields), key_column, "msg_offset"
    ).distinct()


def decode_distinct_messages(messages: DataFrame) -> DataFrame:
    """Decode and deduplicate messages, counting the `deliveries` of each."""
    by_message = decode_payloads(messages).groupBy(
        "bike_id", "msg_offset", "received_at", "status", "log", "payload"
    )
    return by_message.agg(count("*").alias("deliveries"))


def parse_staged_lines(staged: DataFrame) -> DataFrame:
    """Parse staged lines into kind flags, timestamp, rider ID and sensor readings."""
    return extract_staged_fields(
        staged,
        line.is_start().alias("is_new_ride"),
        line.is_info(),
        line.is_system(),
        line.line_time(),
        rider.user_id(),
        line.duration_secs(),
        line.resistance(),
        line.heart_rate(),
        line.rpm(),
        line.power(),
    )


def parse_system_lines(lines: DataFrame, record: Column | None = None) -> DataFrame:
    """Filter to system lines and add a `record` column, which defaults to the full rider record."""
    parsed = lines.filter(line.is_system()).withColumn(
        "record", rider.record() if record is None else record
    )
    return with_optimizer_barrier(parsed, *lines.columns)


def get_records_with_user_id(
    lines: DataFrame, record: Column | None = None
) -> DataFrame:
    """Return the parsed system lines whose record has a non-null `user_id`."""
    return parse_system_lines(lines, record).filter(col("record.user_id").isNotNull())


def extract_rider_records(staged: DataFrame, as_of: date) -> DataFrame:
    """Convert each system line to a riders table row; `has_record` is false if it cannot be parsed."""
    record = col("record")
    return extract_staged_fields(
        parse_system_lines(staged),
        record.isNotNull().alias("has_record"),
        *rider.table_columns(record, as_of),
    )


def count_lines_by_kind(messages: DataFrame) -> DataFrame:
    """Count each bike's log lines by the kinds that the live dashboard recognises."""
    kind_flags = [
        line.log_contains(marker).alias(kind)
        for kind, marker in DASHBOARD_KINDS.items()
    ]
    return (
        extract_message_fields(extract_message_lines(messages), *kind_flags)
        .groupBy("bike_id")
        .agg(
            count("*").alias("line_count"),
            *[count_if(kind).alias(kind) for kind in DASHBOARD_KINDS],
            count_if(~greatest(*DASHBOARD_KINDS)).alias("other_lines"),
        )
    )
