"""Log line classification and field extraction. The functions read the `log` column and alias their results.

Each field uses the first match, regardless of line type, and is null if it cannot be parsed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, regexp_extract, replace, when

# Substrings that the bike firmware uses to mark each line type.
START_MARKER = "new ride"
END_MARKER = "beginning of main"
START_BANNER = "--------- beginning of a new ride"
END_BANNER = "--------- beginning of main"
INFO_MARKER = "INFO"
SYSTEM_MARKER = "SYSTEM"
SIGN_IN_MARKER = " [SYSTEM] data"
RIDE_MARKER = "[INFO]: Ride"
TELEMETRY_MARKER = "[INFO]: Telemetry"

# Firmware log formats for timestamps, integer readings and power.
TIME_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6})"
READING_LABEL = "{word} = "
READING_PATTERN = "([0-9]*)"
POWER_PATTERN = r"power = ([0-9]*\.[0-9]{8})"


def log_contains(text: str) -> Column:
    return col("log").contains(text)


def is_start() -> Column:
    return log_contains(START_MARKER).alias("is_start")


def is_end() -> Column:
    """Match lines that end a ride. A line with both markers counts only as a start."""
    return (log_contains(END_MARKER) & ~log_contains(START_MARKER)).alias("is_end")


def is_info() -> Column:
    return log_contains(INFO_MARKER).alias("is_info")


def is_system() -> Column:
    return log_contains(SYSTEM_MARKER).alias("is_system")


def is_sign_in() -> Column:
    return log_contains(SIGN_IN_MARKER).alias("is_sign_in")


def is_ride() -> Column:
    """Match lines that report duration and resistance."""
    return log_contains(RIDE_MARKER).alias("is_ride")


def is_telemetry() -> Column:
    """Match lines that report heart rate, cadence and power."""
    return log_contains(TELEMETRY_MARKER).alias("is_telemetry")


def _extract_match(pattern: str) -> Column:
    return nullif(regexp_extract("log", pattern, 1), lit(""))


def _extract_reading(field: str) -> Column:
    label = READING_LABEL.format(word=field)
    return when(
        log_contains(label),
        regexp_extract("log", label + READING_PATTERN, 1).try_cast("int"),
    )


def line_time() -> Column:
    """Extract the device timestamp. Rejects year 0000, which Spark accepts but is not a valid calendar year."""
    text = replace(_extract_match(TIME_PATTERN), lit("0000-"), lit("no year"))
    return text.try_cast("timestamp_ntz").alias("line_time")


def duration_secs() -> Column:
    return _extract_reading("duration").alias("duration_secs")


def resistance() -> Column:
    return _extract_reading("resistance").alias("resistance")


def hrt() -> Column:
    """Extract the raw heart rate reading, which is 0 when the sensor detects no pulse."""
    return _extract_reading("hrt").alias("hrt")


def heart_rate() -> Column:
    """Extract the heart rate, or null when the sensor detects no pulse."""
    return nullif(_extract_reading("hrt"), lit(0)).alias("heart_rate")


def rpm() -> Column:
    return _extract_reading("rpm").alias("rpm")


def power() -> Column:
    """Extract power in watts, truncated to eight decimal places."""
    return _extract_match(POWER_PATTERN).cast("double").alias("power")
