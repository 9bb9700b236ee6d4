"""Parsing of the rider record that a bike logs at sign-in, and the rules that depend on a rider's age."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    current_date,
    dayofmonth,
    lit,
    make_date,
    month,
    regexp_extract,
    regexp_replace,
    struct,
    when,
    year,
)

from crankline import schemas
from crankline.functions import clock, line, strict_json

RECORD_MARKER = "data = {"
RECORD_PATTERN = r"(?s)data = (\{.*\})"

# Report age bins: (label, min age, max age). The inclusive bounds are authoritative, not the label text.
AGE_BINS = (
    ("Kids (< 18)", 1, 18),
    ("Young Adults (18-25)", 19, 26),
    ("Adults (25-40)", 27, 39),
    ("Middle Age (40-65)", 40, 65),
    ("Seniors (65+)", 66, 2**31 - 1),
)

# A normal heart rate lies between MIN_HEART_RATE and MAX_HEART_RATE_BASE minus the rider's age.
MIN_HEART_RATE = 40
MAX_HEART_RATE_BASE = 220

# Epoch milliseconds of the years 1 to 9999.
_VALID_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _as_timestamp(value: Column) -> Column:
    millis = strict_json.as_integer(value)
    return when(
        millis.between(*_VALID_MILLIS_RANGE),
        clock.from_micros(millis * clock.MILLISECOND),
    )


# Riders table column -> (JSON key in the record, converter for its value).
_RECORD_KEYS = {
    "user_id": ("user_id", strict_json.as_integer),
    "name": ("name", strict_json.as_string),
    "gender": ("gender", strict_json.as_string),
    "date_of_birth": ("date_of_birth", _as_timestamp),
    "height_cm": ("height_cm", strict_json.as_number),
    "weight_kg": ("weight_kg", strict_json.as_number),
    "address": ("address", strict_json.as_string),
    "email_address": ("email_address", strict_json.as_string),
    "account_created": ("account_create_date", _as_timestamp),
    "bike_serial": ("bike_serial", strict_json.as_string),
    "original_source": ("original_source", strict_json.as_string),
}


def record(fields: Sequence[str] = tuple(_RECORD_KEYS)) -> Column:
    """Parse the given fields of the line's rider record into a struct; null if the record is missing or malformed."""
    field_specs = {field: _RECORD_KEYS[field] for field in fields}

    def build_struct(document: Column) -> Column:
        return struct(
            *[
                convert(document[key]).alias(field)
                for field, (key, convert) in field_specs.items()
            ]
        )

    record_json = regexp_extract("log", RECORD_PATTERN, 1)
    parsed = strict_json.parse_object(
        record_json, [key for key, _ in field_specs.values()], build_struct
    )
    return when(line.log_contains(RECORD_MARKER), parsed).alias("record")


def redact_record() -> Column:
    """Replace the line's rider record with an empty JSON object."""
    return regexp_replace("log", RECORD_PATTERN, RECORD_MARKER + "}")


def record_field(field: str) -> Column:
    return record([field])[field].alias(field)


def user_id() -> Column:
    return record_field("user_id")


def table_columns(rider_record: Column, as_of: date | None) -> list[Column]:
    """Flatten a full `record` struct into the riders table columns, computing the age on `as_of`."""
    age = age_on(rider_record["date_of_birth"], as_of)
    return [
        (age if name == "age" else rider_record[name]).alias(name)
        for name in schemas.RIDERS.names
    ]


def age_on(date_of_birth: Column, as_of: date | None) -> Column:
    """Return the age in completed years. A 29 February birthday falls on 1 March in non-leap years.

    If `as_of` is None, uses the date on which the query or batch runs, which suits a long-running stream.
    """

    def to_month_day(date_col: Column) -> Column:
        return month(date_col) * 100 + dayofmonth(date_col)

    as_of_col = (
        current_date()
        if as_of is None
        else make_date(lit(as_of.year), lit(as_of.month), lit(as_of.day))
    )
    is_before_birthday = to_month_day(date_of_birth) > to_month_day(as_of_col)
    return year(as_of_col) - year(date_of_birth) - is_before_birthday.cast("int")


def age_bin(age: Column) -> Column:
    return coalesce(
        *[
            when(age.between(min_age, max_age), label)
            for label, min_age, max_age in AGE_BINS
        ]
    )


def age_bin_labels_array() -> Column:
    """Return an array of all age bin labels, youngest first."""
    return array(*[lit(label) for label, _, _ in AGE_BINS])


def upper_limit(age: Column) -> Column:
    return MAX_HEART_RATE_BASE - age


def heart_rate_abnormality(heart_rate: Column, age: Column) -> Column:
    """Return `low`, `high`, or null for a normal or missing heart rate. If age is null, only `low` is detected."""
    is_low = heart_rate.between(1, MIN_HEART_RATE - 1)
    return when(is_low, "low").when(
        (heart_rate > 0) & (heart_rate > upper_limit(age)), "high"
    )
