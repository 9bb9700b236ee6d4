"""Unit tests for column expressions. All inputs, including malformed payloads and records, are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from crankline.functions import clock, energy, envelope, line, rider
from tests import fleet


def assert_maps(spark, column_ddl, expression, expected):
    """Assert that `expression` maps each key of `expected`, supplied as the input column, to its value."""
    input_df = fleet.make_dataframe(
        spark, list(enumerate(expected)), f"position int, {column_ddl}"
    )
    results = sorted(input_df.select("position", expression).collect())
    assert dict(zip(expected, (value for _, value in results))) == expected


def test_parse_envelope_requires_single_valid_json_object(spark):
    malformed = ("malformed", None)
    no_log = ("no_log", None)
    expected = {
        b'{"log": " plain "}': ("ok", " plain "),
        b'{"log": ""}': ("ok", ""),
        rb'{"log": "closing\n"}': ("ok", "closing\n"),
        rb'{"log": "backslash\\n"}': ("ok", "backslash\\n"),
        rb'{"log":"\u00e9 \"q\""}': ("ok", 'é "q"'),
        ' {"meta": {"log": "inner"}, "log": "é"}\n'.encode(): ("ok", "é"),
        b'{"log": "a", "v": "b"}': ("ok", "a"),
        None: ("empty", None),
        b"": ("empty", None),
        b" ": malformed,
        b"null": malformed,
        b'"log"': malformed,
        b'[{"log": "a"}]': malformed,
        b'{"log": "cut': malformed,
        b'{"log": "}': malformed,
        b'{"log": "a"} more': malformed,
        b'{"log": "a"},{"log": "b"}': malformed,
        b'{"log": "a"}]': malformed,
        b'{"log":"a"},{"_seal":25}]': malformed,
        b'{"log": "a",}': malformed,
        b"{'log': 'a'}": malformed,
        b'{"log": "a", "v": NaN}': malformed,
        b'{"log": "raw\ttab"}': malformed,
        b'{"log": "\xff"}': malformed,
        b"{}": no_log,
        b'{"log": null}': no_log,
        b'{"log": 5}': no_log,
        b'{"log": ["a"]}': no_log,
        b'{"Log": "a"}': no_log,
    }
    assert_maps(
        spark, "payload binary", envelope.parse_envelope(col("payload")), expected
    )


def test_readings_parse_digits_from_first_match(spark):
    expected = {
        "hrt = 131; rpm = 7": 131,
        "hrt = 12.5": 12,
        "hrt = 0": 0,
        "hrt = 000000000000080": 80,
        "hrt = 2147483647": 2147483647,
        "hrt = 2147483648": None,
        "hrt = ; hrt = 5": None,
        "hrt = -5": None,
        "hrt=5": None,
        "HRT = 5": None,
        "hrt = ٣": None,
    }
    assert_maps(spark, "log string", line.hrt(), expected)


def test_power_requires_unsigned_value_with_eight_decimals(spark):
    expected = {
        "power = 12.345678919": 12.34567891,
        "power = .50000000": 0.5,
        "power = 1.5; power = 2.00000000": 2.0,
        "power = 1.2345678": None,
        "power = -1.00000000": None,
        "power = 1,00000000": None,
    }
    assert_maps(spark, "log string", line.power(), expected)


def test_line_time_is_null_for_invalid_timestamps(spark):
    expected = {
        "x 2024-03-10 02:30:00.0000019": datetime(2024, 3, 10, 2, 30, 0, 1),
        "2023-02-29 00:00:00.000000 2024-01-01 00:00:00.000000": None,
        "2024-01-01 24:00:00.000000": None,
        "2024-01-01 23:59:60.000000": None,
        "0000-01-01 00:00:00.000000": None,
        "2024-01-01 00:00:00.5": None,
    }
    assert_maps(spark, "log string", line.line_time(), expected)


def test_is_end_excludes_start_markers(spark):
    expected = {
        fleet.END: True,
        fleet.START: False,
        "beginning of main street, new ride": False,
    }
    assert_maps(spark, "log string", line.is_end(), expected)


def test_type_mismatch_nulls_only_affected_field(spark):
    expected = {
        'data = {"user_id": 5, "name": "A", "weight_kg": 70, "date_of_birth": -1}\n': (
            5,
            "A",
            70.0,
            datetime(1969, 12, 31, 23, 59, 59, 999000),
        ),
        'data = {"user_id": "5", "name": 5, "weight_kg": 7e1, "date_of_birth": 1.0}': (
            None,
            None,
            70.0,
            None,
        ),
        'data = {"user_id": 9223372036854775808, "name": "}", "weight_kg": "70"}': (
            None,
            "}",
            None,
            None,
        ),
        'data = {"user_id": true,\n"date_of_birth": 253402300800000, "x": {"name": "B"}}': (
            None,
            None,
            None,
            None,
        ),
        'data = {"user_id": 5} and {more}': None,
        'data = {"user_id": 5, "x": {"y": 1}': None,
        'data = {"user_id": 5': None,
        "[SYSTEM] self test": None,
    }
    assert_maps(
        spark,
        "log string",
        rider.record(["user_id", "name", "weight_kg", "date_of_birth"]),
        expected,
    )


@pytest.mark.parametrize(
    "day, age",
    [(date(2023, 2, 28), 22), (date(2023, 3, 1), 23), (date(2024, 2, 29), 24)],
)
def test_age_handles_leap_day_birthday(spark, day, age):
    expected = {datetime(2000, 2, 29, 23, 59): age, None: None}
    assert_maps(spark, "born timestamp_ntz", rider.age_on(col("born"), day), expected)


def test_age_bin_boundaries(spark):
    kids, young_adults, adults, middle_aged, seniors = (
        label for label, _, _ in rider.AGE_BINS
    )
    expected = {
        0: None,
        1: kids,
        18: kids,
        19: young_adults,
        26: young_adults,
        27: adults,
        39: adults,
        40: middle_aged,
        65: middle_aged,
    }
    assert_maps(
        spark,
        "age int",
        rider.age_bin(col("age")),
        expected | {66: seniors, None: None},
    )


@pytest.mark.parametrize("age, at_181", [(40, "high"), (None, None)])
def test_normal_heart_rate_bounds_are_inclusive(spark, age, at_181):
    expected = {
        0: None,
        1: "low",
        39: "low",
        40: None,
        180: None,
        181: at_181,
        None: None,
    }
    assert_maps(
        spark,
        "pulse int",
        rider.heart_rate_abnormality(col("pulse"), lit(age).cast("int")),
        expected,
    )


def test_round_to_second_rounds_half_to_even(spark):
    def make_timestamp(seconds):
        return datetime(1969, 12, 31, 23, 59, 57) + timedelta(seconds=seconds)

    expected = {
        make_timestamp(0.5): make_timestamp(1),
        make_timestamp(1.5): make_timestamp(1),
        make_timestamp(1.500001): make_timestamp(2),
        make_timestamp(4.5): make_timestamp(5),
    }
    assert_maps(
        spark, "time timestamp_ntz", clock.round_to_second(col("time")), expected
    )


def test_duration_format_matches_timedelta_and_round_trips(spark):
    formatted = {
        seconds: str(timedelta(seconds=seconds))
        for seconds in (0, 3725, 86399, 86400, 172800, 2**31 - 1)
    }
    assert_maps(
        spark,
        "seconds int",
        clock.format_duration(col("seconds")),
        formatted | {None: None},
    )
    malformed = dict.fromkeys(
        ["24:00:00", "0:60:00", "0:0:00", "0:00:00\n", "-1 day, 0:00:00", ""]
    )
    parsed = {text: seconds for seconds, text in formatted.items()} | malformed
    assert_maps(spark, "text string", clock.parse_duration(col("text")), parsed)


def test_kilojoules_round_half_to_even(spark):
    expected = {2675.0: 2.68, 2665.0: 2.66, 2665.00000001: 2.67, 5.0: 0.0, None: 0.0}
    assert_maps(
        spark,
        "watts double",
        energy.to_rounded_kilojoules(energy.to_power_units(col("watts"))),
        expected,
    )
