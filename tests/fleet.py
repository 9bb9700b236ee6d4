"""Test data builders. All names, addresses and malformed log lines are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crankline import schemas
from crankline.sources import datasets

NOW = datetime(2024, 1, 31)
MORNING = datetime(2024, 1, 30, 7)
START = "--------- beginning of a new ride"
END = "--------- beginning of main"

BAD_PAYLOADS = (
    None,
    b"",
    b"\xff\xfe",
    b'{"log": "cut',
    b'{"log": 5}',
    b'{"Log": "x"}',
    b'["log"]',
    b'{"log": "a"} b',
)
DURATIONS = (
    "0:30:00",
    "1 day, 2:03:04",
    "3 days, 00:00:09",
    "24:00:00",
    "0:30:00\n",
    "é",
)
DATES = (
    None,
    "30-01-2024",
    "29-1-2024",
    "31-02-2024",
    "30-01-2024\n",
    " 30-01-2024",
    "1-1-0000",
    "٣-01-2024",
    "",
)


def log_line(seconds, text=""):
    return f"{MORNING + timedelta(seconds=seconds):%Y-%m-%d %H:%M:%S.%f} {text}"


def epoch_millis(*date_parts):
    return (datetime(*date_parts) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def sign_in(seconds=0, **record):
    return log_line(seconds, f"[SYSTEM] data = {json.dumps(record)}")


def ride_line(seconds, duration=10, resistance=30):
    return log_line(
        seconds, f"[INFO]: Ride - duration = {duration}; resistance = {resistance}"
    )


def telemetry_line(seconds, hrt=100, rpm=60, power="100.00000000"):
    return log_line(
        seconds, f"[INFO]: Telemetry - hrt = {hrt}; rpm = {rpm}; power = {power}"
    )


def envelope(line):
    return json.dumps({"log": line}).encode()


def make_message_rows(lines, bike_id=1):
    return [
        (bike_id, offset, MORNING + timedelta(seconds=offset), envelope(line))
        for offset, line in enumerate(lines)
    ]


def make_staged_rows(lines, ride_id=1, bike_id=1):
    return [(ride_id, bike_id, offset, line) for offset, line in enumerate(lines)]


def make_ride_lines(user_id, seconds=0, hrt=100):
    return [
        log_line(seconds, START),
        sign_in(seconds, user_id=user_id),
        ride_line(seconds + 1),
        telemetry_line(seconds + 2, hrt),
    ]


def ride(ride_id, user_id, start=MORNING, minutes=30, **metrics):
    values = (
        dict(zip(schemas.RIDES.names[4:], ("0:30:00", 150, 80, 120, 30, 60, 10.0)))
        | metrics
    )
    return ride_id, user_id, start, start + timedelta(minutes=minutes), *values.values()


def rider(user_id, **columns):
    return tuple(
        (dict.fromkeys(schemas.RIDERS.names) | {"user_id": user_id} | columns).values()
    )


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_dataframe(spark, rows, schema):
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_datasets(output_dir, **rows_by_name):
    """Write all six datasets to `output_dir` and return its path. Omitted datasets are written empty."""
    for dataset in datasets.ALL:
        write(
            dataset.path_in(str(output_dir)),
            rows_by_name.get(dataset.name, []),
            dataset.schema,
        )
    return str(output_dir)


class SkewedFleetGenerator:
    """Generates random datasets with frequent edge cases and ties, and a hot key holding over a third of the rows."""

    def __init__(self, seed, more_bikes=0):
        self.random = random.Random(seed)
        self.lines_per_bike = [
            400,
            120,
            90,
            60,
            30,
            12,
            5,
            2,
            1,
            *self.random.choices(range(1, 150), k=more_bikes),
        ]

    def pick(self, *choices):
        return self.random.choice(choices)

    def user_id(self):
        return self.pick(1, self.random.randrange(1, 30))

    def repeated(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def record(self):
        record = {
            "user_id": self.pick(*[self.user_id()] * 8, None, "7", 7.5, 2**70),
            "name": self.pick("Ada", "Ada", "Ada", 'Bo "new ride" Ü', "", None, 5),
            "gender": self.pick("female", "male", "Male ", None),
            "date_of_birth": self.pick(
                *[
                    epoch_millis(year, *self.pick((1, 31), (2, 1)))
                    for year in (1958, 1984, 1997, 2005, 2030, 1830)
                ],
                epoch_millis(2000, 2, 29),
                None,
                "1990",
                10**18,
            ),
            "height_cm": self.pick(170, 1.7, None, "tall"),
            "weight_kg": self.pick(70, 70.0, 70, 82.5, None),
            "address": self.pick(
                "1 Elm Row", "1 Elm Row", "beginning of main street", None
            ),
            "email_address": self.pick("a@mail.example", "a@mail.example", None),
            "account_create_date": self.pick(1_600_000_000_123, -5, None),
            "strap": {"name": "inner", "user_id": 99},
        }
        record.pop(self.random.choice(list(record)))
        return record

    def line(self, seconds):
        heart_rate = self.pick(
            0, 0, 35, 39, 40, 90, 120, 155, 180, 181, 200, 230, "", -3, 2**31, "0099"
        )
        power = self.pick(
            *[f"{self.random.uniform(0, 300):.9f}"] * 5,
            "5.00000000",
            "0.00000000",
            "1.5",
            "-2.00000000",
        )
        text = self.pick(
            *[telemetry_line(seconds, heart_rate, self.pick(0, 60, 85, ""), power)]
            * 12,
            *[
                ride_line(
                    seconds,
                    self.pick(0, 12.5, 3725, 86400, 200000, ""),
                    self.pick(0, 30, 55, -1),
                )
            ]
            * 5,
            *[sign_in(seconds, **self.record())] * 3,
            self.pick(log_line(seconds, START), START),
            self.pick(log_line(seconds, END), END),
            self.pick(
                sign_in(seconds, **self.record())[:70],
                log_line(seconds, "[SYSTEM] self test"),
                log_line(
                    seconds, "[WARN]: last hrt = 231, rpm = 140, power = 9.00000000"
                ),
                log_line(seconds, f"[DEBUG] data = {json.dumps(self.record())}"),
                telemetry_line(seconds)[27:],
                "2024-02-30" + telemetry_line(seconds)[10:],
                "2000-01-01" + telemetry_line(seconds)[10:],
                "",
            ),
        )
        return text + self.pick("", "", "\n")

    def timeline(self, length):
        """Yield (offset, seconds, line) tuples with offset gaps and timestamps that sometimes repeat or jump."""
        offset = self.pick(-7, 0, 2**32 - 9)
        seconds = self.pick(0, -90_000, 60_500)
        for _ in range(length):
            offset += self.pick(*[1] * 12, 2, 9)
            seconds += self.pick(
                0, 0.5, 0.5, 5, 5, 10, 10, 20, 30, 31, -12, self.pick(1, 300, 301, 1500)
            )
            yield offset, seconds, self.line(seconds)

    def messages(self):
        rows = []
        for bike_id, length in enumerate(self.lines_per_bike):
            for offset, seconds, line in self.timeline(length):
                received_at = MORNING + timedelta(
                    seconds=seconds + self.pick(*[0] * 9, 0.0005, -0.0005, 15, 16, 900)
                )
                payload = self.pick(*[envelope(line)] * 15, self.pick(*BAD_PAYLOADS))
                rows.append((bike_id, offset, received_at, payload))
        return self.repeated(rows)

    def staged_logs(self):
        lengths = [500, *[self.random.randrange(1, 50) for _ in range(24)]]
        timelines = [
            (ride_id, self.timeline(length)) for ride_id, length in enumerate(lengths)
        ]
        return self.repeated(
            [
                (i * 3, i % 7 + 5, offset, line)
                for i, rows in timelines
                for offset, _, line in rows
            ]
        )

    def rides(self):
        def generate_ride():
            hours_ago = self.pick(
                0,
                -5,
                24,
                72,
                self.random.randrange(100),
                self.random.randrange(900),
                24 * 9000,
            )
            return ride(
                self.pick(3, *[self.random.randrange(30, 260)] * 6),
                self.user_id(),
                NOW
                - timedelta(hours=hours_ago, minutes=self.pick(0, 0, 10, 30, 59.75)),
                self.pick(0, 10, 30, 30, 60, 150, -1, 1440, 1441),
                total_duration=self.pick(*DURATIONS),
                avg_heart_rate_bpm=self.pick(120, 121, 133),
                total_power_kilojoules=self.pick(
                    0.0, 0.5, 2.5, 1.05, 0.1, 0.2, 0.3, 77.77
                ),
            )

        return self.repeated([generate_ride() for _ in range(300)])

    def riders(self):
        def generate_rider():
            house_no = self.random.randrange(25)
            address_variants = (
                f"{house_no} Elm Row",
                f" {house_no} ELM ROW ",
                f"{house_no} Élm",
                f"{house_no} élm",
            )
            return rider(
                self.pick(None, *[self.random.randrange(1, 22)] * 9),
                name=self.pick("Ada", "ada", "Ω", "😀", "", None),
                gender=self.pick("female", "male", "Male ", "", None),
                date_of_birth=self.pick(
                    datetime(2000, 2, 29),
                    datetime(1958, 1, 31, 23),
                    datetime(2030, 1, 1),
                    None,
                ),
                age=self.pick(-1, 0, 18, 19, 23, 26, 27, 39, 40, 65, 66, None),
                weight_kg=self.pick(70.0, 0.0, None),
                address=self.pick(*address_variants, " ", None),
                email_address=self.pick(
                    f"{house_no}@mail.example", f"{house_no} elm row", "", None
                ),
                account_created=self.pick(
                    NOW - timedelta(days=self.pick(1, 8, 10, 40)),
                    NOW + timedelta(days=9),
                    None,
                ),
                original_source=self.pick("shop", "Shop", "friend", None),
            )

        return self.repeated([generate_rider() for _ in range(40)])

    def api_requests(self):
        return [
            (
                request_id,
                NOW - timedelta(minutes=self.random.randrange(60) * 50),
                self.pick("GET", "GET", "GET", "DELETE", "DELETE", "get"),
                self.pick(
                    "/ride",
                    "/ride",
                    "/ride",
                    "/daily",
                    "/rider",
                    "/rider/rides",
                    "/",
                    "/Ride",
                ),
                self.pick(None, 3, *[self.random.randrange(120)] * 6),
                self.pick(None, *[self.user_id()] * 5),
                self.pick(*DATES),
            )
            for request_id in self.random.sample(range(1000), 400)
        ]

    def write(self, output_dir):
        runs = [
            (i, NOW - timedelta(hours=hours_ago))
            for i, hours_ago in enumerate((0, 0, 7, 24, 48, 10**6))
        ]
        return write_datasets(
            output_dir,
            bike_messages=self.messages(),
            staged_logs=self.staged_logs(),
            rides=self.rides(),
            riders=self.riders(),
            api_requests=self.api_requests(),
            report_runs=runs,
        )
