"""Schema definitions for the fleet's tables. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIME = TimestampNTZType()

# Preserve null fields and microsecond precision when serializing to JSON.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


MESSAGES = record(bike_id=BIGINT, msg_offset=BIGINT, received_at=TIME, payload=BINARY)

STAGED_LOGS = record(ride_id=BIGINT, bike_id=BIGINT, msg_offset=BIGINT, log=STRING)

RIDE_METRICS = record(
    start_time=TIME,
    end_time=TIME,
    total_duration=STRING,
    max_heart_rate_bpm=INT,
    min_heart_rate_bpm=INT,
    avg_heart_rate_bpm=INT,
    avg_resistance=INT,
    avg_rpm=INT,
    total_power_kilojoules=DOUBLE,
)

RIDES = record(record(ride_id=BIGINT, user_id=BIGINT), RIDE_METRICS)

RIDERS = record(
    user_id=BIGINT,
    name=STRING,
    gender=STRING,
    date_of_birth=TIME,
    age=INT,
    height_cm=DOUBLE,
    weight_kg=DOUBLE,
    address=STRING,
    email_address=STRING,
    account_created=TIME,
    bike_serial=STRING,
    original_source=STRING,
)

API_REQUESTS = record(
    request_id=BIGINT,
    requested_at=TIME,
    http_method=STRING,
    route=STRING,
    ride_id=BIGINT,
    user_id=BIGINT,
    date_text=STRING,
)

REPORT_RUNS = record(run_id=BIGINT, fired_at=TIME)
