"""Test the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from crankline import schemas
from crankline.functions import line
from crankline.operators import ordered
from crankline.operators.joins import skew_aware_join
from crankline.plans import alerts, staging
from crankline.plans.fleet import extract_minute_readings
from crankline.queries.catalog import QUERIES
from tests import fleet

# Queries that order log lines or rides and scan their single source table once, even though their plans branch.
ORDERED_QUERIES = [
    "ride_close_notices",
    "message_accounting",
    "message_gaps",
    "feed_delay_by_hour",
    "readings_with_rider",
    "alert_episodes",
    "alert_rates_by_age",
    "ride_stats_per_line",
    "sensor_dropouts",
    "fill_heart_rate_gaps",
    "smooth_heart_rate",
    "heart_rate_zones",
    "approx_heart_rate_percentiles",
    "ride_minute_curves",
    "ride_energy",
    "best_power_efforts",
    "personal_bests",
    "overlapping_rides",
    "rider_training_load",
]


def get_executed_plan(df):
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_plan_scans_once_without_python_udfs_or_single_partition(
    spark, data_root, side_by_side, name
):
    plan = side_by_side(
        lambda name: get_executed_plan(QUERIES[name](spark, f"{data_root}/sf0.01"))
    )
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_time_filter_is_pushed_down_and_columns_are_pruned(spark, data_root, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        QUERIES["daily_rider_averages"](spark, f"{data_root}/sf0.001")
    )
    assert "GreaterThan(start_time,2024-01-30T00:00)" in plan
    assert "ReadSchema: struct<user_id:bigint>" in plan and "total_duration" not in plan


def test_minute_readings_prefilter_telemetry_payloads_before_parsing(spark, tmp_path):
    # The payload with a Unicode escape in its message type is synthetic test data.
    escaped = fleet.envelope(fleet.telemetry_line(3)).replace(
        b"Telemetry", rb"\u0054elemetry"
    )
    payloads = [
        *map(fleet.envelope, fleet.make_ride_lines(7)),
        escaped,
        *fleet.BAD_PAYLOADS,
    ]
    messages = [
        (1, offset, fleet.MORNING, payload) for offset, payload in enumerate(payloads)
    ]
    fleet.write(tmp_path / "messages.parquet", messages, schemas.MESSAGES)
    readings = extract_minute_readings(spark.read.parquet(str(tmp_path)))
    assert re.search(
        r"Filter .*Contains\(cast\(payload#\d+ as string\), \[INFO\]: Telemetry",
        get_executed_plan(readings),
    )
    assert sorted(row.msg_offset for row in readings.collect()) == [3, 4]


def test_segment_aggregation_shuffles_once_and_deduplicates_across_partitions(
    spark, tiny_blocks
):
    offset = col("id") % 10
    lines = spark.range(0, 120, numPartitions=4).select(
        shiftright("id", 10).alias("bike_id"),
        offset.alias("msg_offset"),
        (offset == 1).cast("long").alias("starts"),
        (offset == 9).alias("is_end"),
        when(offset == 2, struct(lit("a rider").alias("name"))).alias("record"),
    )
    segments = staging.aggregate_segments(
        lines, ["record"], F.count("*").alias("line_count")
    )
    assert get_executed_plan(segments).count("Exchange") == 1
    counts = {row.msg_offset: row.line_count for row in segments.collect()}
    assert counts == {0: 1, 1: 2, 2: 1, 4: 4, 8: 1, 9: 1}


def test_long_ride_is_preaggregated_in_one_shuffle(spark):
    sign_in = fleet.sign_in(user_id=7, date_of_birth=fleet.epoch_millis(1984, 1, 1))
    readings = [
        fleet.telemetry_line(0, hrt=heart_rate)
        for heart_rate in (*range(40, 181), 39, 181, 181)
    ]
    raw_lines = [
        fleet.START,
        fleet.telemetry_line(0, hrt=90),
        sign_in,
        *readings,
        fleet.END,
    ]
    logs = fleet.make_dataframe(
        spark, fleet.make_staged_rows(raw_lines), schemas.STAGED_LOGS
    )
    lines = logs.select(
        "bike_id", "msg_offset", *staging.marks(), line.heart_rate(), alerts.sign_in()
    )
    aggregated = alerts.preaggregate_lines(lines, fleet.NOW)
    assert get_executed_plan(aggregated).count("Exchange") == 1
    actual = {
        row.msg_offset: (row.heart_rate, row.line_count) for row in aggregated.collect()
    }
    assert actual == {
        0: (None, 1),
        1: (90, 1),
        2: (None, 1),
        3: (None, 141),
        144: (39, 1),
        145: (181, 2),
        147: (None, 1),
    }


def test_window_aggregates_distribute_hot_key_across_partitions(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(ordered, "BLOCK_BITS", 8)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(60_000).select(
        (col("id") * 0).alias("key"), col("id").alias("msg_offset")
    )
    numbered = ordered.with_window_aggregates(
        df, ordered.window_by_offset("key"), position=ordered.Sum(lit(1))
    )
    partitions = numbered.groupBy(spark_partition_id()).agg(
        count_if(col("position") == col("msg_offset") + 1)
    )
    correct_counts = [count for _, count in partitions.collect()]
    assert sum(correct_counts) == 60_000 and max(correct_counts) < 12_000


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(100_000).withColumn(
        "key", when(col("id") % 10 == 0, col("id")).otherwise(1)
    )
    assert "skew=true" in get_executed_plan(
        skew_aware_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    )
