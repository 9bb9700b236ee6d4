"""Tests for batch job outputs and idempotency."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import ParseException, SparkRuntimeException

from crankline import schemas
from crankline.jobs import loading, reporting, scripts, upkeep
from crankline.jobs.ride_ids import RideIds
from crankline.queries import sql
from crankline.sources.datasets import (
    API_REQUESTS,
    MESSAGES,
    RIDERS,
    RIDES,
    STAGED_LOGS,
)
from crankline.sources.table import open_table
from tests import fleet
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.fleet import END, MORNING, NOW, START


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return fleet.SkewedFleetGenerator(seed=2).write(tmp_path_factory.mktemp("rough"))


@pytest.fixture
def given(spark, data):
    return lambda dataset: dataset.read_in(spark, data)


@pytest.fixture
def table(spark, data, tmp_path):
    return lambda dataset: dataset.table(spark, str(tmp_path / dataset.name)).create(
        dataset.path_in(data)
    )


def test_load_rides_computes_expected_metrics(spark, tmp_path):
    lines = [
        fleet.log_line(0.5, START),
        fleet.sign_in(1, user_id=5),
        fleet.ride_line(2, duration=3725.9, resistance=30),
        fleet.telemetry_line(3, hrt=0, rpm=0, power="1000.00000000"),
        fleet.ride_line(4, duration=4, resistance=35),
        fleet.telemetry_line(5, hrt=88, rpm=41, power="1665.000000009"),
        fleet.sign_in(6, user_id=6),
        fleet.telemetry_line(7.5, hrt=91, rpm=42, power="3.5"),
    ]
    staged_df = fleet.make_dataframe(
        spark,
        fleet.make_staged_rows(lines) * 2 + fleet.make_staged_rows(lines[:3], 2),
        schemas.STAGED_LOGS,
    )
    expected_metrics = (
        MORNING,
        MORNING + timedelta(seconds=8),
        "1:02:05",
        91,
        88,
        89,
        32,
        27,
        2.66,
    )
    appended_df = loading.load_rides(
        staged_df, RIDES.table(spark, str(tmp_path / "missing so far"))
    )
    assert_same_rows(
        appended_df, [(1, 5, *expected_metrics), (1, 6, *expected_metrics)]
    )


def test_loads_are_idempotent_after_failure_or_rerun(data, given, table, stops):
    rides_table = table(RIDES)
    riders_table = table(RIDERS)
    stops.add(rides_table.path)
    with pytest.raises(OSError):
        loading.load_latest(given(STAGED_LOGS), rides_table, riders_table, NOW)
    loading.load_riders(given(STAGED_LOGS), riders_table, NOW)
    loading.load_rides(given(STAGED_LOGS), rides_table)
    assert loading.load_latest(
        given(STAGED_LOGS), rides_table, riders_table, NOW
    ).isEmpty()
    assert loading.load_riders(given(STAGED_LOGS), riders_table, NOW).isEmpty()

    assert_matches_sql(
        rides_table.read(),
        data,
        "SELECT * FROM rides UNION ALL SELECT * FROM unloaded_rides",
    )
    expected_ids_sql = f"SELECT user_id FROM riders UNION ALL SELECT user_id FROM ({sql.text('load_riders')})"
    assert_matches_sql(riders_table.read().select("user_id"), data, expected_ids_sql)


def test_feeds_sharing_lease_table_get_unique_ride_ids(spark, tmp_path):
    rides_df = fleet.make_dataframe(
        spark,
        [(-(2**63), 1), (2**63 - 1, 1), (2**63 - 1, 5_000)],
        "bike_id bigint, ride_no bigint",
    )
    assigned_ids = []
    for feed in ("live", "outage"):
        allocator = RideIds(spark, str(tmp_path), feed, taken=[])
        allocator.reserve(rides_df)
        assert_same_rows(
            allocator.identify(allocator.assign(rides_df).select("ride_id")).select(
                *rides_df.columns
            ),
            rides_df.collect(),
        )
        assigned_ids += [row.ride_id for row in allocator.assign(rides_df).collect()]
    assert len(set(assigned_ids)) == 6 and min(assigned_ids) > 0


def test_new_lease_skips_ids_used_since_previous_lease(spark, tmp_path):
    staged_table = STAGED_LOGS.table(spark, f"{tmp_path}/staged")
    allocator = RideIds(spark, f"{tmp_path}/ids", "live", taken=[staged_table])
    first_df, second_df = (
        fleet.make_dataframe(spark, [(bike_id, 1)], "bike_id bigint, ride_no bigint")
        for bike_id in (1, 2)
    )
    allocator.reserve(first_df)
    staged_table.append(
        fleet.make_dataframe(
            spark, fleet.make_staged_rows([START], ride_id=10**12), schemas.STAGED_LOGS
        )
    )
    allocator.reserve(second_df)
    assert (
        allocator.assign(first_df).first().ride_id
        < 10**12
        < allocator.assign(second_df).first().ride_id
    )


def test_daily_report_overwrites_only_target_date(spark, tmp_path):
    riders_df = fleet.make_dataframe(
        spark, [fleet.rider(1, gender="female", age=30)], schemas.RIDERS
    )
    for as_of, count in ((NOW - timedelta(hours=7), 1), (NOW, 2), (NOW, 3)):
        rides_df = fleet.make_dataframe(
            spark, [fleet.ride(ride_id, 1) for ride_id in range(count)], schemas.RIDES
        )
        reporting.write_daily_report(rides_df, riders_df, as_of, str(tmp_path))

    def read_report(name):
        return open_table(spark, str(tmp_path / name)).read()

    assert_same_rows(
        read_report("2024-01-30/sentence"),
        [("Summary: 1 rides completed by 1 riders today",)],
    )
    assert_same_rows(
        read_report("2024-01-31/sentence"),
        [("Summary: 3 rides completed by 1 riders today",)],
    )
    assert_same_rows(read_report("2024-01-31/gender"), [("gender", "female", 1, None)])
    assert_same_rows(read_report("2024-01-31/rider_averages"), [(1, 120, 10.0)])
    assert (
        read_report("2024-01-31/summary").count(),
        read_report("2024-01-31/age").count(),
    ) == (2, 5)


def test_dashboard_respects_lookback_window(spark, tmp_path):
    rides_df = fleet.make_dataframe(
        spark, [fleet.ride(1, 1, NOW - timedelta(hours=12))], schemas.RIDES
    )
    riders_df = fleet.make_dataframe(spark, [fleet.rider(1)], schemas.RIDERS)
    for lookback_hours, expected_total in ((13, 10.0), (12, 0.0)):
        metrics_df = reporting.refresh_dashboard(
            rides_df, riders_df, NOW, str(tmp_path), lookback_hours
        )
        assert_same_rows(
            metrics_df.filter("label = 'total'"), [("power", "total", expected_total)]
        )


def test_export_is_lossless_and_overwrites_previous_export(spark, tmp_path):
    rows = fleet.SkewedFleetGenerator(seed=2).rides()[:20]
    rows.append(
        fleet.ride(
            2**63 - 1,
            1,
            MORNING + timedelta(microseconds=1),
            total_power_kilojoules=1e21,
        )
    )
    for batch in (rows[:1], rows):
        reporting.export_rides(
            fleet.make_dataframe(spark, batch, schemas.RIDES), f"{tmp_path}/export"
        )
    assert spark.read.json(f"{tmp_path}/export").count() == len(rows)
    with pytest.raises(FileExistsError):
        reporting.export_rides(
            fleet.make_dataframe(spark, rows, schemas.RIDES), str(tmp_path)
        )
    exported_rows = reporting.read_export(spark, f"{tmp_path}/export").collect()
    assert_same_rows([row[1:-1] for row in exported_rows], rows)
    for row in exported_rows:
        record = json.loads(row.json_text)
        assert (
            list(record) == schemas.RIDES.names
            and row.ride_date == row.start_time.date()
        )
        assert record["start_time"] == row.start_time.isoformat(timespec="microseconds")


def test_rider_info_json_includes_all_fields_even_when_null(spark, given, tmp_path):
    responses_df = reporting.write_rider_info(
        given(API_REQUESTS), given(RIDERS), given(RIDES), str(tmp_path)
    )
    records = [
        json.loads(line.value)
        for line in spark.read.text(
            open_table(spark, str(tmp_path)).folders()
        ).collect()
    ]
    assert records and all(
        list(record) == responses_df.columns and len(record) == 10 for record in records
    )


def test_malformed_messages_retain_raw_payload(spark, tmp_path):
    # The truncated payload is synthetic test data.
    messages_df = fleet.make_dataframe(
        spark,
        fleet.make_message_rows([END]) + [(1, 9, MORNING, b'{"lo')] * 2,
        schemas.MESSAGES,
    )
    loading.decode_message_archive(messages_df, str(tmp_path))
    (output_dir,) = open_table(spark, str(tmp_path)).folders()
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/status=ok"), [(1, 0, MORNING, END, None, 1)]
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/status=malformed"),
        [(1, 9, MORNING, None, b'{"lo', 2)],
    )


def test_rejected_rides_are_quarantined_with_the_reason(spark, tmp_path):
    incomplete_rows = fleet.make_staged_rows(
        [START, fleet.telemetry_line(0, hrt=0)], ride_id=2
    )
    staged_df = fleet.make_dataframe(
        spark,
        fleet.make_staged_rows(fleet.make_ride_lines(5)) + incomplete_rows * 2,
        schemas.STAGED_LOGS,
    )
    reason = "rider,duration,heart_rate,resistance"
    assert_same_rows(
        loading.quarantine_rides(staged_df, str(tmp_path)), [(2, reason, 2)]
    )
    assert_same_rows(
        open_table(spark, str(tmp_path)).read(),
        [(*row, reason) for row in incomplete_rows],
    )


def test_delete_rides_is_idempotent(data, given, table):
    rides_table = table(RIDES)
    for _ in range(2):
        upkeep.delete_rides(given(API_REQUESTS), rides_table)
    assert_matches_sql(rides_table.read(), data, sql.text("api_delete_rides"))


def test_prune_staged_retains_latest_ride_per_bike(data, given, table):
    staged_table = table(STAGED_LOGS)
    assert (
        not upkeep.prune_staged(staged_table, given(RIDES))
        .filter("action = 'pruned'")
        .isEmpty()
    )
    latest_df = (
        staged_table.read().groupBy("bike_id").max("ride_id").toDF("bike_id", "ride_id")
    )
    assert_matches_sql(
        latest_df,
        data,
        "SELECT bike_id, max(ride_id) AS ride_id FROM staged_logs GROUP BY bike_id",
    )


def test_run_script_splits_only_on_statement_terminators_and_binds_parameters(spark):
    script = r"""
        SELECT 1; -- a comment; with a quote '
        CREATE OR REPLACE TEMPORARY VIEW script_step AS SELECT 'a;\'b' AS `x;y` /* ; */ FROM script_input;;
        SELECT `x;y`, :name FROM script_step;
        -- nothing follows
    """
    # The SQL injection payload is synthetic test data.
    injection_payload = "'; DROP VIEW script_step; --"
    result_df = scripts.run_script(
        spark, script, {"name": injection_payload}, {"script_input": spark.range(1)}
    )
    assert_same_rows(result_df, [("a;'b", injection_payload)])
    with pytest.raises(ValueError):
        scripts.run_script(spark, "; -- empty")


def test_split_statements_preserves_blocks_nested_comments_and_raw_strings(spark):
    script = r"""
        /* outer /* inner; */ still; */ SELECT r'\'; SELECT 2 -- not yet;
        + 3; BEGIN DECLARE n INT DEFAULT 1; SET n = n + 1; SELECT n, ';'; END -- done; really
    """
    assert len(scripts.split_statements(spark, script)) == 3
    assert_same_rows(scripts.run_script(spark, script), [(2, ";")])


def test_run_script_propagates_errors_from_any_statement(spark):
    with pytest.raises(SparkRuntimeException):
        scripts.run_script(spark, "SELECT assert_true(false); SELECT 1")
    with pytest.raises(ParseException):
        scripts.run_script(
            spark, "CREATE TEMPORARY VIEW never_made AS SELECT 1; SELEC 2; SELECT 3"
        )
    assert not spark.catalog.tableExists("never_made")
