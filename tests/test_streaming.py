"""Streaming jobs match batch results regardless of micro-batch boundaries and after failure recovery."""

import json
import os
import random
import uuid
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from crankline import schemas
from crankline.jobs import ride_ids
from crankline.plans import fleet as fleet_plans
from crankline.queries import sql
from crankline.sources.datasets import (
    API_REQUESTS,
    MESSAGES,
    RIDERS,
    RIDES,
    STAGED_LOGS,
)
from crankline.sources.streams import Folder
from crankline.sources.table import Table
from crankline.sources.versions import Batch
from crankline.streaming import alerts, deletes, memory, rides, totals, views
from crankline.streaming.in_order import Step
from crankline.streaming.runner import Feed
from tests import fleet
from tests.comparing import assert_matches_sql, assert_same_rows, query_duckdb
from tests.fleet import END, MORNING, NOW, START

LINE_COLUMNS = ("bike_id", "msg_offset", "ride_no", "log")


class StreamingHarness:
    """Manage a streaming job's source directory, state and tables, with one source file per micro-batch."""

    def __init__(self, spark, folder, stops, data_dir=None):
        self.spark = spark
        self.folder = folder
        self.stops = stops
        self.data = data_dir
        self.files = 0
        self.feed = Feed(
            spark,
            Folder(str(folder / "source"), files_per_batch=1),
            str(folder / "state"),
        )

    def stored(self, dataset):
        return query_duckdb(self.data, f"SELECT * FROM {dataset.name}").fetchall()

    def table(self, dataset):
        table = dataset.table(self.spark, str(self.folder / dataset.name))
        has_seed_data = self.data and dataset in (STAGED_LOGS, RIDES, RIDERS)
        return table.create(dataset.path_in(self.data)) if has_seed_data else table

    def ids(self):
        tables_with_ids = [self.table(STAGED_LOGS), self.table(RIDES)]
        return ride_ids.RideIds(
            self.spark, str(self.folder / "ids"), "live", tables_with_ids
        )

    def deliver(self, rows, dataset=MESSAGES):
        self.files += 1
        hidden_path = self.folder / "source" / f"_{self.files}.parquet"
        fleet.write(hidden_path, rows, dataset.schema)
        os.utime(hidden_path, (1e9 + self.files, 1e9 + self.files))
        hidden_path.rename(hidden_path.with_name(f"{self.files}.parquet"))

    def run(self, job, stop_at, batches=None, dataset=MESSAGES):
        """Run the first batch, fail the second just before it commits to `stop_at`, then restart the job."""
        first_batch, *remaining_batches = batches or batch_with_late_messages(
            self.stored(MESSAGES)
        )
        self.deliver(first_batch, dataset)
        job(self.feed).awaitTermination()
        for rows in remaining_batches:
            self.deliver(rows, dataset)
        self.stops.add(stop_at.path)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(self.feed).awaitTermination()
        job(self.feed).awaitTermination()

    def expect(self, actual_df, sql_or_name):
        assert_matches_sql(
            actual_df,
            self.data,
            sql.text(sql_or_name) if sql_or_name.isidentifier() else sql_or_name,
        )


def batch_with_late_messages(messages, batches=3):
    """Batch messages in offset order, assigning a per-bike fraction (0% to 100%) to random batches."""
    rng, messages_by_bike = random.Random(5), {}
    for message in sorted(messages, key=lambda message: message[1]):
        messages_by_bike.setdefault(message[0], []).append(message)
    micro_batches = [[] for _ in range(batches)]
    for bike_id, bike_messages in messages_by_bike.items():
        for position, message in enumerate(bike_messages):
            use_random_batch = rng.random() < (0.02, 0, 0.1, 1)[bike_id % 4]
            micro_batches[
                (
                    rng.randrange(batches)
                    if use_random_batch
                    else position * batches // len(bike_messages)
                )
            ].append(message)
    return micro_batches


def batch_out_of_order(rows, batches=3):
    return [rows[start::batches] for start in range(batches)]


def staging(trial):
    staged = trial.table(STAGED_LOGS)
    notices = trial.table(rides.NOTICES)
    ids = trial.ids()
    trial.run(
        lambda feed: rides.stage_logs(feed, staged, notices, ids), stop_at=notices
    )

    trial.expect(
        ids.identify(staged.read()).select(*LINE_COLUMNS),
        sql.read_fact_sql("streamed_lines"),
    )
    trial.expect(notices.read().drop("ride_id"), "ride_close_notices")
    dead_letter_df = (
        rides.get_dead_letter_table(trial.feed)
        .read()
        .select("bike_id", "msg_offset", "status")
        .distinct()
    )
    trial.expect(
        dead_letter_df,
        "SELECT bike_id, msg_offset, status FROM decoded WHERE log IS NULL",
    )
    max_existing_id = max(
        row[0] for row in trial.stored(STAGED_LOGS) + trial.stored(RIDES)
    )
    assert_same_rows(
        staged.read().where(f"ride_id <= {max_existing_id}"), trial.stored(STAGED_LOGS)
    )
    assigned_ids = sorted(
        set(notices.read().select("bike_id", "ride_no", "ride_id").collect())
    )
    assert (
        len({row.ride_id for row in assigned_ids})
        == len({row[:2] for row in assigned_ids})
        == len(assigned_ids)
    )
    assert all(
        a.ride_id < b.ride_id
        for a, b in zip(assigned_ids, assigned_ids[1:])
        if a.bike_id == b.bike_id
    )


def ride_loading(trial):
    staged, notices, rides_table, ids = (
        *map(trial.table, (STAGED_LOGS, rides.NOTICES, RIDES)),
        trial.ids(),
    )
    trial.run(
        lambda feed: rides.load_rides(feed, staged, notices, rides_table, ids),
        stop_at=rides_table,
    )

    trial.expect(
        ids.identify(staged.read()).select(*LINE_COLUMNS),
        sql.read_fact_sql("streamed_lines"),
    )
    new_rides_df = ids.identify(rides_table.read())
    metrics_df = new_rides_df.select("bike_id", "ride_no", *schemas.RIDES.names[1:])
    trial.expect(metrics_df, sql.read_fact_sql("streamed_rides"))
    assert_same_rows(
        rides_table.read().join(new_rides_df, "ride_id", "left_anti"),
        trial.stored(RIDES),
    )


def rider_loading(trial):
    riders = trial.table(RIDERS)
    reversed_batches = batch_with_late_messages(trial.stored(MESSAGES))[::-1]
    trial.run(
        lambda feed: rides.load_riders(feed, riders, NOW), riders, reversed_batches
    )
    trial.expect(
        riders.read(), "SELECT * FROM riders UNION ALL SELECT * FROM message_riders"
    )


def open_rides(trial):
    view = trial.table(rides.OPEN_RIDES)
    trial.run(lambda feed: rides.track_open_rides(feed, view), view)
    trial.expect(view.read(), "stream_open_rides")


def every_alert(trial):
    outbox = trial.table(alerts.OUTBOX)
    trial.run(lambda feed: alerts.emit_alerts(feed, outbox, NOW), outbox)
    trial.expect(outbox.read(), "stream_heart_rate_alerts")


def throttled_alerts(trial):
    outbox = trial.table(alerts.THROTTLED_OUTBOX)
    trial.run(lambda feed: alerts.emit_throttled_alerts(feed, outbox, NOW), outbox)
    trial.expect(outbox.read(), "stream_alert_cooldown")


def ride_summaries(trial):
    summaries = trial.table(alerts.RIDE_SUMMARIES)
    trial.run(lambda feed: alerts.summarize_rides(feed, summaries, NOW), summaries)
    trial.expect(summaries.read(), "stream_ride_alert_summary")


def current_rides(trial):
    view = trial.table(views.CURRENT_RIDES)
    trial.run(
        lambda feed: views.track_current_rides(feed, view, NOW),
        view,
        batch_out_of_order(trial.stored(MESSAGES)),
    )
    trial.expect(view.read(), "stream_current_ride")


def bike_minutes(trial):
    view = trial.table(views.MINUTE_TOTALS)
    trial.run(
        lambda feed: views.track_bike_minutes(feed, view),
        view,
        batch_out_of_order(trial.stored(MESSAGES)),
    )
    trial.expect(
        fleet_plans.compute_bike_minute_metrics(view.read()), "stream_bike_minutes"
    )


def sessions(trial):
    view = trial.table(views.SESSIONS)
    trial.run(
        lambda feed: views.track_sessions(feed, view),
        view,
        batch_out_of_order(trial.stored(MESSAGES)),
    )
    trial.expect(
        fleet_plans.flag_inactive_sessions(view.read(), NOW), "stream_bike_sessions"
    )


def hourly_activity(trial):
    view = trial.table(views.HOURLY_ACTIVITY)
    trial.run(
        lambda feed: views.track_hourly_activity(feed, view),
        view,
        batch_out_of_order(trial.stored(MESSAGES)),
    )
    # Sketches are exact at this low cardinality.
    trial.expect(view.read(), sql.read_fact_sql("exact_hourly_activity"))


def activity_windows(trial):
    view = trial.table(views.ACTIVITY_WINDOWS)
    riders_path = RIDERS.path_in(trial.data)
    batches = batch_out_of_order(trial.stored(RIDES))
    trial.run(
        lambda feed: views.track_recent_activity(feed, riders_path, view),
        view,
        batches,
        RIDES,
    )
    trial.expect(view.read(), "stream_recent_activity")


def deletions(trial):
    table = trial.table(RIDES)
    deletion_log = trial.table(deletes.DELETIONS)
    batches = batch_out_of_order(trial.stored(API_REQUESTS))
    trial.run(
        lambda feed: deletes.apply_deletes(feed, table, deletion_log),
        table,
        batches,
        API_REQUESTS,
    )
    trial.expect(deletion_log.read(), "stream_ride_deletes")
    trial.expect(table.read(), "api_delete_rides")


SCENARIOS = [
    ride_loading,
    throttled_alerts,
    staging,
    ride_summaries,
    rider_loading,
    open_rides,
    every_alert,
    sessions,
    current_rides,
    bike_minutes,
    hourly_activity,
    activity_windows,
    deletions,
]


@pytest.fixture(scope="module")
def many_bikes(tmp_path_factory):
    return fleet.SkewedFleetGenerator(seed=3, more_bikes=300).write(
        tmp_path_factory.mktemp("rough")
    )


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_matches_batch_with_out_of_order_input_duplicates_and_restart(
    spark, tmp_path, stops, monkeypatch, side_by_side, many_bikes, scenario
):
    monkeypatch.setattr(ride_ids, "IDS_PER_BLOCK", 4)
    side_by_side(
        lambda scenario: scenario(
            StreamingHarness(spark, tmp_path / scenario.__name__, stops, many_bikes)
        )
    )


@pytest.mark.parametrize(
    "scenario", [ride_summaries, every_alert, sessions, bike_minutes]
)
def test_matches_batch_with_few_state_buckets_and_rides_spanning_blocks(
    spark, tmp_path, stops, monkeypatch, tiny_blocks, side_by_side, many_bikes, scenario
):
    monkeypatch.setattr(memory, "SHELVES", 2)
    monkeypatch.setattr(totals, "BLOCK_BITS", 2)
    side_by_side(
        lambda scenario: scenario(
            StreamingHarness(spark, tmp_path / scenario.__name__, stops, many_bikes)
        )
    )


def test_large_fleet_uses_fewer_state_keys_than_bikes(spark, tmp_path, stops):
    trial = StreamingHarness(spark, tmp_path, stops)
    bike_ids = [2**60 + 1_024 * n + 1 for n in range(3_000)]
    summaries = trial.table(alerts.RIDE_SUMMARIES)
    messages = [
        fleet.make_message_rows([*fleet.make_ride_lines(7, hrt=30), END], bike_id)
        for bike_id in [None, *bike_ids]
    ]
    for batch_slice in (slice(3), slice(2, None)):
        trial.deliver(
            [
                message
                for bike_messages in messages
                for message in bike_messages[batch_slice]
            ]
        )
        query = alerts.summarize_rides(trial.feed, summaries)
        query.awaitTermination()
    assert_same_rows(
        summaries.read(), [(bike_id, 1, 4, 1, 0, 3) for bike_id in bike_ids]
    )
    (state_key_count,) = [
        state.numRowsTotal
        for state in query.lastProgress.stateOperators
        if "Pandas" in state.operatorName
    ]
    assert state_key_count < len(bike_ids)


def test_minute_totals_share_state_keys_and_count_late_duplicate_and_incomplete_lines_once(
    spark, tmp_path, stops, monkeypatch
):
    monkeypatch.setattr(memory, "SHELVES", 4)
    trial = StreamingHarness(spark, tmp_path, stops)
    bike_ids = [None, 0, *[2**60 + n for n in range(30)]]
    view = trial.table(views.MINUTE_TOTALS)
    # The line with empty values is a synthetic edge case.
    lines = [
        fleet.telemetry_line(*values)
        for values in ((0, 90), (1, 0), (2, 110), (60, "", "", ""), (61, 0, 50))
    ]
    trial.deliver(fleet.make_message_rows(lines, None))
    for offsets in ((0, 1, 1, 3), (3, 4), (0, 2)):
        trial.deliver(
            [
                fleet.make_message_rows(lines, bike_id)[offset]
                for bike_id in bike_ids
                for offset in offsets
            ]
        )
    query = views.track_bike_minutes(trial.feed, view)
    query.awaitTermination()
    expected = [
        (MORNING, 3, 1, 100.0, 110, 60.0, 100.0),
        (MORNING.replace(minute=1), 2, 1, None, None, 50.0, 100.0),
    ]
    assert_same_rows(
        fleet_plans.compute_bike_minute_metrics(view.read()),
        [(bike_id, *row) for bike_id in bike_ids for row in expected],
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 5


def test_ride_is_loaded_on_end_marker_and_upserted_on_second_end_marker(
    spark, tmp_path, stops
):
    trial = StreamingHarness(spark, tmp_path, stops)
    staged, notices, rides_table = map(trial.table, (STAGED_LOGS, rides.NOTICES, RIDES))
    messages = fleet.make_message_rows(
        [*fleet.make_ride_lines(7), END, fleet.telemetry_line(9, hrt=160), END, START]
    )
    snapshots = []
    for rows in (messages[:2], messages[2:4], messages[4:5], messages[5:]):
        trial.deliver(rows)
        rides.load_rides(
            trial.feed, staged, notices, rides_table, trial.ids()
        ).awaitTermination()
        snapshots.append(
            (
                staged.read().count(),
                [row.max_heart_rate_bpm for row in rides_table.read().collect()],
            )
        )
    assert snapshots == [(0, []), (0, []), (4, [100]), (5, [160])]


def test_late_second_end_marker_extends_ride_after_next_ride_starts(
    spark, tmp_path, stops
):
    trial = StreamingHarness(spark, tmp_path, stops)
    summaries = trial.table(alerts.RIDE_SUMMARIES)
    start, end, reading, second_end, next_start = fleet.make_message_rows(
        [START, END, fleet.ride_line(0), END, START]
    )
    trial.deliver([start, end, next_start])
    trial.deliver([reading, second_end])
    alerts.summarize_rides(trial.feed, summaries).awaitTermination()
    assert_same_rows(summaries.read().select("ride_no", "line_count"), [(1, 2)])


def test_detects_marker_with_json_escapes(spark, tmp_path, stops):
    trial = StreamingHarness(spark, tmp_path, stops)
    summaries = trial.table(alerts.RIDE_SUMMARIES)
    trial.deliver(
        [
            *fleet.make_message_rows([START]),
            (1, 1, MORNING, rb'{"log": "beginning\u0020of main"}'),
        ]
    )
    alerts.summarize_rides(trial.feed, summaries).awaitTermination()
    assert summaries.read().count() == 1


def test_alert_is_emitted_mid_ride_and_not_duplicated_on_redelivery(
    spark, tmp_path, stops
):
    trial = StreamingHarness(spark, tmp_path, stops)
    outbox = trial.table(alerts.OUTBOX)
    messages = fleet.make_message_rows(fleet.make_ride_lines(7, hrt=30))
    for rows in (messages[:3], messages[3:], messages):
        trial.deliver(rows)
    query = alerts.emit_alerts(trial.feed, outbox)
    query.awaitTermination()
    assert (
        len(query.lastProgress.sources) == 1
    ), "lines, offsets and sign-ins must be cut into the same batches"
    written_rows = [
        row
        for folder in outbox.folders()
        for row in spark.read.parquet(folder).collect()
    ]
    assert [(row.user_id, row.heart_rate, row.upper_limit) for row in written_rows] == [
        (7, 30, None)
    ]


def test_state_is_recovered_after_failure_following_sink_commit(spark, tmp_path, stops):
    trial = StreamingHarness(spark, tmp_path, stops)
    view = trial.table(views.MINUTE_TOTALS)
    messages = fleet.make_message_rows([fleet.telemetry_line(n) for n in range(3)])
    trial.deliver(messages[:2])
    stops.add(view.create().path, after_commit=True)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        views.track_bike_minutes(trial.feed, view).awaitTermination()
    trial.deliver(messages[1:])
    views.track_bike_minutes(trial.feed, view).awaitTermination()
    assert [row.readings for row in view.read().collect()] == [3]


def test_job_with_trigger_interval_keeps_running(spark, tmp_path, stops):
    trial = StreamingHarness(spark, tmp_path, stops)
    view = trial.table(views.CURRENT_RIDES)
    messages = fleet.make_message_rows(
        [fleet.ride_line(0), fleet.telemetry_line(1, hrt=221)]
    )
    trial.deliver(messages[:1])
    query = views.track_current_rides(
        Feed(spark, trial.feed.source, trial.feed.state_dir, "200 milliseconds"), view
    )
    try:
        query.processAllAvailable()
        statuses = [view.read().first().status]
        trial.deliver(messages[1:])
        query.processAllAvailable()
        assert [*statuses, view.read().first().status] == [None, "danger"]
    finally:
        query.stop()


def test_recent_activity_tracks_rides_table_across_compaction_and_deletes(
    spark, tmp_path
):
    generator = fleet.SkewedFleetGenerator(seed=4)
    first_batch, second_batch, _ = batch_out_of_order(generator.rides())
    remaining_rides = [
        ride
        for ride in first_batch + second_batch
        if ride[0] not in {ride[0] for ride in first_batch[:9]}
    ]
    data_dir = fleet.write_datasets(
        tmp_path / "data", rides=remaining_rides, riders=generator.riders()
    )
    table, view = (
        dataset.table(spark, str(tmp_path / dataset.name))
        for dataset in (RIDES, views.ACTIVITY_WINDOWS)
    )
    feed = Feed(spark, Folder(table.path), str(tmp_path / "state"))

    table.append(fleet.make_dataframe(spark, first_batch, schemas.RIDES))
    views.track_recent_activity(feed, RIDERS.path_in(data_dir), view).awaitTermination()
    table.compact()
    table.append(fleet.make_dataframe(spark, second_batch, schemas.RIDES))
    table.delete(fleet.make_dataframe(spark, first_batch[:9], schemas.RIDES))
    table.merge_recent()
    views.track_recent_activity(feed, RIDERS.path_in(data_dir), view).awaitTermination()
    assert (
        assert_matches_sql(view.read(), data_dir, sql.text("stream_recent_activity"))
        > 24
    )

    table.append(fleet.make_dataframe(spark, [fleet.ride(10**6, 2)], schemas.RIDES))
    views.track_recent_activity(feed, RIDERS.path_in(data_dir), view).awaitTermination()
    assert (
        view.written_since(view.version()).select("window_start").distinct().count()
        <= 12
    )


def capture_job_metrics(trial, action):
    """Run `action` and return its Spark job count and task metrics, parsed from an event log."""
    jvm = trial.spark._jvm
    sc = trial.spark.sparkContext._jsc.sc()
    log_name = uuid.uuid4().hex
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir = jvm.java.net.URI(trial.folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), log_dir, log_conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = [
        json.loads(event)
        for event in (trial.folder / log_name).read_bytes().splitlines()
    ]
    task_metrics = [
        event["Task Metrics"] for event in events if event.get("Task Metrics")
    ]
    return (
        sum(event["Event"] == "SparkListenerJobStart" for event in events),
        task_metrics,
    )


def measure_job_cost(trial, job):
    """Run `job` on all available input and return the number of Spark jobs and records read from files."""
    job_count, task_metrics = capture_job_metrics(
        trial, lambda: job(trial).awaitTermination()
    )
    return job_count, sum(
        task["Input Metrics"]["Records Read"] for task in task_metrics
    )


def test_step_publish_shuffles_each_row_once_and_writes_only_changed_keys(
    spark, tmp_path, stops, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = Table(
        spark,
        str(tmp_path / "rows"),
        schemas.record(id=schemas.BIGINT, text=schemas.STRING),
        ("id",),
    )
    existing_rows = [(1, "kept"), (1, "wrong"), (2, None), (None, None)]
    new_rows = [(3, "twice")] * 2
    corrected_rows = [(1, "kept"), (1, "right"), *existing_rows[2:], *new_rows]
    initial_df, appended_df, corrected_df = (
        fleet.make_dataframe(spark, rows, table.schema)
        for rows in (existing_rows, existing_rows + new_rows, corrected_rows)
    )
    table.append(initial_df)
    _, task_metrics = capture_job_metrics(
        StreamingHarness(spark, tmp_path, stops),
        lambda: Step(initial_df, appended_df, Batch("job", 1)).publish(table),
    )
    shuffled_records = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )
    assert shuffled_records <= len(existing_rows) + len(existing_rows + new_rows)
    Step(appended_df, corrected_df, Batch("job", 2)).publish(table)
    assert_same_rows(table.read(), corrected_rows)
    assert_same_rows(table.written_since(table.version()), corrected_rows[:2])


def loading_job(trial):
    return rides.load_rides(
        trial.feed, *map(trial.table, (STAGED_LOGS, rides.NOTICES, RIDES)), trial.ids()
    )


def open_rides_job(trial):
    return rides.track_open_rides(trial.feed, trial.table(rides.OPEN_RIDES))


def cooldown_job(trial):
    return alerts.emit_throttled_alerts(
        trial.feed, trial.table(alerts.THROTTLED_OUTBOX)
    )


def alert_job(trial):
    return alerts.emit_alerts(trial.feed, trial.table(alerts.OUTBOX))


@pytest.mark.parametrize(("job", "state_stores"), [(alert_job, 1), (open_rides_job, 2)])
def test_offsets_and_markers_share_one_source_scan(
    spark, tmp_path, stops, job, state_stores
):
    trial = StreamingHarness(spark, tmp_path, stops)
    messages = fleet.make_message_rows(fleet.make_ride_lines(7, hrt=30))
    trial.deliver(messages)
    query = job(trial)
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 2 * len(messages)
    assert len(query.lastProgress.stateOperators) == state_stores


def test_duplicate_sign_ins_and_invalid_messages_do_not_change_alert_recipients(
    spark, tmp_path, stops
):
    trial = StreamingHarness(spark, tmp_path, stops)
    messages = fleet.make_message_rows(
        [
            *fleet.make_ride_lines(7, hrt=30),
            *fleet.make_ride_lines(8, hrt=31),
            fleet.telemetry_line(9, 32),
        ]
    )
    malformed_messages = [
        (1, 20 + n, MORNING, payload) for n, payload in enumerate(fleet.BAD_PAYLOADS)
    ]
    trial.deliver(
        messages[:-1] * 2
        + fleet.make_message_rows(fleet.make_ride_lines(9, hrt=33), None)
    )
    trial.deliver(
        [
            messages[5],
            messages[1],
            messages[-1],
            *malformed_messages,
            (1, None, MORNING, None),
        ]
    )
    alert_job(trial).awaitTermination()
    assert_same_rows(
        trial.table(alerts.OUTBOX).read().select("user_id", "heart_rate"),
        [(7, 30), (8, 31), (8, 32)],
    )


@pytest.mark.parametrize("job", [loading_job, open_rides_job, cooldown_job])
def test_in_order_batch_cost_is_bounded_after_long_history_and_long_ride(
    spark, tmp_path, stops, job
):
    trial = StreamingHarness(spark, tmp_path, stops)
    readings = [fleet.telemetry_line(n, hrt=30) for n in range(2_000)]
    messages = fleet.make_message_rows(
        [*fleet.make_ride_lines(7), END] * 400 + fleet.make_ride_lines(7) + readings
    )
    trial.deliver(messages[:-5])
    job(trial).awaitTermination()
    trial.deliver([messages[0], *messages[-5:]])
    job_count, records_read = measure_job_cost(trial, job)
    assert 0 < job_count <= 20 and 0 < records_read <= 100


def test_ride_end_and_late_line_scan_only_affected_history(spark, tmp_path, stops):
    trial = StreamingHarness(spark, tmp_path, stops)
    messages = fleet.make_message_rows([*fleet.make_ride_lines(7), END] * 402)
    late_message = messages.pop(-2)
    for rows in (messages[:-9], messages[-9:-2]):
        trial.deliver(rows)
    loading_job(trial).awaitTermination()
    for rows, expected_count in ((messages[-2:], 401), ([late_message], 402)):
        trial.deliver(rows)
        assert measure_job_cost(trial, loading_job)[1] <= 300
        assert trial.table(RIDES).read().count() == expected_count


def test_staging_reserves_ids_per_ride_and_lookup_skips_older_lines(
    spark, tmp_path, stops
):
    data_dir = fleet.write_datasets(
        tmp_path / "data",
        staged_logs=[*fleet.make_staged_rows([START] * 2_000), (None, 1, 0, None)],
    )
    trial = StreamingHarness(spark, tmp_path, stops, data_dir)
    reserved_counts = []
    staged = trial.table(STAGED_LOGS)
    notices = trial.table(rides.NOTICES)
    ids = trial.ids()

    def reserve_spy(df, original_reserve=ids.reserve):
        reserved_counts.append(df.count())
        original_reserve(df)

    ids.reserve = reserve_spy
    lines = [END, START, "", END, END, START, fleet.ride_line(0), END, START]
    trial.deliver(
        [
            *fleet.make_message_rows(lines) * 2,
            *fleet.make_message_rows(lines, None),
            (1, 9, MORNING, None),
        ]
    )
    rides.stage_logs(trial.feed, staged, notices, ids).awaitTermination()
    assert reserved_counts == [3]
    expected = [
        (1, offset, ride_no, lines[offset])
        for offset, ride_no in ((1, 1), (2, 1), (5, 2), (6, 2))
    ]
    _, task_metrics = capture_job_metrics(
        trial,
        lambda: assert_same_rows(
            ids.identify(staged.read()).select(*LINE_COLUMNS), expected
        ),
    )
    assert sum(task["Input Metrics"]["Records Read"] for task in task_metrics) <= 10


def test_late_message_rewrites_only_sessions_of_affected_bike(spark, tmp_path, stops):
    trial = StreamingHarness(spark, tmp_path, stops)
    view = trial.table(views.SESSIONS)
    trial.deliver(
        [(1, hour, MORNING + timedelta(hours=hour), None) for hour in range(50)]
    )
    trial.deliver(
        [(1, 50, MORNING + timedelta(hours=49, minutes=1), None), (2, 0, MORNING, None)]
    )
    views.track_sessions(trial.feed, view).awaitTermination()
    assert (view.read().count(), view.written_since(view.version()).count()) == (51, 2)
