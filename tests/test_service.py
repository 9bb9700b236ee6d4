"""Test the lookup service, alert handoff and rider data erasure."""

import json
from datetime import date, timedelta

import pytest

from crankline import schemas
from crankline.jobs import erasure, handoff
from crankline.jobs.service import LookupService, as_json
from crankline.plans import reports
from crankline.sources.datasets import MESSAGES, RIDERS, RIDES, STAGED_LOGS
from crankline.sources.table import Table
from tests import fleet
from tests.comparing import assert_same_rows
from tests.fleet import MORNING, NOW

STORED_RIDES = [
    fleet.ride(3, 7),
    fleet.ride(1, 8),
    fleet.ride(1, 7),
    fleet.ride(2, 7, MORNING - timedelta(days=9)),
]


@pytest.fixture
def table(spark, tmp_path):
    def create_table(dataset, rows):
        new_table = dataset.table(spark, str(tmp_path / dataset.name))
        new_table.append(fleet.make_dataframe(spark, rows, dataset.schema))
        return new_table

    return create_table


@pytest.fixture
def service(spark, table):
    return LookupService(
        spark,
        table(RIDES, STORED_RIDES).path,
        table(RIDERS, [fleet.rider(8, name="Ona")]).path,
    )


def test_lookups_reflect_deletes_immediately(service):
    assert (
        service.daily("30-1-2024").collect()
        == service.daily(today=date(2024, 1, 30)).collect()
        == STORED_RIDES[2::-1]
    )
    (profile,) = [json.loads(row.record) for row in as_json(service.rider(8)).collect()]
    assert (
        profile["name"],
        profile["gender"],
        profile["number_of_rides"],
        len(profile),
    ) == ("Ona", None, 1, 10)

    assert [service.delete_ride(ride_id) for ride_id in (1, 1, 99)] == [2, 0, 0]
    assert service.ride(1).isEmpty() and service.rider(8).isEmpty()
    assert_same_rows(service.rider_rides(7), [STORED_RIDES[0], STORED_RIDES[3]])
    for invalid_date in ("31-02-2024", "2024-01-30", "30-01-2024\n"):
        with pytest.raises(ValueError):
            service.daily(invalid_date)


def test_id_filter_is_pushed_down_and_date_filter_prunes_partitions(
    spark, service, settings
):
    def get_plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    settings({"spark.sql.maxMetadataStringLength": "1000"})
    recent_rides = reports.filter_recent_rides(
        RIDES.read_with_day(spark, service.rides_path), NOW, 24
    )
    assert (
        "EqualTo(ride_id,3)" in get_plan(service.ride(3))
        and get_plan(service.rider(8)).count("EqualTo(user_id,8)") == 2
    )
    for df, condition in (
        (service.daily("21-01-2024"), "= 2024-01-21"),
        (recent_rides, ">= 2024-01-30"),
    ):
        assert (
            condition
            in get_plan(df).partition("PartitionFilters: [")[2].partition("]")[0]
        )


def test_alerts_are_handed_off_once_despite_failures_updates_and_compaction(
    spark, tmp_path, stops
):
    schema = schemas.record(
        bike_id=schemas.BIGINT, msg_offset=schemas.BIGINT, recipient=schemas.STRING
    )
    outbox = Table(spark, str(tmp_path / "outbox"), schema, ("bike_id", "msg_offset"))
    sent = handoff.sent_table(outbox, str(tmp_path / "sent"))
    outbox.append(
        fleet.make_dataframe(spark, [(1, 1, "first"), (1, 2, "first")], schema)
    )
    for after_commit in (False, True):
        stops.add(sent.path, after_commit)
        with pytest.raises(OSError):
            handoff.take_new_alerts(outbox, sent, 1)
    assert handoff.take_new_alerts(outbox, sent, 2).isEmpty()

    outbox.change(
        remove=outbox.read(),
        add=fleet.make_dataframe(spark, [(1, 2, "second"), (1, 3, "second")], schema),
    )
    assert_same_rows(handoff.take_new_alerts(outbox, sent, 3), [(1, 3, "second", 3)])
    outbox.compact()
    assert handoff.take_new_alerts(outbox, sent, 4).isEmpty()
    assert_same_rows(
        sent.read(), [(1, 1, "first", 1), (1, 2, "first", 1), (1, 3, "second", 3)]
    )


def test_erasure_redacts_only_requested_riders_and_recovers_from_failure(
    spark, tmp_path, table, stops
):
    # The names and the truncated record are synthetic test data.
    target_line = fleet.sign_in(user_id=7, name="Ziv {$1}") + " ok\n"
    redacted_line = fleet.sign_in() + " ok\n"
    other_lines = [
        fleet.sign_in(user_id=8, name="Ona"),
        fleet.sign_in(user_id=7)[:-1],
        fleet.telemetry_line(0),
    ]
    payload = {
        "via": {"log": [1, None, 2.5]},
        "log": target_line,
        "note": "é",
        "none": None,
    }
    message_rows = [
        *fleet.make_message_rows(other_lines),
        (1, 8, MORNING, None),
        (1, 9, MORNING, json.dumps(payload).encode()),
    ]
    tables = [
        table(RIDERS, [fleet.rider(7), fleet.rider(7), fleet.rider(None)]),
        table(RIDES, STORED_RIDES),
        table(STAGED_LOGS, fleet.make_staged_rows([target_line, *other_lines]) * 2),
        table(MESSAGES, message_rows),
    ]
    api_calls = [
        ("DELETE", 7),
        ("DELETE", 7),
        ("DELETE", 99),
        ("DELETE", None),
        ("GET", 8),
    ]
    requests = [
        (n, NOW, method, "/rider", None, user_id, None)
        for n, (method, user_id) in enumerate(api_calls)
    ]
    args = (
        fleet.make_dataframe(spark, requests, schemas.API_REQUESTS),
        *tables,
        erasure.RECEIPTS.table(spark, f"{tmp_path}/r"),
    )
    stops.add(tables[2].path)
    with pytest.raises(OSError):
        erasure.erase_riders(*args)
    for _ in range(2):
        assert_same_rows(
            erasure.erase_riders(*args), [(7, 2, 3, 2, 1), (99, 0, 0, 0, 0)]
        )
        assert [target_table.version() for target_table in tables] == [2] * 4

    riders, rides, staged, messages = (target_table.read() for target_table in tables)
    assert_same_rows(riders, [fleet.rider(None)])
    assert_same_rows(rides, [STORED_RIDES[1]])
    assert_same_rows(staged, fleet.make_staged_rows([redacted_line, *other_lines]) * 2)
    assert_same_rows(messages.filter("msg_offset < 9"), message_rows[:-1])
    assert json.loads(messages.filter("msg_offset = 9").first().payload) == payload | {
        "log": redacted_line
    }
