"""The commands, chained as they would be in production."""

import inspect

import pytest

from crankline import cli, commands, schemas
from crankline.session import new_scratch_path
from crankline.sources.database import Database
from crankline.sources.datasets import (
    API_REQUESTS,
    MESSAGES,
    RIDERS,
    RIDES,
    STAGED_LOGS,
)
from crankline.sources.table import open_table
from crankline.streaming.alerts import OUTBOX
from tests import fleet
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    """Runs a command. A keyword names an option whose value is a path in the test's folder."""

    def command(*words, **paths):
        options = [
            part
            for name, path in paths.items()
            for part in (f"--{name.replace('_', '-')}", tmp_path / path)
        ]
        cli.main([str(word) for word in (*words, *options)], spark)

    return command


def test_from_messages_to_the_report(spark, tmp_path, run, capsys):
    lines = [
        *fleet.make_ride_lines(7),
        fleet.END,
        *fleet.make_ride_lines(8, seconds=60),
        fleet.END,
    ]
    fleet.write(
        tmp_path / "in" / "1.parquet", fleet.make_message_rows(lines), schemas.MESSAGES
    )
    fleet.write(tmp_path / "old.parquet", [fleet.ride(1, 7)], schemas.RIDES)
    (tmp_path / "count.sql").write_text(
        "SELECT count(*) AS rides FROM production_rides WHERE user_id = :who"
    )
    tables = {"staged": "staged", "rides": "rides", "riders": "riders"}

    run("adopt", "--dataset", "rides", files="old.parquet", table="rides")
    run(
        "stream-stage",
        folder="in",
        state_dir="state",
        staged="staged",
        notices="notices",
        ride_ids="ids",
    )
    run("load", **tables)
    run(
        "daily-report",
        "--as-of",
        "2024-01-31",
        rides="rides",
        riders="riders",
        output="reports",
    )
    run(
        "run-sql",
        "--parameters",
        "who=7",
        script_file="count.sql",
        output="answer",
        **tables,
    )

    assert "Appended 2 ride rows and 2 riders." in capsys.readouterr().out
    sentence = open_table(spark, str(tmp_path / "reports/2024-01-31/sentence")).read()
    assert_same_rows(sentence, [("Summary: 3 rides completed by 2 riders today",)])
    assert_same_rows(open_table(spark, str(tmp_path / "answer")).read(), [(2,)])


def test_a_query_is_shown_by_name(tmp_path, run, capsys):
    fleet.write_datasets(tmp_path / "data", rides=[fleet.ride(1, 7)])
    run("query", "--name", "rider_streaks", data_dir="data")
    assert "longest_streak" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="rider_streaks"):
        run("query", "--name", "unknown", data_dir="data")


@pytest.mark.parametrize("command", commands.COMMANDS)
def test_every_command_runs_with_its_required_options(
    spark, tmp_path, monkeypatch, side_by_side, command
):
    def check(command):
        folder = tmp_path / command.__name__
        data = fleet.write_datasets(
            folder / "data",
            bike_messages=fleet.make_message_rows(
                [*fleet.make_ride_lines(7, hrt=30), fleet.END]
            ),
            staged_logs=fleet.make_staged_rows(fleet.make_ride_lines(8), ride_id=2),
            rides=[fleet.ride(1, 7)],
            riders=[fleet.rider(7, gender="female")],
            api_requests=[(1, fleet.NOW, "DELETE", "/ride", 1, None, None)],
        )
        (folder / "script.sql").write_text("SELECT count(*) AS lines FROM staging_logs")

        def table(dataset):
            return (
                dataset.table(spark, str(folder / dataset.name))
                .create(dataset.path_in(data))
                .path
            )

        streamed = {
            commands.stream_recent_activity: RIDES,
            commands.stream_deletes: API_REQUESTS,
        }
        values = {
            "name": "rider_streaks",
            "dataset": "rides",
            "source": "served",
            "target": "copied",
            **dict.fromkeys(("change_no", "ride_id", "user_id"), 1),
            "outbox": OUTBOX.table(spark, str(folder / "outbox")).create().path,
            "prefix": "from_command",
            "data_dir": data,
            "script_file": folder / "script.sql",
            "files": RIDES.path_in(data),
            "messages": table(MESSAGES),
            "requests": API_REQUESTS.path_in(data),
            "folder": streamed.get(command, MESSAGES).path_in(data),
            "staged": table(STAGED_LOGS),
            "rides": table(RIDES),
            "riders": table(RIDERS),
            "table": table(RIDES),
            **{
                name: folder / name
                for name in ("output", "notices", "ride_ids", "state_dir")
            },
        }
        names = set(inspect.signature(command).parameters)
        names |= {"folder", "state_dir"} if "feed" in names else set()
        options = [
            f"--{name.replace('_', '-')}={values[name]}" for name in names & set(values)
        ]
        cli.main([command.__name__.replace("_", "-"), *options], spark)
        assert "output" not in names or (folder / "output").exists()

    def embedded(session):
        database = Database.embedded(session, new_scratch_path(session, "database"))
        database.write(
            "served", fleet.make_dataframe(session, [fleet.ride(5, 7)], schemas.RIDES)
        )
        return database

    monkeypatch.setattr(Database, "configured", embedded)
    side_by_side(check)
