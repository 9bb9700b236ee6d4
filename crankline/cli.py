"""Command-line interface: `python -m crankline <command> --help`.

Each function registered in `commands` becomes a subcommand, and its parameters become the options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from crankline import commands
from crankline.session import build_session
from crankline.sources import datasets
from crankline.sources.streams import Folder, Topic
from crankline.streaming.runner import Feed

# Spark redacts settings with "password" in their name from its logs.
KAFKA_PASSWORD_SETTING = "spark.crankline.kafka.password"

# argparse settings by parameter name, shared across all commands.
_OPTION_SPECS = {
    "messages": {"help": "archived messages"},
    "staged": {"help": "the staged log table"},
    "notices": {"help": "the table of ride close notices"},
    "rides": {"help": "the rides table"},
    "riders": {"help": "the riders table"},
    "requests": {"help": "the lookup service's request log"},
    "ride_ids": {"help": "the ride id leases; the same for all jobs that create rides"},
    "output": {"help": "where the result is written"},
    "outbox": {"help": "the table that an alert stream writes"},
    "ride_id": {"help": "the ride", "type": int},
    "user_id": {"help": "the rider", "type": int},
    "date": {"help": "DD-MM-YYYY; today if left out"},
    "data_dir": {"help": "a folder with one <dataset>.parquet per dataset"},
    "as_of": {
        "help": "the UTC time that counts as now",
        "type": datetime.fromisoformat,
    },
    "hours": {"help": "how far to look back", "type": int},
    "change_no": {
        "help": "a number that rises with each set of changes; a repeat does nothing",
        "type": int,
    },
    "dataset": {
        "help": "the kind of table",
        "choices": [dataset.name for dataset in datasets.ALL],
    },
    "cooldown": {
        "help": "send at most one alert per sign-in in this many seconds",
        "type": int,
    },
    "parameters": {
        "help": "values for :name markers",
        "nargs": "+",
        "metavar": "NAME=VALUE",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    spark = spark or build_session(f"crankline {args.command.__name__}", spark_conf)
    params = inspect.signature(args.command).parameters
    arg_values = (
        vars(args)
        | {"spark": spark}
        | ({"feed": _feed(spark, args)} if "feed" in params else {})
    )
    result = args.command(**{name: arg_values[name] for name in params})
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "crankline", description="Telemetry jobs for a fleet of exercise bikes."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands.COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    for name, parameter in inspect.signature(command).parameters.items():
        if name == "feed":
            _add_feed_options(parser)
        elif name != "spark":
            default = parameter.default
            if name == "as_of" and default is parameter.empty:
                default = datetime.now(UTC).replace(tzinfo=None)
            option_kwargs = (
                {"required": True}
                if default is parameter.empty
                else {"default": default}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                **option_kwargs,
                **_OPTION_SPECS.get(name, {}),
            )


def _add_feed_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--folder", help="stream the Parquet files that are dropped here"
    )
    source.add_argument(
        "--kafka",
        nargs=2,
        metavar=("SERVERS", "TOPIC"),
        help="stream a topic of bike messages",
    )
    parser.add_argument(
        "--username",
        help=f"Kafka user, whose password is the setting {KAFKA_PASSWORD_SETTING}",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="take a backlog of files in batches of this many",
    )
    parser.add_argument(
        "--state-dir",
        required=True,
        help="this job's own folder, from which it resumes",
    )
    parser.add_argument(
        "--interval",
        help="such as '5 seconds'; without it the job ends once it has caught up",
    )


def _feed(spark: SparkSession, args: argparse.Namespace) -> Feed:
    if args.kafka:
        source = Topic(
            *args.kafka, args.username, spark.conf.get(KAFKA_PASSWORD_SETTING, "")
        )
    else:
        source = Folder(args.folder, args.files_per_batch)
    return Feed(spark, source, args.state_dir, args.interval)
