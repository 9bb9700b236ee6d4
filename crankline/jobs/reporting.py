"""Jobs that write the daily report, dashboard metrics and lookup service JSON."""

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, regexp_extract

from crankline import schemas
from crankline.jobs.loading import load_messages
from crankline.jobs.ride_ids import RideIds
from crankline.plans import lookups, reports
from crankline.session import run_concurrently, materialize
from crankline.sources import files
from crankline.sources.table import Table, publish

REPORT_SECTIONS = ("summary", "gender", "age")


def write_daily_report(
    rides: DataFrame, riders: DataFrame, as_of: datetime, output_dir: str
) -> DataFrame:
    """Write the report datasets to `output_dir/<date>/`, overwriting only that date, and return the report."""
    report = materialize(reports.build_daily_report(rides, riders, as_of))
    datasets = {
        section: report.filter(col("section") == section) for section in REPORT_SECTIONS
    }
    datasets["rider_averages"] = reports.compute_rider_averages(rides, riders, as_of)
    report_dir = f"{output_dir}/{as_of.date()}"
    run_concurrently(
        rides.sparkSession,
        *[
            partial(publish, df, f"{report_dir}/{name}")
            for name, df in datasets.items()
        ],
        partial(
            publish,
            reports.format_summary(report),
            f"{report_dir}/sentence",
            format="text",
        ),
    )
    return report


def catch_up(
    messages: DataFrame,
    rides: Table,
    riders: Table,
    ride_ids: RideIds,
    as_of: datetime,
    output_dir: str,
) -> DataFrame:
    """Backfill `messages` after an outage, then write the daily report from existing and new data."""
    load_messages(messages, rides, riders, ride_ids, as_of)
    return write_daily_report(rides.read(), riders.read(), as_of, output_dir)


def refresh_dashboard(
    rides: DataFrame,
    riders: DataFrame,
    as_of: datetime,
    path: str,
    hours: int = reports.DASHBOARD_HOURS,
) -> DataFrame:
    """Recompute and overwrite all dashboard metrics."""
    return publish(reports.build_dashboard(rides, riders, as_of, hours), path).read()


def write_rider_info(
    requests: DataFrame, riders: DataFrame, rides: DataFrame, path: str
) -> DataFrame:
    """Write the responses to rider lookup requests as JSON records."""
    return publish(
        lookups.get_rider_info(requests, riders, rides), path, format="json"
    ).read()


def export_rides(rides: DataFrame, path: str) -> None:
    """Export the eleven ride columns as plain JSON Lines, partitioned by `ride_date`.

    The export is written to a temporary directory and then renamed to `path`. The previous export is
    moved to `<path>.superseded`, where a retention policy can expire it.
    """
    spark, path, run_id = rides.sparkSession, path.rstrip("/"), uuid.uuid4().hex
    entry_names = [
        entry.rpartition("/")[2] for entry in files.glob_paths(spark, f"{path}/*")
    ]
    if not all(
        name == "_SUCCESS" or name.startswith("ride_date=") for name in entry_names
    ):
        raise FileExistsError(f"{path} holds other things than an export.")
    export_df = rides.select(
        *schemas.RIDES.names, col("start_time").cast("date").alias("ride_date")
    )
    writer = export_df.hint("rebalance", "ride_date").write.options(
        **schemas.JSON_OPTIONS
    )
    writer.partitionBy("ride_date").json(f"{path}.draft-{run_id}")
    if files.exists(spark, path):
        files.rename(spark, path, f"{path}.superseded/{run_id}")
    files.rename(spark, f"{path}.draft-{run_id}", path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export, returning each line's partition date, parsed ride columns and raw `json_text`."""
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        regexp_extract("_metadata.file_path", "/ride_date=([^/]*)/[^/]*$", 1)
        .cast("date")
        .alias("ride_date"),
        from_json("value", schemas.RIDES, {"mode": "FAILFAST"}).alias("ride"),
        col("value").alias("json_text"),
    )
    return lines.select("ride_date", "ride.*", "json_text")
