"""Queries that handle requests to the staff lookup service."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, lit, struct

from crankline.jobs import reporting, upkeep
from crankline.jobs.service import LookupService
from crankline.operators.joins import semi_join
from crankline.plans import lookups
from crankline.queries.snapshot import deep_clone
from crankline.session import new_scratch_path
from crankline.sources.datasets import API_REQUESTS, RIDERS, RIDES


def api_rides_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides for each requested date."""
    rides = RIDES.read_with_day(spark, RIDES.path_in(data_dir))
    return lookups.get_rides_by_date(API_REQUESTS.read_in(spark, data_dir), rides)


def api_rides_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each ride lookup by ID."""
    return lookups.get_rides_by_id(
        API_REQUESTS.read_in(spark, data_dir), RIDES.read_in(spark, data_dir)
    )


def api_rider_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the requested rider profiles as JSON records and read them back."""
    inputs = [
        dataset.read_in(spark, data_dir) for dataset in (API_REQUESTS, RIDERS, RIDES)
    ]
    return reporting.write_rider_info(*inputs, new_scratch_path(spark, "rider-info"))


def api_rider_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride history of each requested rider."""
    return lookups.rider_rides(
        API_REQUESTS.read_in(spark, data_dir), RIDES.read_in(spark, data_dir)
    )


def api_delete_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all delete requests to a copy of the rides table and return the remaining rows."""
    rides_table = deep_clone(spark, data_dir, RIDES)
    upkeep.delete_rides(API_REQUESTS.read_in(spark, data_dir), rides_table)
    return rides_table.read()


def api_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome and response size, applying deletes in chronological order."""
    return lookups.replay_requests(
        *[dataset.read_in(spark, data_dir) for dataset in (API_REQUESTS, RIDES, RIDERS)]
    )


def export_rides_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rides in the service's JSON format, partitioned by day, and read them back."""
    export_dir = new_scratch_path(spark, "export")
    reporting.export_rides(RIDES.read_in(spark, data_dir), export_dir)
    return reporting.read_export(spark, export_dir)


def api_direct_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest ride with a known rider, its rider and its date, before and after deleting it from a copy."""
    rides_table = deep_clone(spark, data_dir, RIDES)
    service = LookupService(spark, rides_table.path, RIDERS.path_in(data_dir))
    matched_rides = semi_join(
        rides_table.read(), RIDERS.read_in(spark, data_dir), "user_id"
    )
    latest_ride = F.max(struct("ride_id", "user_id", "start_time"))
    formatted_date = date_format(latest_ride.start_time.cast("date"), "dd-MM-yyyy")
    ride_id, user_id, day = matched_rides.agg(
        latest_ride.ride_id, latest_ride.user_id, formatted_date
    ).first()

    def run_lookups(after_delete: bool) -> list[DataFrame]:
        responses = {
            "ride": service.ride(ride_id),
            "rider_rides": service.rider_rides(user_id),
            "daily": service.daily(day),
            "rider": service.rider(user_id),
        }
        after_delete_col = lit(after_delete).alias("after_delete")
        return [
            response.select(after_delete_col, lit(name).alias("lookup"), "*")
            for name, response in responses.items()
        ]

    responses_before = run_lookups(after_delete=False)
    service.delete_ride(ride_id)
    all_responses = reduce(
        lambda acc, df: acc.unionByName(df, True),
        responses_before + run_lookups(after_delete=True),
    )
    return all_responses.filter(lit(ride_id is not None))
