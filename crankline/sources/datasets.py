"""Definitions of the fleet's datasets, with readers that apply their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crankline import schemas
from crankline.session import with_defaults
from crankline.sources.table import Table, with_day


@dataclass(frozen=True)
class Dataset:
    """A table definition. Deletes match on `key`, and `dated_by` is the timestamp column for daily partitioning."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    dated_by: str | None = None

    def path_in(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def table(self, spark: SparkSession, path: str) -> Table:
        return Table(
            with_defaults(spark), path, self.schema, self.key, dated_by=self.dated_by
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a `Table` or plain Parquet files."""
        table = self.table(spark, path)
        if table.exists():
            return table.read()
        return spark.read.schema(self.schema).parquet(path).select(*self.schema.names)

    def read_with_day(self, spark: SparkSession, path: str) -> DataFrame:
        """Like `read`, but include the day column so that date filters can prune partitions."""
        table = self.table(spark, path)
        return (
            table.read_with_day()
            if table.exists()
            else with_day(self.read(spark, path), self.dated_by)
        )

    def read_in(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset from its standard path under `data_dir`."""
        return self.read(spark, self.path_in(data_dir))


MESSAGES = Dataset("bike_messages", schemas.MESSAGES, ("bike_id", "msg_offset"))
STAGED_LOGS = Dataset("staged_logs", schemas.STAGED_LOGS, ("ride_id", "msg_offset"))
RIDES = Dataset("rides", schemas.RIDES, ("ride_id",), dated_by="start_time")
RIDERS = Dataset("riders", schemas.RIDERS, ("user_id",))
API_REQUESTS = Dataset("api_requests", schemas.API_REQUESTS, ("request_id",))
REPORT_RUNS = Dataset("report_runs", schemas.REPORT_RUNS, ("run_id",))

ALL = (MESSAGES, STAGED_LOGS, RIDES, RIDERS, API_REQUESTS, REPORT_RUNS)


def get_dataset(name: str) -> Dataset:
    return {dataset.name: dataset for dataset in ALL}[name]
