"""Serve individual lookup requests directly from the stored tables."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from crankline import schemas
from crankline.plans import lookups
from crankline.sources.datasets import RIDERS, RIDES
from crankline.sources.table import DAY_COLUMN


@dataclass(frozen=True)
class LookupService:
    """Ride and rider lookups. Each call reads the current table state and prunes the scan by id or date.

    Unknown ids return no rows. Use `as_json` to serialize a result to the service's record format.
    """

    spark: SparkSession
    rides_path: str
    riders_path: str | None = None

    def ride(self, ride_id: int) -> DataFrame:
        return RIDES.read(self.spark, self.rides_path).filter(col("ride_id") == ride_id)

    def rider_rides(self, user_id: int) -> DataFrame:
        return RIDES.read(self.spark, self.rides_path).filter(col("user_id") == user_id)

    def rider(self, user_id: int) -> DataFrame:
        """Return the rider's profiles with ride count and average heart rate, or no rows if they have no rides."""
        profiles = RIDERS.read(self.spark, self.riders_path).filter(
            col("user_id") == user_id
        )
        return lookups.with_ride_totals(
            profiles, lookups.compute_ride_totals(self.rider_rides(user_id))
        )

    def daily(
        self, date_str: str | None = None, today: date | None = None
    ) -> DataFrame:
        """Return rides starting on a DD-MM-YYYY date (default today), sorted by `ride_id`. Malformed dates raise."""
        ride_date = (
            (today or datetime.now(UTC).date())
            if date_str is None
            else lookups.parse_date(date_str)
        )
        rides = RIDES.read_with_day(self.spark, self.rides_path)
        daily_rides = rides.filter(
            col(DAY_COLUMN) == lit(ride_date.isoformat()).cast("date")
        )
        return daily_rides.drop(DAY_COLUMN).orderBy("ride_id", "user_id")

    def delete_ride(self, ride_id: int) -> int:
        """Delete all rows of a ride in a single commit and return the deleted row count."""
        row_count = self.ride(ride_id).count()
        if row_count:
            key_df = self.spark.range(1).select(
                lit(ride_id).cast("bigint").alias("ride_id")
            )
            RIDES.table(self.spark, self.rides_path).delete(key_df)
        return row_count


def as_json(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON string in a single `record` column."""
    return df.select(to_json(struct(*df.columns), schemas.JSON_OPTIONS).alias("record"))
