"""Allocate fleet-wide ride ids from per-bike ride numbers.

Each bike leases blocks of consecutive ids, indexed by ride number. Ids therefore increase with the ride
number, are stable once assigned, and require one stored row per bike for roughly every thousand rides.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from crankline import schemas
from crankline.functions.clock import floor_div
from crankline.operators.joins import key_range_filter
from crankline.sources.table import Table

IDS_PER_BLOCK = 1_024
_NUMBERING_BUCKETS = 1_024

LEASES = schemas.record(
    feed=schemas.STRING,
    bike_id=schemas.BIGINT,
    lease_no=schemas.BIGINT,
    block=schemas.BIGINT,
)


class RideIds:
    """Ride id allocator for one `feed`, the message sequence that ride numbers are scoped to.

    New ids exceed every id in the `taken` tables. Feeds that write to the same tables must share `path`.
    """

    def __init__(
        self, spark: SparkSession, path: str, feed: str, taken: Sequence[Table]
    ):
        self._leases = Table(spark, path, LEASES)
        self._feed = feed
        self._taken = taken

    def reserve(self, rides: DataFrame) -> None:
        """Lease any missing id blocks up to each bike's maximum `ride_no` in `rides`."""
        max_leases = rides.groupBy("bike_id").agg(
            floor_div(F.max("ride_no"), IDS_PER_BLOCK).alias("last_lease")
        )
        required_leases = max_leases.select(
            lit(self._feed).alias("feed"),
            "bike_id",
            explode(sequence(lit(0).cast("bigint"), "last_lease")).alias("lease_no"),
            pmod(xxhash64("bike_id"), lit(_NUMBERING_BUCKETS)).alias("group"),
        )

        def find_missing_leases(existing_leases: DataFrame) -> DataFrame:
            return required_leases.join(
                existing_leases, ["feed", "bike_id", "lease_no"], "left_anti"
            )

        def allocate_leases(existing_leases: DataFrame) -> DataFrame:
            # Interleave free blocks across hash buckets so that each bucket can number its leases independently.
            row_num = (
                row_number()
                .over(Window.partitionBy("group").orderBy("bike_id", "lease_no"))
                .cast("bigint")
            )
            block = (
                self._last_block(existing_leases)
                + (row_num - 1) * _NUMBERING_BUCKETS
                + col("group")
                + 1
            )
            return find_missing_leases(existing_leases).withColumn("block", block)

        if not find_missing_leases(self._leases.read()).isEmpty():
            self._leases.extend(allocate_leases)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `ride_id` to rows whose `bike_id` and `ride_no` have been reserved."""
        ride_no = col("ride_no")
        ride_id = (col("block") * IDS_PER_BLOCK + ride_no % IDS_PER_BLOCK).alias(
            "ride_id"
        )
        keyed_df = df.withColumn("lease_no", floor_div(ride_no, IDS_PER_BLOCK))
        return keyed_df.join(self._own(), ["bike_id", "lease_no"]).select(
            *df.columns, ride_id
        )

    def identify(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `ride_id` belongs to this feed and look up their `bike_id` and `ride_no`.

        Files whose ids all fall outside the feed's leased range are skipped.
        """
        ride_id = col("ride_id")
        leases = self._own()
        first_id = col("block") * IDS_PER_BLOCK
        id_bounds = leases.select(
            explode(array(first_id, first_id + (IDS_PER_BLOCK - 1))).alias("ride_id")
        )
        in_range = df.filter(key_range_filter(id_bounds, "ride_id"))
        matched = (
            in_range.drop("bike_id")
            .withColumn("block", floor_div(ride_id, IDS_PER_BLOCK))
            .join(leases, "block")
        )
        ride_no = col("lease_no") * IDS_PER_BLOCK + ride_id % IDS_PER_BLOCK
        return matched.withColumn("ride_no", ride_no).drop("block", "lease_no")

    def _own(self) -> DataFrame:
        return self._leases.read().filter(col("feed") == self._feed).drop("feed")

    def _last_block(self, existing_leases: DataFrame) -> int:
        """Return the highest block in use. Other writers may have advanced it since this feed's last lease."""
        block_dfs = [
            table.read().select(floor_div(col("ride_id"), IDS_PER_BLOCK))
            for table in self._taken
        ]
        used_blocks = reduce(
            DataFrame.union, block_dfs, existing_leases.select("block")
        )
        return used_blocks.agg(greatest(F.max("block"), lit(0))).first()[0]
