"""Apply ride deletion requests from a stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from crankline import schemas
from crankline.operators.joins import broadcast_if_small, key_range_filter
from crankline.plans import lookups
from crankline.schemas import BIGINT, TIME
from crankline.session import materialize
from crankline.sources.datasets import API_REQUESTS, Dataset
from crankline.sources.table import Table
from crankline.sources.versions import Batch
from crankline.streaming.runner import Feed

DELETIONS = Dataset(
    "deletions",
    schemas.record(
        ride_id=BIGINT,
        requests=BIGINT,
        first_request_id=BIGINT,
        first_requested_at=TIME,
        rows_removed=BIGINT,
    ),
    key=("ride_id",),
)


def apply_deletes(feed: Feed, rides: Table, audit_table: Table) -> StreamingQuery:
    """Delete the requested rides and log the deletions to `audit_table`, a `DELETIONS` table."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        requests = materialize(batch_df)
        if requests.isEmpty():
            return
        # The range filter enables file skipping, and broadcasting the ids avoids shuffling the stored rows.
        range_filter = key_range_filter(requests, "ride_id")
        ride_ids = broadcast_if_small(requests.select("ride_id"))
        matched_rides = (
            rides.read(range_filter)
            .join(ride_ids, "ride_id", "left_semi")
            .select("ride_id", lit(1).alias("rows_removed"))
        )
        prior_deletions = (
            audit_table.read(range_filter)
            .join(ride_ids, "ride_id", "left_semi")
            .select(*matched_rides.columns)
        )
        removed_counts = (
            matched_rides.unionByName(prior_deletions)
            .groupBy("ride_id")
            .agg(F.sum("rows_removed").alias("rows_removed"))
        )
        # Write the audit records first, since the rows cannot be counted after they are deleted.
        audit_table.upsert(
            requests.join(removed_counts, "ride_id", "left").fillna(
                {"rows_removed": 0}
            ),
            batch,
        )
        rides.delete(requests, batch)

    audit_table.create()
    return feed.start(
        lookups.get_ride_deletions(feed.rows(API_REQUESTS)), process_batch, "update"
    )
