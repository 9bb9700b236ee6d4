"""Table maintenance jobs: deletes, compaction, pruning and incremental merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from crankline import schemas
from crankline.functions import energy
from crankline.operators.joins import broadcast_if_small, semi_join, anti_join
from crankline.plans import lookups, staging
from crankline.plans import riders as rider_plans
from crankline.plans import rides as ride_plans
from crankline.session import materialize
from crankline.sources.table import Table, publish
from crankline.sources.versions import Batch

PROFILES = schemas.record(
    **{
        name: schemas.RIDERS[name].dataType
        for name in ("user_id", *rider_plans.PROFILE_FIELDS)
    }
)

_ROW_COUNT_COLUMNS = ("rows_before", "rows_added", "rows_removed")
DAILY_TOTALS = schemas.record(
    ride_date=schemas.DATE,
    **dict.fromkeys(_ROW_COUNT_COLUMNS, schemas.BIGINT),
    rows_after=schemas.BIGINT,
    kilojoules_after=schemas.DOUBLE,
)


def delete_rides(requests: DataFrame, rides: Table) -> None:
    """Apply all ride deletion requests in a single commit. Only the deleted ids are written."""
    rides.delete(lookups.get_ride_deletions(requests))


def compact_rides(rides: DataFrame, path: str) -> DataFrame:
    """Drop duplicates caused by loader reruns and write `rides` partitioned by date."""
    return publish(
        ride_plans.compacted(rides), path, partition_by=("ride_date",)
    ).read()


def prune_staged(staged: Table, rides: DataFrame) -> DataFrame:
    """Deduplicate `staged` and drop already loaded rides, keeping each bike's latest as its resume point.

    Returns the action taken for each staged ride.
    """
    pruning_plan = materialize(staging.plan_pruning(staged.read(), rides))
    pruned_ids = broadcast_if_small(
        pruning_plan.filter(col("action") == "pruned").select("ride_id")
    )
    staged.rewrite(lambda df: df.join(pruned_ids, "ride_id", "left_anti").distinct())
    remaining_counts = (
        staged.read().groupBy("ride_id").agg(count("*").alias("rows_after"))
    )
    return pruning_plan.join(remaining_counts, "ride_id", "left").fillna(
        {"rows_after": 0}
    )


def upsert_profiles(staged: DataFrame, riders: DataFrame, path: str) -> DataFrame:
    """Upsert the latest staged rider details into the profile table, seeding it from `riders` if missing.

    Only changed profiles are written. Returns every profile with the action taken.
    """
    profiles = Table(staged.sparkSession, path, PROFILES, key=("user_id",))
    if not profiles.exists():
        profiles.replace(
            rider_plans.get_max_per_rider(riders, *rider_plans.PROFILE_FIELDS)
        )
    merged = materialize(rider_plans.merged_profiles(profiles.read(), staged))
    profiles.upsert(merged.filter(col("action") != "unchanged"))
    return merged


def merge_daily_totals(
    rides: Table, staged: DataFrame, requests: DataFrame, path: str, batch: Batch
) -> DataFrame:
    """Load `staged` into `rides`, apply the deletions in `requests`, and merge both into the daily totals.

    Totals are updated incrementally after the first run, so all later changes to `rides` must go through
    this function. `batch` identifies the change set, so a retry does not double-count. Deleted keys are
    kept as tombstones in `<path>.removed`, so a deleted ride that is still staged is not reloaded.
    """
    totals = Table(rides.spark, path, DAILY_TOTALS)
    existing_rides = rides.read()
    tombstones = Table(rides.spark, f"{path}.removed", schemas.RIDES[:2])
    if not totals.exists():
        totals.replace(
            _aggregate_by_date(_to_total_deltas(existing_rides, "rows_before"))
        )

    deleted_ids = lookups.get_ride_deletions(requests)
    processed_keys = existing_rides.select(*tombstones.schema.names).union(
        tombstones.read()
    )
    added = materialize(
        anti_join(
            ride_plans.from_staged(staged), processed_keys, *tombstones.schema.names
        )
    )
    removed = materialize(
        semi_join(existing_rides.unionByName(added), deleted_ids, "ride_id")
    )
    deltas = _to_total_deltas(added, "rows_added").unionByName(
        _to_total_deltas(removed, "rows_removed", sign=-1)
    )
    totals.rewrite(
        lambda df: _aggregate_by_date(df.drop("rows_after").unionByName(deltas)), batch
    )
    tombstones.change(add=removed, batch=batch)
    rides.change(
        remove=deleted_ids, add=anti_join(added, deleted_ids, "ride_id"), batch=batch
    )
    return totals.read()


def _to_total_deltas(rides: DataFrame, count_column: str, sign: int = 1) -> DataFrame:
    return rides.select(
        col("start_time").cast("date").alias("ride_date"),
        *[lit(int(name == count_column)).alias(name) for name in _ROW_COUNT_COLUMNS],
        (col("total_power_kilojoules") * sign).alias("kilojoules_after"),
    )


def _aggregate_by_date(totals: DataFrame) -> DataFrame:
    before, added, removed = (F.sum(name).alias(name) for name in _ROW_COUNT_COLUMNS)
    kilojoules = F.sum(energy.to_hundredths("kilojoules_after")) / 100
    return totals.groupBy("ride_date").agg(
        before,
        added,
        removed,
        (before + added - removed).alias("rows_after"),
        kilojoules.alias("kilojoules_after"),
    )
