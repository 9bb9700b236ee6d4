"""Helpers for joining a large DataFrame to a lookup with one aggregated row per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from crankline.operators.barrier import with_optimizer_barrier

# At this row count, a lookup with an ID and a short label builds a hash table of about 200 MB.
MAX_BROADCAST_ROWS = 3_000_000


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with a plan that lets adaptive query execution (AQE) handle skew.

    AQE broadcasts `lookup_df` if it is small at runtime and otherwise splits the skewed partitions of `df`,
    but only when both sides come directly from a shuffle. A lookup that was just grouped by the join key
    would skip its shuffle, so an optimizer barrier hides its partitioning.
    """
    return df.join(
        with_optimizer_barrier(lookup_df), on if isinstance(on, str) else list(on), how
    )


def semi_join(df: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    return skew_aware_join(
        df, other_df.select(*keys).distinct(), keys, "left_semi"
    ).select(*df.columns)


def anti_join(df: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    return skew_aware_join(
        df, other_df.select(*keys).distinct(), keys, "left_anti"
    ).select(*df.columns)


def key_range_filter(df: DataFrame, key: str) -> Column:
    """Return a predicate limiting `key` to its min/max range in `df`. Unlike a join, this enables file skipping."""
    key_type = df.schema[key].dataType
    min_key, max_key = df.agg(
        F.min(key).cast("string"), F.max(key).cast("string")
    ).first()
    return col(key).between(lit(min_key).cast(key_type), lit(max_key).cast(key_type))


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small enough.

    AQE would also choose a broadcast, but only after it has started shuffling the other side of the join.
    That shuffle is worth avoiding when the other side is raw log text.
    """
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )
