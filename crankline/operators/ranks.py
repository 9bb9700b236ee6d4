"""Exact order statistics without shuffling all of a group's values to a single partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from crankline.functions import clock
from crankline.operators.ordered import Sequence, Span, Sum, with_window_aggregates


def rank_distinct_values(
    df: DataFrame, key: str, value_col: str, block_width: int
) -> DataFrame:
    """Return one row per key and distinct integer value, with `copies`, `last_rank` and the key's `ranked` total.

    Nulls are counted in `copies` but are not ranked. A task ranks at most `block_width` values at a time.
    """
    value_counts = df.groupBy(key, value_col).agg(count("*").alias("copies"))
    non_null_count = when(col(value_col).isNotNull(), col("copies")).otherwise(0)
    block = clock.floor_div(coalesce(value_col, lit(0)), block_width)
    return with_window_aggregates(
        value_counts,
        Sequence((key,), (value_col,), (block,)),
        last_rank=Sum(non_null_count),
        ranked=Sum(non_null_count, Span.WHOLE),
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate the output of `rank_distinct_values` to the value at the given 1-based rank."""
    return F.min(when(col("last_rank") >= rank, col(value_col)))


def percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile: the value at rank ceil(n * percent / 100)."""
    return value_at_rank(value_col, clock.floor_div(col("ranked") * percent + 99, 100))


def median(value_col: str) -> Column:
    """Return the middle value, or the mean of the two middle values if the count is even."""
    return (
        percentile(value_col, 50)
        + value_at_rank(value_col, clock.floor_div(col("ranked"), 2) + 1)
    ) / 2
