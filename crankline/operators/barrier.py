"""Optimizer barriers that prevent Catalyst from duplicating expensive work."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_optimizer_barrier(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the same rows behind a generator that blocks predicate pushdown and column pruning.

    Catalyst pushes a filter down by inlining the filtered column's expression, and optimizes a shared input
    separately for each branch. With the barrier, a parsed column is evaluated once and all branches
    reuse one shuffle. `passthrough_cols`, and any partitioning on them, stay visible to the optimizer.
    """
    wrapped_cols = [name for name in df.columns if name not in passthrough_cols]
    if not wrapped_cols:
        return df
    return df.select(*passthrough_cols, inline(array(struct(*wrapped_cols)))).select(
        *df.columns
    )


def repartition_once(
    df: DataFrame, partition_exprs: list[Column], *passthrough_cols: str
) -> DataFrame:
    """Repartition by expressions over `passthrough_cols`, so that branches rejoined on them share one shuffle."""
    # The join implies this not-null filter. Applying it here stops Spark from adding it to only one branch.
    non_null_df = df.filter(
        reduce(and_, [expr.isNotNull() for expr in partition_exprs])
    )
    return with_optimizer_barrier(
        non_null_df.repartition(*partition_exprs), *passthrough_cols
    )
