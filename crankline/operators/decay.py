"""Exponentially decayed sums, computed with window functions instead of row-by-row iteration."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, zeroifnull

from crankline.functions import clock
from crankline.operators.barrier import repartition_once
from crankline.operators.joins import skew_aware_join

# A weight this small is far below double precision, but its reciprocal does not overflow a double.
_NEGLIGIBLE = 1e-200


class DecayedSum(NamedTuple):
    """A running sum of `value * decay ** (elapsed steps)` per key, up to and including the current row."""

    value: Column
    decay: float

    @property
    def horizon(self) -> int:
        return int(math.log(_NEGLIGIBLE) / math.log(self.decay))


def with_decayed_sums(
    df: DataFrame, key: str, step_col: str, **sums: DecayedSum
) -> DataFrame:
    """Add one column per decayed sum. `step_col` must hold integers that are unique within a key.

    Steps are split into fixed-size buckets (`_era`). Each bucket takes a running sum of values scaled up by their
    offset from its start, plus the totals carried over from earlier buckets. This spreads a long series across tasks.
    """
    bucket_size = min(spec.horizon for spec in sums.values())
    bucket_offset = pmod(step_col, lit(bucket_size))
    scaled = df.withColumn(
        "_era", clock.floor_div(col(step_col), bucket_size)
    ).withColumns(
        {
            f"_{name}": value / F.pow(decay, bucket_offset)
            for name, (value, decay) in sums.items()
        }
    )
    scaled = repartition_once(scaled, [col(key), col("_era")], key, "_era")

    bucket_window = Window.partitionBy(key).orderBy("_era")

    def compute_carryover(name: str, spec: DecayedSum) -> Column:
        def decay_lagged_total(lag: int) -> Column:
            elapsed_steps = (
                col("_era") - F.lag("_era", lag).over(bucket_window)
            ) * bucket_size
            return zeroifnull(
                F.lag(f"_{name}", lag).over(bucket_window)
                * F.pow(spec.decay, elapsed_steps)
            )

        return sum(
            map(decay_lagged_total, range(1, math.ceil(spec.horizon / bucket_size) + 1))
        ).alias(f"_before_{name}")

    bucket_totals = scaled.groupBy(key, "_era").agg(
        *[F.sum(f"_{name}").alias(f"_{name}") for name in sums]
    )
    carryover = bucket_totals.select(
        key, "_era", *[compute_carryover(name, spec) for name, spec in sums.items()]
    )

    running_window = (
        Window.partitionBy(key, "_era")
        .orderBy(step_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = scaled.withColumns(
        {f"_{name}": F.sum(f"_{name}").over(running_window) for name in sums}
    )
    result_cols = [
        (
            (col(f"_{name}") + col(f"_before_{name}")) * F.pow(decay, bucket_offset)
        ).alias(name)
        for name, (_, decay) in sums.items()
    ]
    return skew_aware_join(running_sums, carryover, [key, "_era"]).select(
        *df.columns, *result_cols
    )
