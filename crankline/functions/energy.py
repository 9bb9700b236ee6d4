"""Fixed-point helpers for exact sums of power and energy.

Power has eight decimal places and stored energy has two. Each is scaled to an integer held in a double.
These sums are exact up to 2**53, so they are independent of row order and equal totals compare equal. Unlike
high-precision decimals, they stay on the fast aggregation path and cannot overflow on an outlier reading.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, rint

UNITS_PER_WATT = 1e8


def to_power_units(watts: Column) -> Column:
    return rint(watts * UNITS_PER_WATT)


def to_kilojoules(power_units: Column) -> Column:
    """Convert a sum of `to_power_units` values to kilojoules, assuming one second per reading; 0 if null."""
    return coalesce(power_units, lit(0.0)) / (UNITS_PER_WATT * 1_000)


def to_rounded_kilojoules(power_units: Column) -> Column:
    """Like `to_kilojoules`, but rounded half-even to two decimal places."""
    return rint(coalesce(power_units, lit(0.0)) / (UNITS_PER_WATT * 10)) / 100


def to_hundredths(column: str = "total_power_kilojoules") -> Column:
    """Scale stored kilojoules to an integer number of hundredths."""
    return rint(col(column) * 100)
