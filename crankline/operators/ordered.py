"""Skew-resistant window aggregates, such as running totals and as-of lookups.

`Window.partitionBy(key)` sorts all rows of a key in one task, so a hot key such as a showroom bike or guest
account stalls the job. `with_window_aggregates` splits each key's rows into consecutive blocks and evaluates
the window per block. The contribution of the other blocks comes from a summary with one row per block, joined
back on the window's existing partitioning. The result is identical to that of a standard window.
"""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    first,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
)

from crankline.functions import clock
from crankline.operators.barrier import with_optimizer_barrier, repartition_once

# A block covers 2**BLOCK_BITS consecutive integers, so it holds at most that many distinct offsets.
BLOCK_BITS = 14


@dataclass(frozen=True)
class Sequence:
    """A window partitioned by `keys`, which must be non-null, and ordered by `order`, which must have no ties.

    Each expression in `blocks` must be non-decreasing along `order`. The first splits the rows into blocks.
    Each later one splits the previous level's summary and must be constant within that level's blocks.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    blocks: tuple[Column, ...] = ()


def block_id(column: str) -> Column:
    return shiftright(column, BLOCK_BITS)


def window_by_offset(*keys: str) -> Sequence:
    return Sequence(keys, ("msg_offset",), (block_id("msg_offset"),))


def window_by_time(keys: tuple[str, ...], time: str, *tie_breakers: str) -> Sequence:
    """Build a time-ordered spec. Rows are blocked by minute, and minutes by day for keys that stay hot for years."""
    blocks = [
        clock.floor_div(clock.to_micros(col(time)), width)
        for width in (clock.MINUTE, clock.DAY)
    ]
    return Sequence(keys, (time, *tie_breakers), tuple(blocks))


class Span(Enum):
    """The window frame within a key, relative to the current row."""

    SO_FAR = "this row and all before it"
    BEFORE = "all rows before this one"
    FROM_HERE = "this row and all after it"
    AFTER = "all rows after this one"
    WHOLE = "all rows"

    @property
    def looks_ahead(self) -> bool:
        return self in (Span.FROM_HERE, Span.AFTER)

    @property
    def across_blocks(self) -> "Span":
        return {Span.SO_FAR: Span.BEFORE, Span.FROM_HERE: Span.AFTER}.get(self, self)

    def window(self, spec: Sequence) -> WindowSpec:
        # Spark evaluates growing frames in linear time but shrinking frames in quadratic time,
        # so forward-looking frames are computed as backward-looking frames in reverse sort order.
        order = [desc(name) if self.looks_ahead else asc(name) for name in spec.order]
        frame_end = {
            Span.BEFORE: -1,
            Span.AFTER: -1,
            Span.WHOLE: Window.unboundedFollowing,
        }.get(self, Window.currentRow)
        return (
            Window.partitionBy(*spec.keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of the non-null values in a window frame, or null if there are none."""

    value: Column
    span: Span = Span.SO_FAR

    def aggregate(self) -> Column:
        raise NotImplementedError

    def summarize(self, order: tuple[str, ...]) -> Column:
        """Return the partial aggregate for a block whose rows may be unsorted."""
        return self.aggregate()

    def merge(self, current_block: Column, other_blocks: Column) -> Column:
        raise NotImplementedError


class Sum(WindowAggregate):
    def aggregate(self) -> Column:
        return F.sum(self.value)

    def merge(self, current_block: Column, other_blocks: Column) -> Column:
        return coalesce(current_block + other_blocks, current_block, other_blocks)


class Min(WindowAggregate):
    def aggregate(self) -> Column:
        return F.min(self.value)

    def merge(self, current_block: Column, other_blocks: Column) -> Column:
        return least(current_block, other_blocks)


class Max(WindowAggregate):
    def aggregate(self) -> Column:
        return F.max(self.value)

    def merge(self, current_block: Column, other_blocks: Column) -> Column:
        return greatest(current_block, other_blocks)


class Nearest(WindowAggregate):
    """The nearest non-null value (an as-of lookup). Acts as `lag` or `lead` if the value is never null."""

    def aggregate(self) -> Column:
        return last(self.value, ignorenulls=True)

    def summarize(self, order: tuple[str, ...]) -> Column:
        agg_func = min_by if self.span.looks_ahead else max_by
        return agg_func(self.value, _order_key_if_not_null(self.value, order))

    def merge(self, current_block: Column, other_blocks: Column) -> Column:
        return coalesce(current_block, other_blocks)


class Farthest(WindowAggregate):
    """The farthest non-null value in the frame. For `Span.WHOLE`, this is the key's first non-null value."""

    def aggregate(self) -> Column:
        return first(self.value, ignorenulls=True)

    def summarize(self, order: tuple[str, ...]) -> Column:
        agg_func = max_by if self.span.looks_ahead else min_by
        return agg_func(self.value, _order_key_if_not_null(self.value, order))

    def merge(self, current_block: Column, other_blocks: Column) -> Column:
        return coalesce(other_blocks, current_block)


def _order_key_if_not_null(value: Column, order: tuple[str, ...]) -> Column:
    return when(value.isNotNull(), struct(*order) if len(order) > 1 else col(order[0]))


def with_window_aggregates(
    df: DataFrame, spec: Sequence, **aggregates: WindowAggregate
) -> DataFrame:
    """Add one column per window aggregate, replacing any existing column with the same name."""
    if not spec.blocks:
        return df.withColumns(
            {
                name: agg.aggregate().over(agg.span.window(spec))
                for name, agg in aggregates.items()
            }
        )

    block_cols = [f"_block_{depth}" for depth in range(len(spec.blocks), 0, -1)]
    block_key = (*spec.keys, block_cols[0])
    repartitioned = repartition_once(
        df, [*map(col, spec.keys), spec.blocks[0]], *spec.keys, *spec.order
    )
    blocked = repartitioned.withColumns(dict(zip(block_cols, spec.blocks)))

    carry_cols = {name: f"_others_{name}" for name in aggregates}
    block_summary = blocked.groupBy(*spec.keys, *block_cols).agg(
        *[
            agg.summarize(spec.order).alias(carry_cols[name])
            for name, agg in aggregates.items()
        ]
    )
    carryover = with_window_aggregates(
        block_summary,
        Sequence(
            spec.keys,
            (block_cols[0],),
            tuple(col(block_col) for block_col in block_cols[1:]),
        ),
        **{
            carry_cols[name]: type(agg)(col(carry_cols[name]), agg.span.across_blocks)
            for name, agg in aggregates.items()
        },
    ).select(*block_key, *carry_cols.values())
    # Most keys fit in one block and have no carryover, so filtering keeps the join small. The barrier prevents
    # predicate pushdown, which would double the optimizer's constraint set with every aggregate.
    has_carryover = greatest(
        lit(False), *[col(name).isNotNull() for name in carry_cols.values()]
    )
    carryover = with_optimizer_barrier(carryover, *block_key).filter(has_carryover)

    local_aggs = {
        name: agg for name, agg in aggregates.items() if agg.span is not Span.WHOLE
    }
    joined = with_window_aggregates(
        blocked, Sequence(block_key, spec.order), **local_aggs
    ).join(carryover, list(block_key), "left")
    merged_cols = {
        name: (
            agg.merge(col(name), col(carry_cols[name]))
            if name in local_aggs
            else col(carry_cols[name])
        )
        for name, agg in aggregates.items()
    }
    return joined.withColumns(merged_cols).select(
        *dict.fromkeys([*df.columns, *aggregates])
    )


def with_run_numbers(
    df: DataFrame, spec: Sequence, name: str, *columns: str
) -> DataFrame:
    """Number each key's runs from 1. A new run starts when any of `columns` changes value, ignoring nulls."""
    previous_values = {
        f"_last_{column}": Nearest(col(column), Span.BEFORE) for column in columns
    }
    has_changed = greatest(
        lit(False),
        *[col(curr) != col(prev) for curr, prev in zip(columns, previous_values)],
    )
    change_counts = with_window_aggregates(
        with_window_aggregates(df, spec, **previous_values),
        spec,
        _changes=Sum(has_changed.cast("int")),
    )
    return change_counts.select(*df.columns, (col("_changes") + 1).alias(name))
