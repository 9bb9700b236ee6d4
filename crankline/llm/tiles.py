"""Exact pairwise comparison within hash buckets of any size, without materializing the pairs.

Each bucket is treated as a matrix whose rows are the members flagged `leads` and whose columns are all
members. The matrix is split into tiles of bounded load, which Spark distributes across the cluster. Each
(row, column) pair belongs to exactly one tile, and a tile emits at most one or two output rows per member.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from crankline.llm.links import to_star_edges
from crankline.llm.tasks import with_small_arrow_batches
from crankline.operators.joins import skew_aware_join

_ROWS_PER_OUTPUT_BATCH = 50_000


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    capacity: int,
    compare: Callable[[pa.Table], np.ndarray],
    *output_cols: str,
) -> DataFrame:
    """Apply `compare` to each tile and return the results as long columns named by `output_cols`.

    `members` has `bucket`, `id`, `leads` and `load`; `payloads` has `id` and the data to compare. `compare`
    receives each tile as a table with `bucket`, `leads`, `is_row`, `is_column` and the payload columns. A tile's
    rows and columns are each limited to a total load of roughly `capacity`. Buckets with no pair to compare
    are dropped before the join with `payloads`.
    """
    grids = members.groupBy("bucket").agg(
        ceil(F.sum(when(col("leads"), col("load"))) / capacity).alias("row_blocks"),
        ceil(F.sum("load") / capacity).alias("column_blocks"),
        count("*").alias("crowd"),
    )
    grids = grids.filter((col("crowd") > 1) & (col("row_blocks") > 0))
    joined = skew_aware_join(
        members.select("bucket", "id", "leads"), grids, "bucket"
    ).join(payloads, "id")
    tiled = joined.select(
        "bucket", "leads", inline(_tile_assignments()), *payloads.columns
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, buffer_size = [], 0
        for tile in _iter_tiles(batches):
            results.append(compare(tile))
            buffer_size += 1 + len(results[-1])
            if buffer_size >= _ROWS_PER_OUTPUT_BATCH:
                yield pa.record_batch(
                    list(np.concatenate(results).T), names=output_cols
                )
                results, buffer_size = [], 0
        if results:
            yield pa.record_batch(list(np.concatenate(results).T), names=output_cols)

    partitioned = (
        with_small_arrow_batches(tiled)
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
    )
    return partitioned.mapInArrow(
        compare_partition, ", ".join(f"{name} long" for name in output_cols)
    )


def filter_multiclass_buckets(members: DataFrame) -> DataFrame:
    """Return members of buckets with multiple `class_id` values, setting `leads` for those outside the largest class."""
    class_counts = members.groupBy("bucket", "class_id").count()
    buckets = class_counts.groupBy("bucket").agg(
        F.max(struct("count", "class_id"))["class_id"].alias("largest"),
        count("*").alias("classes"),
    )
    multiclass_members = skew_aware_join(
        members, buckets.filter(col("classes") > 1), "bucket"
    )
    return multiclass_members.select(
        "bucket", "id", "load", (col("class_id") != col("largest")).alias("leads")
    )


def get_tile_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the row members and column members in `tile`. A member may be both."""
    return np.flatnonzero(tile["is_row"].to_numpy()), np.flatnonzero(
        tile["is_column"].to_numpy()
    )


def spanning_links(
    nodes: np.ndarray, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Return edges between `nodes` that preserve the connected components of `adjacency`, with fewer edges than nodes."""
    row, column = np.nonzero(adjacency)
    return to_star_edges(np.column_stack([nodes[rows[row]], nodes[columns[column]]]))


def _tile_assignments() -> Column:
    """Return the array of tiles that a member is assigned to.

    Every member is a column in one tile per row block. A member flagged `leads` is also a row in every
    tile of its own row block.
    """
    row_blocks = col("row_blocks")
    column_blocks = col("column_blocks")
    leads = col("leads")
    own_row = pmod(xxhash64("id"), row_blocks)
    own_column = pmod(xxhash64("id"), column_blocks)

    def build_assignment(row: Column, column: Column) -> Column:
        return struct(
            (row * column_blocks + column).alias("tile"),
            (leads & (row == own_row)).alias("is_row"),
            (column == own_column).alias("is_column"),
        )

    column_tiles = transform(
        sequence(lit(0), row_blocks - 1), lambda row: build_assignment(row, own_column)
    )
    other_columns = F.filter(
        sequence(lit(0), column_blocks - 1), lambda column: column != own_column
    )
    row_tiles = transform(
        other_columns, lambda column: build_assignment(own_row, column)
    )
    return when(leads, concat(column_tiles, row_tiles)).otherwise(column_tiles)


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into one table per tile. Most tiles are small, so a grouped UDF call for each would cost far more."""
    slices, current_key = [], None
    for batch in filter(len, batches):
        keys = np.column_stack([batch["bucket"].to_numpy(), batch["tile"].to_numpy()])
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)]
        for start, stop in zip(starts, [*starts[1:], len(keys)]):
            if slices and tuple(keys[start]) != current_key:
                yield pa.Table.from_batches(slices)
                slices = []
            slices.append(batch[start:stop])
            current_key = tuple(keys[start])
    if slices:
        yield pa.Table.from_batches(slices)
