"""Streaming aggregations that count each message exactly once, however late its duplicates arrive.

State holds one entry per bike and offset block, with the seen offsets and the partial aggregate containing the
block's latest message. As in `memory`, entries are bucketed under shared keys because each key costs a Python call.
"""

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, when, zeroifnull
from pyspark.sql.streaming.state import GroupState

from crankline import schemas
from crankline.streaming import memory
from crankline.streaming.memory import deduplicate_offsets

# A block spans 2**BLOCK_BITS offsets of one bike. Full rows are shuffled by block, so it is smaller than in `memory`.
BLOCK_BITS = 10

_PARTIAL_SCHEMA = "struct<part bigint, group bigint, totals array<double>>"
_STATE_SCHEMA = f"entries array<struct<bike_id bigint, block bigint, seen binary, latest {_PARTIAL_SCHEMA}>>"


def deduplicate_and_aggregate(
    df: DataFrame,
    group_column: str,
    sum_columns: Sequence[str],
    max_columns: Sequence[str],
) -> DataFrame:
    """Return an update-mode stream of partial aggregates by `bike_id`, `part` and the integer `group_column`.

    `part` is the first offset counted in a partial aggregate. A late message may start another partial for its
    group, so older groups need not stay in state; readers must combine the partials.

    Values are cast to double and nulls are ignored. If all values are null, the sum is 0 and the maximum is null.
    """
    value_columns = [*sum_columns, *max_columns]
    num_sums = len(sum_columns)
    block_bits = BLOCK_BITS

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    def compute_partials(
        message_arrays: list[np.ndarray], latest_partial: tuple | None
    ) -> list[tuple]:
        """Return the partials updated by new offsets, groups and values. `latest_partial` is prepended as a message."""
        if latest_partial:
            message_arrays = [
                np.concatenate([[previous], new])
                for previous, new in zip(latest_partial, message_arrays)
            ]
        offsets, groups, values = message_arrays
        groups, first_indices, group_indices = np.unique(
            groups, return_index=True, return_inverse=True
        )
        totals = np.hstack(
            [
                np.zeros((len(groups), num_sums)),
                np.full((len(groups), len(max_columns)), np.nan),
            ]
        )
        np.add.at(
            totals[:, :num_sums],
            group_indices,
            np.where(np.isnan(values), 0, values)[:, :num_sums],
        )
        np.fmax.at(totals[:, num_sums:], group_indices, values[:, num_sums:])
        partials = list(
            zip(offsets[first_indices].tolist(), groups.tolist(), totals.tolist())
        )
        return [
            partials[i] for i in set(group_indices[bool(latest_partial) :].tolist())
        ]

    def update_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        (entries,), changed_rows = state.getOption or ([],), {}
        bucket = {
            (bike_id, block): (bitmap, latest_partial)
            for bike_id, block, bitmap, latest_partial in entries
        }
        for chunk in chunks:
            offsets, groups, values = (
                chunk[name].to_numpy()
                for name in ("msg_offset", group_column, value_columns)
            )
            for entry_key, row_indices in chunk.groupby(
                ["bike_id", offsets >> block_bits]
            ).indices.items():
                bike_id, block = map(int, entry_key)
                bitmap, latest_partial = bucket.get((bike_id, block), (b"", None))
                new_indices, bitmap = deduplicate_offsets(
                    bitmap and zlib.decompress(bitmap), offsets[row_indices], block_bits
                )
                if len(new_indices):
                    partials = compute_partials(
                        [
                            column[row_indices[new_indices]]
                            for column in (offsets, groups, values)
                        ],
                        latest_partial,
                    )
                    bucket[bike_id, block] = zlib.compress(
                        bitmap, zlib.Z_BEST_SPEED
                    ), max(partials)
                    changed_rows |= {
                        (bike_id, part): (bike_id, part, group, *totals)
                        for part, group, totals in partials
                    }
        state.update(
            ([(*entry_key, *entry_value) for entry_key, entry_value in bucket.items()],)
        )
        output = pd.DataFrame(
            changed_rows.values(),
            columns=["bike_id", "part", group_column, *value_columns],
        )
        yield output.assign(has_bike=pd.notna(key[0]))

    block = shiftright("msg_offset", block_bits)
    block_range = shiftright(block, memory.ERA_BITS)
    hash_bucket = pmod(F.hash("bike_id", block), lit(memory.SHELVES))
    # Rows with a null bike_id go to a separate null bucket, since nulls would make pandas cast the other ids to float.
    bucket_id = when(
        col("bike_id").isNotNull(), block_range * memory.SHELVES + hash_bucket
    )
    projected = df.select(
        "bike_id",
        "msg_offset",
        group_column,
        *[col(name).cast("double") for name in value_columns],
    )
    output_types = dict.fromkeys(
        ("bike_id", "part", group_column), schemas.BIGINT
    ) | dict.fromkeys(value_columns, schemas.DOUBLE)
    output_schema = schemas.record(**output_types, has_bike=schemas.BOOLEAN)
    return (
        projected.mapInArrow(deduplicate_batches, projected.schema)
        .withColumns({"shelf": bucket_id, "bike_id": zeroifnull("bike_id")})
        .groupBy("shelf")
        .applyInPandasWithState(
            update_state, output_schema, _STATE_SCHEMA, "update", "NoTimeout"
        )
        .withColumn("bike_id", when(col("has_bike"), col("bike_id")))
        .drop("has_bike")
    )
