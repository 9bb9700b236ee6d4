"""Per-bike streaming state, kept in Spark's state store.

Seen offsets are tracked in one bitmap per bike and offset block, which spreads a high-volume bike across many
tasks. The bike-level entry receives only ride markers and sign-ins, and keeps a few points from which the bike's
lines can be replayed. Log lines are never stored in state.

Passing a state key to Python costs far more than updating an entry, so entries are grouped into buckets that
share a key.
"""

import json
import sys
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from enum import Enum

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, pmod, shiftright
from pyspark.sql.streaming.state import GroupState

from crankline.operators import ordered
from crankline.operators.barrier import repartition_once

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Entries are hashed into SHELVES buckets per 2**ERA_BITS consecutive blocks, so a bucket does not grow without
# bound as history accumulates. Both values are part of the persisted state layout.
SHELVES, ERA_BITS = 1_024, 5

_INPUT_SCHEMA = "bike_id bigint, block bigint, msg_offset bigint, offsets array<bigint>, mark string"
_STATE_SCHEMA = "bike_ids array<bigint>, blocks array<bigint>, entries array<binary>"
_BEFORE_ALL, _AFTER_ALL = -(2**63), 2**63 - 1
_REPLAY_POINT_SCHEMA = "struct<offset bigint, sealed_at bigint, starts bigint, sign_in string, batch bigint>"
_REPORT_SCHEMA = f"high bigint, starts bigint, sign_in string, has_end boolean, extends_ride boolean, points array<{_REPLAY_POINT_SCHEMA}>"


class ReplayBoundary(Enum):
    """Where a job can start a replay: after an end marker that is followed by a start marker, or at a sign-in."""

    RIDE = "ride"
    SIGN_IN = "sign_in"


@dataclass
class Marker:
    """A ride marker or sign-in.

    `batch` is the earliest batch that can contain a line with a higher offset, or None if there is no such line yet.
    """

    offset: int
    starts: int
    is_end: bool
    sign_in: str | None
    batch: int | None = None


@dataclass
class ReplayPoint:
    """A replay boundary after `offset`, with the start marker count and latest sign-in up to that offset.

    It stays valid only while no late line arrives with an offset below `sealed_at`. `batch` is the earliest batch
    that can contain a line after the boundary.
    """

    offset: int
    sealed_at: int
    batch: int | None
    starts: int = 0
    sign_in: str | None = None
    sign_in_offset: int = _BEFORE_ALL
    serial: int = 0

    def absorb(self, marker: Marker) -> None:
        self.starts += marker.starts
        if marker.sign_in is not None and marker.offset >= self.sign_in_offset:
            self.sign_in, self.sign_in_offset = marker.sign_in, marker.offset


@dataclass
class Bike:
    """A bike's state: its highest offset, retained replay points, and the markers after the last point.

    Older replay points are retained at exponentially wider intervals. Their number therefore grows logarithmically
    with the history, and the nearest one before a late line is never more than twice as far back as that line.
    """

    high: int | None = None
    points: list[ReplayPoint] = field(default_factory=list)
    marks: list[Marker] = field(default_factory=list)

    @classmethod
    def restore(cls, serialized: str) -> "Bike":
        high, points, markers = json.loads(serialized)
        return cls(
            high,
            [ReplayPoint(*point) for point in points],
            [Marker(*marker) for marker in markers],
        )

    def stored(self) -> str:
        points, markers = (
            [list(vars(item).values()) for item in items]
            for items in (self.points, self.marks)
        )
        return json.dumps([self.high, points, markers])

    def take(
        self,
        new_markers: list[Marker],
        lowest: int,
        highest: int,
        batch: int,
        boundary: ReplayBoundary,
    ) -> dict:
        """Apply a batch's offset range and markers, and return a report of the prior state needed to process it.

        Duplicate sign-ins are allowed, but each start or end marker must be passed only once.
        """
        self.points = self.points or [ReplayPoint(_BEFORE_ALL, _BEFORE_ALL, batch)]
        previous_high = _BEFORE_ALL if self.high is None else self.high
        prior_state = replace(self.points[-1])
        for marker in self.marks:
            prior_state.absorb(marker)
        self._place(new_markers, previous_high, batch)
        ride_markers = [
            marker for marker in self.marks if marker.starts or marker.is_end
        ]
        report = {
            "high": self.high,
            "starts": prior_state.starts,
            "sign_in": prior_state.sign_in,
            "has_end": any(marker.is_end for marker in new_markers),
            "extends_ride": any(
                previous.is_end
                and current.is_end
                and previous.offset <= previous_high < current.offset
                for previous, current in zip(ride_markers, ride_markers[1:])
            ),
        }
        self.high = max(previous_high, highest)
        for marker in self.marks:
            marker.batch = (
                None if marker.offset == self.high and marker.is_end else marker.batch
            )
        self._cut_at_borders(boundary)

        prior_points = [point for point in self.points if point.offset <= previous_high]
        last_valid_index = max(
            i
            for i, point in enumerate(prior_points)
            if i == 0 or point.sealed_at < lowest
        )
        self._thin_out()
        return report | {
            "points": [vars(point) for point in prior_points[last_valid_index:]]
        }

    def _place(self, new_markers: list[Marker], previous_high: int, batch: int) -> None:
        for marker in (
            marker for marker in new_markers if marker.offset <= previous_high
        ):
            for point in self.points:
                if marker.offset <= point.offset:
                    point.absorb(marker)
                elif marker.is_end and marker.offset < point.sealed_at:
                    point.sealed_at = _AFTER_ALL
        last_point = self.points[-1]
        markers_by_offset = {
            marker.offset: marker for marker in (*new_markers, *self.marks)
        }
        self.marks = [
            markers_by_offset[offset]
            for offset in sorted(markers_by_offset)
            if offset > last_point.offset
        ]
        for previous, marker in zip([last_point, *self.marks], self.marks):
            if marker.batch is None:
                marker.batch = (
                    batch if marker.offset >= previous_high else previous.batch
                )

    def _cut_at_borders(self, boundary: ReplayBoundary) -> None:
        running_state = replace(self.points[-1])
        ride_end_point = None
        for marker in self.marks:
            if boundary is ReplayBoundary.SIGN_IN:
                self._add(
                    replace(
                        running_state, offset=marker.offset - 1, batch=marker.batch
                    ),
                    marker,
                )
            elif marker.starts and ride_end_point:
                self._add(ride_end_point, marker)
                ride_end_point = None
            running_state.absorb(marker)
            if marker.is_end:
                ride_end_point = replace(
                    running_state, offset=marker.offset, batch=marker.batch
                )
        self.marks = [
            marker for marker in self.marks if marker.offset > self.points[-1].offset
        ]

    def _add(self, point: ReplayPoint, confirming_marker: Marker) -> None:
        if point.offset > self.points[-1].offset:
            self.points.append(
                replace(
                    point,
                    sealed_at=confirming_marker.offset,
                    serial=self.points[-1].serial + 1,
                )
            )

    def _thin_out(self) -> None:
        """Prune replay points. One whose serial number is divisible by 2**k is kept for the next 2**(k + 2) points."""
        latest_serial = self.points[-1].serial
        self.points = [
            p
            for p in self.points
            if not p.serial or latest_serial - p.serial < 4 * (p.serial & -p.serial)
        ]


def deduplicate_offsets(
    bitmap: bytes, offsets: np.ndarray, block_bits: int
) -> tuple[np.ndarray, bytes]:
    """Return the first index of each unseen offset in one block's `offsets`, and the block's updated bitmap."""
    seen = np.unpackbits(
        np.frombuffer(bytes(bitmap).ljust(2**block_bits // 8 + 1, b"\0"), np.uint8)
    )
    bits, first_indices = np.unique(offsets % 2**block_bits, return_index=True)
    first_indices = first_indices[seen[bits] == 0]
    seen[bits] = 1
    return first_indices, np.packbits(seen).tobytes().rstrip(b"\0")


def _deduplicate_markers(df: DataFrame) -> DataFrame:
    """Drop duplicate markers from `df`. Both branches reuse one shuffle instead of rescanning the source."""
    key_columns = ["bike_id", "msg_offset"]
    repartitioned = repartition_once(df, [*map(col, key_columns)], *key_columns)
    is_marker = col("mark").isNotNull()
    return repartitioned.where(~is_marker).union(
        repartitioned.where(is_marker).dropDuplicates(key_columns)
    )


def track_seen_offsets(
    messages: DataFrame, boundary: ReplayBoundary | None = None
) -> DataFrame:
    """Return a stream of the new offsets and state reports for each batch of `messages`.

    Rows with `fresh` list the previously unseen offsets of a `bike_id`. If `boundary` is set, ride markers and
    sign-ins must carry their `Marker` as JSON in `mark`, and each bike in the batch also gets a `report` row:

    high          the highest offset before this batch
    starts        the number of start markers before this batch
    sign_in       the latest sign-in before this batch
    has_end       whether the batch contains a new end marker
    extends_ride  whether such a marker extends a ride that ended in an earlier batch
    points        the replay points up to `high` that the batch may need to replay from
    """
    block_bits = ordered.BLOCK_BITS

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per block, marker and bike (min and max offset), removing duplicates before the shuffle."""
        for batch in batches:
            table = pa.table(batch)
            by_block = table.group_by(["bike_id", "block"], use_threads=False)
            blocks = by_block.aggregate(
                [("msg_offset", "min"), ("msg_offset", "distinct")]
            )
            blocks = blocks.rename_columns(
                {"msg_offset_min": "msg_offset", "msg_offset_distinct": "offsets"}
            )
            output_tables = [
                blocks.append_column("mark", pa.nulls(len(blocks), pa.string()))
            ]
            if boundary:
                offset_ranges = (
                    table.group_by("bike_id", use_threads=False)
                    .aggregate([("msg_offset", "min_max")])
                    .flatten()
                )
                bounds = pa.array(
                    np.column_stack(offset_ranges.columns[1:]).tolist(),
                    pa.list_(pa.int64()),
                )
                bike_rows = pa.table(
                    {
                        "bike_id": offset_ranges["bike_id"],
                        "msg_offset": offset_ranges.column(1),
                        "offsets": bounds,
                    }
                )
                markers = table.select(["bike_id", "msg_offset", "mark"]).drop_null()
                markers = markers.group_by(
                    markers.schema.names, use_threads=False
                ).aggregate([])
                output_tables += [
                    rows.append_column("block", pa.repeat(_BEFORE_ALL, len(rows)))
                    for rows in (bike_rows, markers)
                ]
            yield from pa.concat_tables(
                output_tables, promote_options="permissive"
            ).to_batches()

    def update_state(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Update one state bucket, deserializing only the entries affected by the batch."""
        bike_ids, blocks, entries = state.getOption or ([], [], [])
        bucket = dict(zip(zip(bike_ids, blocks), entries))
        offsets_by_block = defaultdict(list)
        new_markers = defaultdict(list)
        output_rows = []
        for chunk in chunks:
            columns = (
                chunk[name].tolist() for name in ("bike_id", "block", "offsets", "mark")
            )
            for bike_id, block, offsets, marker_json in zip(*columns):
                if offsets is None:
                    new_markers[bike_id].append(Marker(**json.loads(marker_json)))
                else:
                    offsets_by_block[bike_id, block].append(offsets)
        for (bike_id, block), offset_arrays in offsets_by_block.items():
            serialized = (
                zlib.decompress(bucket[bike_id, block])
                if (bike_id, block) in bucket
                else b""
            )
            offsets = np.concatenate(offset_arrays)
            new_offsets = None
            report = None
            if block == _BEFORE_ALL:
                bike = Bike.restore(serialized) if serialized else Bike()
                batch = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
                lowest = int(offsets.min())
                highest = int(offsets.max())
                report = json.dumps(
                    bike.take(new_markers[bike_id], lowest, highest, batch, boundary)
                )
                serialized = bike.stored().encode()
            else:
                new_indices, serialized = deduplicate_offsets(
                    serialized, offsets, block_bits
                )
                new_offsets = offsets[new_indices].tolist()
            bucket[bike_id, block] = zlib.compress(serialized, zlib.Z_BEST_SPEED)
            output_rows.append((bike_id, new_offsets, report))
        state.update((*map(list, zip(*bucket)), list(bucket.values())))
        yield pd.DataFrame(output_rows, columns=["bike_id", "fresh", "report"])

    block = ordered.block_id("msg_offset").alias("block")
    state_input = messages.select(
        "bike_id", block, "msg_offset", *(["mark"] if boundary else [])
    ).mapInArrow(pre_aggregate, _INPUT_SCHEMA)
    # Start markers are counted, so they must be deduplicated. Sign-ins are idempotent and need no state store.
    state_input = (
        _deduplicate_markers(state_input)
        if boundary is ReplayBoundary.RIDE
        else state_input
    ).drop("msg_offset")
    bucket_columns = {
        "shelf": pmod(F.hash("bike_id", "block"), lit(SHELVES)),
        "era": shiftright("block", ERA_BITS),
    }
    # Rows with a null bike or offset have no state entry, and nulls would make pandas cast the ids to float.
    grouped = (
        state_input.dropna(subset=["bike_id", "block"])
        .withColumns(bucket_columns)
        .groupBy(*bucket_columns)
    )
    state_updates = grouped.applyInPandasWithState(
        update_state,
        "bike_id bigint, fresh array<bigint>, report string",
        _STATE_SCHEMA,
        "append",
        "NoTimeout",
    )
    return state_updates.withColumn("report", from_json("report", _REPORT_SCHEMA))
