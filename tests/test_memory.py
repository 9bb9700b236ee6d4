"""Per-bike streaming state is correct for any arrival order and stays compact."""

import json
import random
from dataclasses import astuple

import numpy as np
import pytest

from crankline.streaming.memory import Bike, ReplayBoundary, Marker, deduplicate_offsets


def make_marks(kinds, offsets):
    def make_marker(offset, kind):
        return Marker(
            offset,
            int("S" in kind),
            "E" in kind,
            f"rider {offset}" if "R" in kind else None,
        )

    return [make_marker(offset, kinds[offset]) for offset in offsets if kinds[offset]]


@pytest.mark.parametrize("border", ReplayBoundary)
def test_replay_point_summarizes_all_earlier_markers(border):
    for seed in range(400):
        rng = random.Random(seed)
        kinds = rng.choices(
            [
                "",
                "R",
                *(["S", "E", "ER", "SR"] if border is ReplayBoundary.RIDE else []),
            ],
            k=60,
        )
        arrival_batch = [
            rng.randrange(12) if rng.random() < 0.2 else offset // 5
            for offset in range(60)
        ]
        state = Bike()
        for batch_id in sorted(set(arrival_batch)):
            seen, new = (
                [n for n in range(60) if arrival_batch[n] in ids]
                for ids in (range(batch_id), [batch_id])
            )
            result = state.take(
                make_marks(kinds, new[::-1]), new[0], new[-1], batch_id, border
            )
            state, is_late = (
                Bike.restore(json.dumps(astuple(state))),
                bool(seen) and new[0] < seen[-1],
            )
            first, *later = result["points"]
            replay_point = [
                first,
                *[
                    point
                    for point in later
                    if not is_late or point["sealed_at"] < new[0]
                ],
            ][-1]

            for summary, last_offset in (
                (replay_point, replay_point["offset"]),
                (result, 60),
            ):
                prior_markers = make_marks(
                    kinds, [offset for offset in seen if offset <= last_offset]
                )
                assert summary["starts"] == sum(m.starts for m in prior_markers)
                assert summary["sign_in"] == next(
                    (m.sign_in for m in prior_markers[::-1] if m.sign_in), None
                )
            replayed = [
                offset
                for offset in sorted(seen + new)
                if offset > replay_point["offset"]
            ]
            assert result["high"] == max(seen, default=None) and set(new) <= set(
                replayed
            )
            assert replay_point["batch"] <= min(
                arrival_batch[offset] for offset in replayed
            )
            if replay_point["offset"] >= 0 and border is ReplayBoundary.RIDE:
                next_marker = next(
                    kinds[offset][0] for offset in replayed if kinds[offset].strip("R")
                )
                assert (kinds[replay_point["offset"]][0], next_marker) == ("E", "S")


def test_duplicate_sign_ins_are_ignored():
    for seed in range(400):
        rng = random.Random(seed)
        kinds = rng.choices(["", "R"], k=60)
        expected = Bike()
        actual = Bike()
        seen = set()
        for batch_id in range(12):
            offsets = rng.choices(range(5 * batch_id + 5), k=3) + rng.choices(
                range(5 * batch_id, 5 * batch_id + 5), k=4
            )
            args = min(offsets), max(offsets), batch_id, ReplayBoundary.SIGN_IN
            assert actual.take(make_marks(kinds, offsets), *args) == expected.take(
                make_marks(kinds, {*offsets} - seen), *args
            )
            assert actual == expected
            seen.update(offsets)


def test_long_history_keeps_state_small_and_late_replay_short():
    state, kinds = Bike(), ["S", "", "E"] * 5_000
    for ride in range(5_000):
        offsets = range(3 * ride, 3 * ride + 3)
        result = state.take(
            make_marks(kinds, offsets),
            offsets[0],
            offsets[-1],
            2 * ride,
            ReplayBoundary.RIDE,
        )
    assert (
        len(state.points) <= 26
        and len(state.marks) == 2
        and result["points"][-1]["batch"] == 2 * 4_999
    )
    assert (
        state.take([], 3 * 4_900 + 1, 3 * 4_900 + 1, 10_000, ReplayBoundary.RIDE)[
            "points"
        ][0]["offset"]
        >= 3 * 4_800
    )


def test_deduplicates_offsets_within_and_across_batches():
    offsets = np.array([-3, -8, -3, -1])
    new_indices, bitmap = deduplicate_offsets(b"", offsets, block_bits=3)
    assert offsets[new_indices].tolist() == [-8, -3, -1] and len(bitmap) == 1
    assert deduplicate_offsets(bitmap, np.array([-1, -2]), block_bits=3)[
        0
    ].tolist() == [1]
