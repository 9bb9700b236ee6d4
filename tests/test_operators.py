"""Test the generic operators against brute-force implementations on skewed inputs with one hot key."""

import random
import statistics
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from crankline.functions import clock
from crankline.operators import components, ranks, throttle
from crankline.operators.decay import DecayedSum, with_decayed_sums
from crankline.operators.joins import semi_join, anti_join
from crankline.operators.ordered import (
    Farthest,
    Max,
    Min,
    Nearest,
    Sequence,
    Span,
    Sum,
    window_by_offset,
    with_run_numbers,
    with_window_aggregates,
)
from tests import fleet
from tests.comparing import assert_same_rows

SERIES_SCHEMA = "key bigint, msg_offset bigint, value bigint"


def generate_series(seed, values, lengths=(150, 20, 3, 1)):
    """Return random (key, offset, value) rows sorted by key and offset."""
    rng = random.Random(seed)
    return [
        (key, offset, rng.choice(values))
        for key, length in enumerate(lengths)
        for offset in sorted(rng.sample(range(-60, 2 * length), length))
    ]


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


@pytest.mark.parametrize("widths", [(), (4,), (2, 16)])
def test_window_aggregates_match_brute_force(spark, widths):
    rows = generate_series(1, [None] * 12 + [-3, 0, 5, 8])
    blocks = tuple(clock.floor_div(col("msg_offset"), width) for width in widths)
    agg_classes = (Sum, Min, Max, Farthest, Nearest)
    aggregates = {
        f"{span.name}_{cls.__name__}": cls(col("value"), span)
        for span in Span
        for cls in agg_classes
    }
    del aggregates["WHOLE_Nearest"]

    expected = []
    for group in group_by_key(rows):
        values = [value for _, _, value in group]
        for i, row in enumerate(group):
            agg_values = []
            for frame in (
                values[: i + 1],
                values[:i],
                values[i:][::-1],
                values[i + 1 :][::-1],
                values,
            ):
                non_null = [value for value in frame if value is not None]
                agg_values += (
                    [
                        sum(non_null),
                        min(non_null),
                        max(non_null),
                        non_null[0],
                        non_null[-1],
                    ]
                    if non_null
                    else [None] * 5
                )
            expected.append((*row, *agg_values[:-1]))
    window = Sequence(("key",), ("msg_offset",), blocks)
    assert (
        sorted(
            with_window_aggregates(
                fleet.make_dataframe(spark, rows, SERIES_SCHEMA), window, **aggregates
            ).collect()
        )
        == expected
    )


def test_run_numbers_increment_on_value_change_and_ignore_nulls(spark, tiny_blocks):
    rows = [
        (1, offset, value)
        for offset, value in enumerate([None, 5, None, None, None, 5, 6, None, 5, 5])
    ]
    numbered = with_run_numbers(
        fleet.make_dataframe(spark, rows, SERIES_SCHEMA),
        window_by_offset("key"),
        "run",
        "value",
    )
    assert [row.run for row in sorted(numbered.collect())] == [
        1,
        1,
        1,
        1,
        1,
        1,
        2,
        2,
        3,
        3,
    ]


@pytest.mark.parametrize("rows_per_batch", [10_000, 3])
def test_throttle_matches_brute_force(spark, tiny_blocks, settings, rows_per_batch):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch})
    rows = [
        (key, offset, fleet.MORNING + timedelta(seconds=offset * 4 + jitter))
        for key, offset, jitter in generate_series(
            2, [0, 0, 0, 0, 4, -100, 90], lengths=(100, 20, 3, 1)
        )
    ]
    expected = []
    for group in group_by_key(rows):
        last_emitted_at, suppressed_count = None, 0
        for row in group:
            if last_emitted_at is None or row[2] - last_emitted_at >= timedelta(
                seconds=60
            ):
                expected.append([*row, suppressed_count, 0])
                last_emitted_at, suppressed_count = row[2], 0
            else:
                expected[-1][-1] = suppressed_count = suppressed_count + 1
    df = fleet.make_dataframe(
        spark, rows, "key bigint, msg_offset bigint, time timestamp_ntz"
    )
    assert_same_rows(
        throttle.throttle(df, window_by_offset("key"), "time", clock.MINUTE), expected
    )


def test_decayed_sums_match_recurrence_over_long_series(spark):
    rows = generate_series(3, [0, 70, 200, 2**31 - 1], lengths=(4_000, 3))
    decays = {"fast": 0.8, "slow": 0.97}
    expected = []
    for group in group_by_key(rows):
        totals, last_step = [0.0, 0.0], group[0][1]
        for key, step, value in group:
            totals = [
                total * decay ** (step - last_step) + value
                for total, decay in zip(totals, decays.values())
            ]
            expected.append((key, step, value, *totals))
            last_step = step
    sums = {name: DecayedSum(col("value"), decay) for name, decay in decays.items()}
    assert_same_rows(
        with_decayed_sums(
            fleet.make_dataframe(spark, rows, SERIES_SCHEMA),
            "key",
            "msg_offset",
            **sums,
        ),
        expected,
    )


def test_ranks_give_exact_percentiles(spark):
    rows = generate_series(4, [None, *range(-40, 40)]) + [(9, 0, None)]
    ranked = ranks.rank_distinct_values(
        fleet.make_dataframe(spark, rows, SERIES_SCHEMA), "key", "value", block_width=7
    )
    expected = [(9, None, None)]
    for group in group_by_key(rows)[:-1]:
        values = sorted(value for _, _, value in group if value is not None)
        expected.append(
            (
                group[0][0],
                float(statistics.median(values)),
                values[-(-len(values) * 99 // 100) - 1],
            )
        )
    assert_same_rows(
        ranked.groupBy("key").agg(ranks.median("value"), ranks.percentile("value", 99)),
        expected,
    )


def test_connected_components_of_long_shuffled_chain_and_star_graph(spark):
    chain = random.Random(5).sample(range(-50, 250), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(2_000, node) for node in range(1_000, 1_200)],
        (7_000, 7_000),
    ]
    roots = components.find_connected_components(
        fleet.make_dataframe(spark, edges * 2, "a bigint, b bigint"), "a", "b"
    )
    expected = [(node, -50) for node in range(-49, 250)] + [
        (node, 1_000) for node in [*range(1_001, 1_200), 2_000]
    ]
    assert_same_rows(roots, expected)


def test_semi_and_anti_joins_keep_duplicates_and_never_match_null_keys(spark):
    left_df = fleet.make_dataframe(
        spark, [("a", 1), ("a", 1), ("b", 2), ("c", None)], "name string, key int"
    )
    right_df = fleet.make_dataframe(spark, [(1,), (1,), (None,)], "key int")
    assert_same_rows(semi_join(left_df, right_df, "key"), [("a", 1), ("a", 1)])
    assert_same_rows(anti_join(left_df, right_df, "key"), [("b", 2), ("c", None)])
