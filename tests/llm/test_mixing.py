import random
from collections import Counter, defaultdict
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crankline.llm import knapsack, mixing
from crankline.llm.mixing import Budget
from tests.llm import corpus

BUDGET = Budget(share=1.5, max_repeats=2)
SIZES_SCHEMA = "doc_id long, source string, size long"


def collect_allocations(sizes_df, budget=BUDGET):
    return sorted(
        mixing.allocate_budget(
            sizes_df, mixing.assign_cyclic_weights(sizes_df, (3, 1, 2)), budget
        ).collect()
    )


def reference_source_targets(totals):
    sorted_sources = sorted(totals, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = (1.5 * sum(totals.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                source
                for source in weights
                if budget_per_weight * weights[source] > 2 * totals[source]
            ]
        ):
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * totals[source]
            del weights[source]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_knapsack_matches_brute_force_optimum(histogram, fraction):
    lengths, counts = np.array(sorted(histogram.items())).T
    budget = int(fraction * (lengths @ counts))
    quotas = knapsack.fit_budget(lengths, counts, budget, seed=1)
    feasible_totals = {
        int(lengths @ choice)
        for choice in product(*[range(count + 1) for count in counts])
    }
    assert ((quotas >= 0) & (quotas <= counts)).all()
    assert lengths @ quotas == min(
        sorted(feasible_totals), key=lambda total: abs(total - budget)
    )


def test_trillion_scale_budget_is_met_exactly_with_uniform_sampling_rates():
    lengths = np.arange(50, 20_000)
    counts = 10**13 // lengths**2
    budget = int(lengths @ counts) // 3 + 1
    quotas = knapsack.fit_budget(lengths, counts, budget, seed=0)
    assert lengths @ quotas == budget and np.allclose(quotas / counts, 1 / 3, atol=0.01)


def test_allocation_meets_redistributed_targets_and_is_deterministic(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_SHARD_BITS", 2)
    rng = random.Random(1)
    source_frequencies = {
        "B": 1,
        "a": 40,
        "z": 9,
        "é": 12,
        "\uffff": 2,
        "😀": 15,
        None: 20,
    }
    sources = rng.choices(
        list(source_frequencies), source_frequencies.values(), k=3_000
    )
    lengths = [rng.choice([0, 7, 7, rng.randrange(900)]) for _ in sources]
    sizes_df = corpus.create_df(
        spark, list(zip(range(3_000), sources, lengths)), SIZES_SCHEMA
    )
    rows = collect_allocations(sizes_df)
    totals = Counter()
    sampled_totals = Counter()
    copy_counts = defaultdict(set)
    for row in rows:
        totals[row.source] += row.size
        sampled_totals[row.source] += row.taken
        copy_counts[row.source] |= {row.copies} if row.size else set()
    targets = reference_source_targets(totals)
    assert len(rows) == 3_000 and all(
        row.taken == row.copies * row.size <= 2 * row.size for row in rows
    )
    assert {(row.source, row.source_size) for row in rows} == set(totals.items())
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(
        abs(sampled_totals[source] - targets[source]) <= 0.5
        for source in source_frequencies
    )
    assert all(max(counts) - min(counts) <= 1 for counts in copy_counts.values())
    assert (
        collect_allocations(sizes_df.repartition(5))
        == rows
        != collect_allocations(sizes_df, Budget(1.5, 2, seed=1))
    )


def test_cyclic_weights_continue_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources = [*sorted(f"site {i}" for i in range(1_000)), None]
    sizes_df = corpus.create_df(
        spark, [(0, source, 1) for source in sources[::-1] * 2], SIZES_SCHEMA
    )
    weights = mixing.assign_cyclic_weights(sizes_df, (3, 1, 2)).collect()
    assert len(weights) == len(sources) and dict(weights) == dict(
        zip(sources, cycle((3, 1, 2)))
    )


def test_mix_upsamples_whole_rows_and_excludes_unweighted_sources(spark):
    texts = [
        "a b",
        "c d",
        "e f",
        "g h",
        "w " * 50_000,
        "x y z",
        "x y z",
        "no id",
        None,
        " ",
    ]
    sources = ["half"] * 4 + ["unlisted", None, None, None, None, "blank"]
    docs_df = corpus.add_colliding_columns(
        corpus.create_documents_df(
            spark, texts, sources=sources, ids=[0, 1, 2, 3, 4, 5, 5, None, 6, 7]
        )
    )
    weights_df = corpus.create_df(
        spark,
        [("half", 1), (None, 4), ("blank", 1), ("absent", 9)],
        "source string, weight int",
    )
    mixed_df = mixing.mix(
        docs_df,
        mixing.measure(docs_df),
        weights_df,
        Budget(share=20 / 50_016, max_repeats=2),
    )
    rows = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns and Counter(
        row.source for row in rows
    ) == {"half": 2, None: 6}
    corpus.assert_colliding_columns_preserved(rows)


def test_heavily_duplicated_row_is_sampled_only_up_to_target(spark, tiny_blocks):
    rows = collect_allocations(
        corpus.create_df(spark, [(7, "web", 10)] * 300, SIZES_SCHEMA)
    )
    assert Counter(row.copies for row in rows) == {1: 150, 2: 150}


def test_rows_with_null_ids_meet_target_regardless_of_input_order(spark):
    texts = [f"text {i}" for i in range(40)]
    weights_df = corpus.create_df(spark, [("web", 1)], "source string, weight int")

    def run_mix(input_texts):
        docs_df = corpus.add_colliding_columns(
            corpus.create_documents_df(spark, input_texts, ids=[None] * 40)
        )
        rows = mixing.mix(
            docs_df, mixing.measure(docs_df), weights_df, Budget(share=0.25)
        ).collect()
        corpus.assert_colliding_columns_preserved(rows)
        assert list(rows[0].asDict()) == docs_df.columns
        return sorted(row.text for row in rows)

    sampled_texts = run_mix(texts)
    assert (
        len(set(sampled_texts)) == len(sampled_texts) == 10
        and run_mix(texts[::-1]) == sampled_texts
    )


def test_budget_exceeding_available_data_is_capped_at_max_repeats(spark):
    rows = collect_allocations(
        corpus.create_df(spark, [(1, "a", 5), (2, "b", 9)], SIZES_SCHEMA),
        Budget(share=7, max_repeats=3),
    )
    assert [(row.target, row.copies) for row in rows] == [(15, 3), (27, 3)]


def test_empty_input_and_null_text_get_no_allocation(spark):
    assert (
        collect_allocations(mixing.measure(corpus.create_documents_df(spark, []))) == []
    )
    assert [
        (row.target, row.taken)
        for row in collect_allocations(
            mixing.measure(corpus.create_documents_df(spark, [None]))
        )
    ] == [(0, 0)]
