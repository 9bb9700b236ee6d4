import random
from collections import Counter

import numpy as np
import pytest

from crankline.llm import darts, near_dedup
from crankline.llm.near_dedup import MinHashConfig
from crankline.llm.tiles import compare_in_tiles
from tests.llm import corpus


def count_shingles(text):
    words = corpus.split_words((text or "").lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def collect_class_ids(df):
    return {row.doc_id: row.class_id for row in df.collect()}


@pytest.mark.parametrize(
    "elements, heaviest", [(1, 9), (5, 1000), (300, 3), (20_000, 2)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, heaviest):
    rng = np.random.default_rng(elements)
    hashes = darts.splitmix64(np.arange(elements, dtype=np.uint64))
    left, right = rng.uniform(1, heaviest, (2, elements))
    match_rate = np.mean(
        darts.compute_signature(hashes, left, 4_000)
        == darts.compute_signature(hashes, right, 4_000)
    )
    assert match_rate == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.03
    )


def test_union_signature_is_elementwise_min_of_subset_signatures():
    hashes = darts.splitmix64(np.arange(90, dtype=np.uint64))
    weights = np.arange(1, 91)
    signatures = darts.compute_signature(
        hashes[:3], weights[:3], 64
    ), darts.compute_signature(hashes[3:], weights[3:], 64)
    assert np.array_equal(
        darts.compute_signature(hashes, weights, 64), np.minimum(*signatures)
    )


def test_duplicate_classes_match_brute_force_comparison(spark):
    rng = random.Random(1)
    passage = corpus.generate_text(0, 120)
    long_text = corpus.generate_text(1, 30_000)
    texts = [*corpus.EDGE_CASE_TEXTS, "A", "a b", "go " * 100, "go " * 110, "go " * 300]
    texts += [long_text, apply_random_edits(long_text, 9, rng)]
    texts += [
        apply_random_edits(corpus.generate_text(seed, 150), rng.randrange(5), rng)
        for seed in (2, 3)
        for _ in range(30)
    ]
    texts += [f"{passage} {corpus.generate_text(seed, 25)}" for seed in range(10, 30)]
    for _ in range(8):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    rng.shuffle(texts)
    counts = [count_shingles(text) for text in texts]
    expected = corpus.find_connected_components(
        range(len(texts)), lambda a, b: weighted_jaccard(counts[a], counts[b]) >= 0.8
    )
    assert (
        collect_class_ids(
            near_dedup.find_duplicate_classes(corpus.create_documents_df(spark, texts))
        )
        == expected
    )


def test_skewed_bucket_with_dissimilar_leader_finds_all_duplicates(spark):
    rng = random.Random(2)
    passage = corpus.generate_text(0, 200)
    texts = [
        apply_random_edits(
            f"{passage} {corpus.generate_text(n % 12, 45)}", n // 12 % 3, rng
        )
        for n in range(60)
    ]
    counts = [count_shingles(text) for text in texts]
    buckets = [
        darts.compute_signature(
            *np.unique(darts.hash_shingles(text, 5), return_counts=True), 1
        )[0]
        for text in texts
    ]
    expected = corpus.find_connected_components(
        range(60),
        lambda a, b: buckets[a] == buckets[b]
        and weighted_jaccard(counts[a], counts[b]) >= 0.8,
    )
    assert (
        max(Counter(buckets).values()) > 30 and 12 <= len(set(expected.values())) < 30
    )
    single_band_config = MinHashConfig(bands=1, band_width=1, tile_shingles=3_000)
    assert (
        collect_class_ids(
            near_dedup.find_duplicate_classes(
                corpus.create_documents_df(spark, texts), single_band_config
            )
        )
        == expected
    )


def test_skips_pairwise_comparison_for_texts_sharing_only_a_passage(spark, monkeypatch):
    compared_ids = []

    def spy_compare_in_tiles(members_df, *args):
        compared_ids.append({row.id for row in members_df.collect()})
        return compare_in_tiles(members_df, *args)

    monkeypatch.setattr(near_dedup, "compare_in_tiles", spy_compare_in_tiles)
    passage = " ".join(f"common{n}" for n in range(84))
    # The passage has 80 shingles, so its similarity to the text with 20 extra words is exactly 0.8.
    extra_word_counts = [40] * 100 + [0, 20]
    texts = [
        passage + "".join(f" own{doc_id}.{n}" for n in range(count))
        for doc_id, count in enumerate(extra_word_counts)
    ]
    high_collision_config = MinHashConfig(bands=4, band_width=1, tile_shingles=3_000)
    class_ids = collect_class_ids(
        near_dedup.find_duplicate_classes(
            corpus.create_documents_df(spark, texts), high_collision_config
        )
    )
    assert class_ids == {n: n for n in range(101)} | {101: 100}
    assert len(compared_ids[0]) > 90 and compared_ids[1] == {100, 101}


def test_keeps_one_row_per_class_with_inclusive_threshold(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    texts = [
        make_text("a", 80),
        make_text("a", 100),
        make_text("b", 79),
        make_text("b", 100),
        "twice",
        "twice",
        "twice",
        None,
        "",
    ]
    docs_df = corpus.create_documents_df(
        spark, texts, ids=[-5, 2**62, 3, 4, 7, 7, None, 8, 9]
    )
    deduped_rows = near_dedup.drop_near_duplicates(
        corpus.add_colliding_columns(docs_df)
    ).collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        [-5, 3, 4, 7, None, 8]
    )
    corpus.assert_colliding_columns_preserved(deduped_rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        near_dedup.drop_near_duplicates(corpus.create_documents_df(spark, [])).collect()
        == []
    )


def test_exact_duplicate_rows_are_compared_once(spark, monkeypatch):
    text_counts = []

    def spy_compare_in_tiles(members_df, texts_df, *args):
        text_counts.append(texts_df.count())
        return compare_in_tiles(members_df, texts_df, *args)

    monkeypatch.setattr(near_dedup, "compare_in_tiles", spy_compare_in_tiles)
    text = corpus.generate_text(1, 200)
    docs_df = corpus.create_documents_df(
        spark, [text] * 500 + [f"{text} again"], ids=[1] * 500 + [2]
    )
    assert sorted(near_dedup.find_duplicate_classes(docs_df).collect()) == [
        (1, 1, True, 500),
        (2, 1, False, 1),
    ]
    assert max(text_counts) == 2
