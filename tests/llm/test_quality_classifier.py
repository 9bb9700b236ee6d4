import numpy as np
import pytest

from crankline.llm import quality_classifier
from crankline.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from tests.llm import corpus


def junk(seed):
    """Generate low-quality text using one of three corruption patterns, selected by the seed."""
    words = corpus.generate_text(seed, 150).split()
    variants = (
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words[:20] * 8],
        [f"Buy{seed}"] * 150,
    )
    return " ".join(variants[seed % 3])


@pytest.fixture(scope="module")
def model(spark):
    texts = [corpus.generate_text(seed, 150) for seed in range(300)] + [
        junk(seed) for seed in range(90)
    ]
    docs_df = corpus.add_colliding_columns(
        corpus.create_documents_df(
            spark, [*texts, *corpus.EDGE_CASE_TEXTS, *[texts[0]] * 100]
        )
    )
    return quality_classifier.train(docs_df, max_examples=250)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.5])
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where((rng.random((50_000, 5)) < accuracies) == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(
        accuracies, abs=0.02
    ) and label_model.shares[1] == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert (
        np.mean((label_model.posterior(votes) > 0.5) == is_good[:, 0])
        > np.mean(majority_vote == is_good[:, 0]) + 0.03
    )


def test_classifies_held_out_clean_and_low_quality_text(spark, model):
    clean_texts = [corpus.generate_text(seed, 80) for seed in range(1_000, 1_100)]
    corrupted_texts = [junk(n) for n in range(2_000, 2_060)]
    corrupted_tail_text = " ".join(
        [corpus.generate_text(1, 2_000), *map(junk, range(0, 1_500, 3))]
    )
    rows = quality_classifier.score(
        corpus.create_documents_df(
            spark, [*clean_texts, *corrupted_texts, corrupted_tail_text]
        ),
        model,
    ).collect()
    assert [row.kept for row in rows] == [True] * 100 + [False] * 61


def test_training_caps_distinct_texts_at_max_examples(model):
    assert model.scorer.summary.predictions.filter("label = 1").count() == 250


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    docs_df = corpus.add_colliding_columns(
        corpus.create_documents_df(spark, corpus.EDGE_CASE_TEXTS * 2, ids=[None] * 16)
    )
    scored_df = quality_classifier.score(docs_df, model)
    rows = scored_df.collect()
    scores = [row.quality_score for row in rows]
    assert (
        scores[:4] == [0] * 4
        and scores[:8] == scores[8:]
        and all(0 <= score <= 1 for score in scores)
    )
    assert scored_df.columns == [
        *docs_df.columns,
        "quality_score",
        "kept",
    ] and "Exchange" not in corpus.get_executed_plan(scored_df)
    corpus.assert_colliding_columns_preserved(rows)


@pytest.mark.parametrize("texts", [[], [None, ""], [corpus.generate_text(1, 100)]])
def test_model_trained_on_minimal_data_keeps_clean_text(spark, texts):
    trained_model = quality_classifier.train(corpus.create_documents_df(spark, texts))
    assert (
        quality_classifier.score(
            corpus.create_documents_df(spark, [corpus.generate_text(2, 100)]),
            trained_model,
        )
        .first()
        .kept
    )
    assert (
        quality_classifier.score(
            corpus.create_documents_df(spark, []), trained_model
        ).collect()
        == []
    )
