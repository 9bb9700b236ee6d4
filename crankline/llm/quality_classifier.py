"""A document quality classifier trained with weak supervision instead of manual labels.

Overlapping heuristics vote on every document. Only the vote pattern counts are collected to the driver,
where a label model estimates each heuristic's accuracy. Its posterior labels train a logistic regression
over hashed tokens, which then scores any text without the heuristics. No Python runs on the executors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from crankline.llm import columns, quality_rules
from crankline.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from crankline.session import materialize_to_parquet

# Bounds the data collected to the driver: 12 labellers produce up to about half a million vote patterns.
MAX_LABELLERS = 12

# A token is a run of ASCII punctuation or of other non-whitespace characters. Case is preserved as a quality signal.
_TOKEN_PATTERN = r"\p{Punct}+|[^\p{Punct}\s]+"
# Placeholder for any token that repeats the previous one. Real tokens contain no spaces, so it cannot collide.
_REPEAT_TOKEN = "the same"
_EXAMPLES_PER_TASK = 2_500


class Labeller(NamedTuple):
    """A labelling function that votes on the ratio of two measures from `quality_rules.compute_measures`.

    Abstains if the ratio is null or lies between the two thresholds.
    """

    name: str
    measure: str
    per: str
    good_at: float
    bad_at: float

    def vote(self, measures: Column) -> Column:
        ratio = try_divide(measures[self.measure], measures[self.per])
        higher_is_better = self.good_at > self.bad_at
        is_good = ratio >= self.good_at if higher_is_better else ratio <= self.good_at
        is_bad = ratio <= self.bad_at if higher_is_better else ratio >= self.bad_at
        return when(is_good, GOOD).when(is_bad, BAD).otherwise(ABSTAIN)


LABELLERS = (
    Labeller("stop_words", "n_stop_words", "n_words", good_at=0.15, bad_at=0.02),
    Labeller("variety", "n_unique_words", "n_words", good_at=0.35, bad_at=0.2),
    Labeller("symbols", "n_symbols", "n_words", good_at=0.02, bad_at=0.2),
    Labeller("capitals", "n_capitalised", "n_words", good_at=0.4, bad_at=0.7),
    Labeller("echoes", "n_echoes", "n_words", good_at=0.05, bad_at=0.3),
    Labeller("word_length", "word_chars", "n_words", good_at=6.5, bad_at=7.5),
    Labeller("repeated_lines", "n_dup_lines", "n_lines", good_at=0.0, bad_at=0.4),
)


@dataclass(frozen=True)
class QualityModel:
    """Estimated labeller accuracies and the fitted classifier. `scorer` is None if there was no training text."""

    accuracies: dict[str, float]
    scorer: LogisticRegressionModel | None


def train(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_examples: int = 20_000,
    num_features: int = 2**14,
    text: str = "text",
) -> QualityModel:
    """Fit the label model on all rows, and the scorer on at most `max_examples` distinct texts, sampled by hash.

    Only the text column is read. Rows with null, empty or blank text are ignored.
    """
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(
            f"At most {MAX_LABELLERS} labellers can be weighed against each other."
        )
    texts = docs.select(col(text).alias("text")).filter(
        col("text").rlike(columns.WORD_PATTERN)
    )
    pattern_counts = sorted(
        texts.groupBy(compute_votes("text", labellers).alias("votes")).count().collect()
    )
    patterns = np.array([row["votes"] for row in pattern_counts], np.int64).reshape(
        -1, len(labellers)
    )
    counts = np.array([row["count"] for row in pattern_counts], np.int64)
    label_model = fit_label_model(patterns, counts)
    accuracies = dict(
        zip([labeller.name for labeller in labellers], label_model.accuracies.tolist())
    )
    if not pattern_counts:
        return QualityModel(accuracies, None)
    num_partitions = math.ceil(min(max_examples, counts.sum()) / _EXAMPLES_PER_TASK)
    examples = _sample_texts(texts, max_examples).repartition(num_partitions)
    examples = columns.with_column_once(
        examples, "good", _posterior(compute_votes("text", labellers), label_model)
    )
    return QualityModel(accuracies, _fit_scorer(examples, num_features, num_partitions))


def score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add `quality_score` (0 to 1, computed over the full text) and `kept` (true if the score meets `threshold`).

    Null, empty and blank texts score 0. If the model has no scorer, all other texts score 0.5. No rows are
    dropped, identical texts get the same score, and empty input returns no rows. Existing columns with the
    output names are replaced.
    """
    features_col = columns.unique_column_name(docs, "vector")
    probability_col = columns.unique_column_name(docs, "chances")
    # MLlib validates and selects columns by name, so temporarily rename the input columns to avoid conflicts.
    temp_cols = [f"column_{position}" for position in range(len(docs.columns))]
    df = docs.select("*", columns.or_empty(text)).toDF(*temp_cols, "text")
    probability = lit(0.5)
    if model.scorer:
        scorer = (
            model.scorer.copy()
            .setFeaturesCol(features_col)
            .setProbabilityCol(probability_col)
        )
        df = scorer.transform(_with_features(df, scorer.numFeatures, features_col))
        probability = vector_to_array(col(probability_col))[1]
    scored = df.select(
        *temp_cols,
        when(col("text").rlike(columns.WORD_PATTERN), probability).otherwise(0.0),
    )
    result = struct(
        col(probability_col).alias("quality_score"),
        (col(probability_col) >= threshold).alias("kept"),
    )
    return columns.with_struct_fields(
        scored.toDF(*docs.columns, probability_col), result
    ).drop(probability_col)


def compute_votes(
    text: Column | str, labellers: Sequence[Labeller] = LABELLERS
) -> Column:
    """Return an array with each labeller's vote on the full text."""
    measure_names = list(
        dict.fromkeys(
            name for labeller in labellers for name in (labeller.measure, labeller.per)
        )
    )
    measures_expr = quality_rules.compute_measures(text, only=measure_names)
    return columns.let(
        measures_expr,
        lambda measures: array(*[labeller.vote(measures) for labeller in labellers]),
    )


def _posterior(votes: Column, label_model: LabelModel) -> Column:
    evidence = zip_with(
        lit(label_model.evidence.tolist()),
        votes,
        lambda evidence_by_vote, vote: evidence_by_vote[vote],
    )
    return 1 / (
        1
        + exp(
            -aggregate(
                evidence, lit(label_model.prior_log_odds), lambda acc, x: acc + x
            )
        )
    )


def _sample_texts(texts: DataFrame, sample_size: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes. Only hashes are sorted, and only sampled texts are shuffled."""
    hashed = texts.withColumn("draw", xxhash64("text"))
    cutoff = (
        hashed.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(sample_size)
        .agg(F.max("draw"))
        .first()[0]
    )
    return hashed.filter(col("draw") <= cutoff).select("text").distinct()


def _with_features(texts: DataFrame, num_features: int, output_col: str) -> DataFrame:
    def replace_repeats(raw_tokens: Column) -> Column:
        return transform(
            raw_tokens,
            lambda token, i: when(
                token == get(raw_tokens, i - 1), _REPEAT_TOKEN
            ).otherwise(token),
        )

    tokens = texts.withColumn(
        "tokens",
        columns.let(
            regexp_extract_all("text", lit(_TOKEN_PATTERN), 0), replace_repeats
        ),
    )
    counts = HashingTF(
        inputCol="tokens", outputCol="counts", numFeatures=num_features
    ).transform(tokens)
    return Normalizer(inputCol="counts", outputCol=output_col).transform(counts)


def _fit_scorer(
    examples: DataFrame, num_features: int, num_partitions: int
) -> LogisticRegressionModel:
    """Fit a logistic regression, expanding each soft label into a positive and a negative example weighted by probability."""
    featurized = materialize_to_parquet(
        _with_features(examples, num_features, "features").select("features", "good")
    ).coalesce(num_partitions)
    weighted_labels = posexplode(array(1 - col("good"), col("good"))).alias(
        "label", "weight"
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=0.003, elasticNetParam=0.5, maxIter=30
    )
    return (
        regression.setRawPredictionCol("")
        .setPredictionCol("")
        .fit(featurized.select("features", weighted_labels))
    )
