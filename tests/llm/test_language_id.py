from collections import Counter
from itertools import groupby

import pytest

from crankline.llm import language_id
from tests.llm import corpus

LANGUAGES = {
    "en": ("th an er on st ing ea ou", "the of and"),
    "de": ("sch ung en ein ü keit er ch", "der die und"),
    "es": ("ción os as ll que ñ ar er", "de la el"),
    "ru": ("ст но то на ен ов", "и в не"),
}


def build_ngram_profile(texts, profile_size):
    words = [
        "".join(chars)
        for text in texts
        for is_word, chars in groupby(text.lower(), str.isalpha)
        if is_word
    ]
    counts = Counter(
        f" {word} "[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) + 3 - n)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :profile_size
    ]


def closest(text, profiles, profile_size):
    if not (doc_profile := build_ngram_profile([text or ""], profile_size)):
        return "und", 0.0

    def rank_distance(lang):
        lang_profile = profiles[lang]
        return sum(
            (
                abs(lang_profile.index(ngram) - rank)
                if ngram in lang_profile
                else profile_size
            )
            for rank, ngram in enumerate(doc_profile)
        )

    best_lang = min(sorted(profiles), key=rank_distance)
    return best_lang, pytest.approx(
        1 - rank_distance(best_lang) / (profile_size * len(doc_profile))
    )


def generate_samples(seeds, num_words):
    return [
        (corpus.generate_text(seed, num_words, *lexicon), lang)
        for lang, lexicon in LANGUAGES.items()
        for seed in seeds
    ]


def test_profiles_and_predictions_match_reference_implementation(spark):
    train_samples = generate_samples(range(5), 200)
    texts, langs = zip(
        *train_samples,
        train_samples[0],
        (None, "fr"),
        ("123", "it"),
        ("unlabelled", None),
    )
    profiles = language_id.train_profiles(
        corpus.add_colliding_columns(corpus.create_documents_df(spark, texts, langs)),
        length=80,
    )
    expected = {
        lang: build_ngram_profile(
            [
                text
                for text, label in [*train_samples, train_samples[0]]
                if label == lang
            ],
            80,
        )
        for lang in LANGUAGES
    }
    assert {
        lang: [*map(language_id.spell, ngrams)]
        for lang, ngrams in profiles.grams.items()
    } == expected

    unseen_texts = [
        *corpus.EDGE_CASE_TEXTS,
        "12 !?",
        "世界",
        *[text for text, _ in generate_samples(range(10, 13), 20)],
    ]
    rows = language_id.identify(
        corpus.add_colliding_columns(corpus.create_documents_df(spark, unseen_texts)),
        profiles,
    ).collect()
    assert [(row.lang_pred, row.score) for row in rows] == [
        closest(text, expected, 80) for text in unseen_texts
    ]
    corpus.assert_colliding_columns_preserved(rows)


@pytest.mark.parametrize("step", [1, 2, 7])
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, step):
    text = corpus.generate_text(1, 30)
    expected = [part.tolist() for part in language_id.count_ngrams(text)]
    monkeypatch.setattr(language_id, "_CHARACTERS_PER_STEP", step)
    assert [part.tolist() for part in language_id.count_ngrams(text)] == expected


def test_classifies_held_out_documents_using_full_text(spark):
    profiles = language_id.train_profiles(
        corpus.create_documents_df(spark, *zip(*generate_samples(range(10), 200)))
    )
    german_with_english_prefix = (
        corpus.generate_text(1, 5_000, *LANGUAGES["en"])
        + " "
        + corpus.generate_text(1, 100_000, *LANGUAGES["de"])
    )
    held_out_df = corpus.create_documents_df(
        spark,
        *zip(
            *generate_samples(range(100, 150), 15), (german_with_english_prefix, "de")
        ),
    )
    assert all(
        row.lang_pred == row.lang
        for row in language_id.identify(held_out_df, profiles).collect()
    )


def test_language_is_undetermined_without_training_data(spark):
    empty_df = corpus.create_documents_df(spark, [])
    profiles = language_id.train_profiles(empty_df)
    assert language_id.identify(empty_df, profiles).collect() == []
    assert language_id.identify(
        corpus.create_documents_df(spark, ["words"]), profiles
    ).first()[-2:] == ("und", 0.0)


def test_rejects_too_many_distinct_labels(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="too many"):
        language_id.train_profiles(
            corpus.create_documents_df(spark, ["a", "b", "c"], ["x", "y", "z"])
        )
