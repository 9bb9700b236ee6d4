import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, concat, lit, size

from crankline.llm import quality_rules
from crankline.llm.quality_rules import Rule
from tests.llm import corpus


def reference_quality_metrics(text):
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_stop_words": sum(word.lower() in quality_rules.STOP_WORDS for word in words),
        "n_capitalised": sum(word != word.lower() for word in words),
        "n_echoes": sum(word == next_word for word, next_word in zip(words, words[1:])),
        "n_unique_words": len(set(words)),
        "n_lines": len(lines),
    }


def test_metrics_match_reference_implementation(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "The ",
        "a\n",
        " \n",
        "a\r\n",
        "#|",
        "😀",
        "\x0b",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        corpus.generate_text(1, 100_000),
        "again\n" * 100_000,
    ]
    metrics_df = corpus.create_documents_df(spark, texts).select(
        quality_rules.compute_measures("text", only=list(reference_quality_metrics("")))
    )
    assert [row[0].asDict() for row in metrics_df.collect()] == [
        reference_quality_metrics(text) for text in texts
    ]


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    words_df = spark.range(400_000).select(concat(lit("word"), "id").alias("word"))
    words_by_hash_df = words_df.groupBy(F.hash("word", lit("b"), lit("c"))).agg(
        collect_list("word").alias("words")
    )
    word_a, word_b = words_by_hash_df.filter(size("words") == 2).first().words
    assert (
        quality_rules.evaluate_rules(
            corpus.create_documents_df(spark, [f"{word_a} b c {word_b} b c"])
        )
        .first()
        .n_repeat_words
        == 0
    )


def test_each_rule_flags_its_target_defect(spark):
    # Start from clean text and introduce one defect per case.
    clean_text = corpus.generate_text(1, 120).replace("\n", " ")
    lines = [corpus.generate_text(seed, 30).replace("\n", " ") for seed in range(4)]
    cases = {
        clean_text: [],
        " ".join(clean_text.split()[:50]): [],
        " ".join(clean_text.split()[:49]): ["too_short"],
        None: ["too_short"],
        f"{clean_text} {clean_text}": ["repeated_phrases"],
        f"{clean_text} {'x' * 2_000}": ["word_length"],
        f"{clean_text} {'#' * 30}": ["symbols"],
        corpus.generate_text(1, 120, stop_words="xx yy zz ww vv"): ["few_stop_words"],
        clean_text + "\nmenu" * 4: ["repeated_lines"],
        "\n".join(f" • {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}... \r" for line in lines): ["cut_lines"],
    }
    docs_df = corpus.add_colliding_columns(
        corpus.create_documents_df(
            spark, [*cases, clean_text], ids=[None] * (len(cases) + 1)
        )
    )
    rows = quality_rules.evaluate_rules(
        docs_df.withColumn("KEPT", lit("replaced"))
    ).collect()
    assert [(row.broken_rules, row.kept) for row in rows] == [
        (violations, not violations) for violations in [*cases.values(), []]
    ]
    corpus.assert_colliding_columns_preserved(rows)
    assert quality_rules.filter_passing(docs_df).collect() == [
        row[: len(docs_df.columns)] for row in rows if row.kept
    ]


def test_custom_rules_compute_only_required_metrics(spark):
    rules = [Rule("echoing", "n_echoes", per="n_words", at_most=0.5)]
    evaluated_df = quality_rules.evaluate_rules(
        corpus.create_documents_df(spark, ["a a", "a a a", ""]).select("text"), rules
    )
    assert evaluated_df.collect() == [
        ("a a", 1, 2, [], True),
        ("a a a", 2, 3, ["echoing"], False),
        ("", 0, 0, [], True),
    ]


def test_filter_on_rule_results_avoids_shuffle_and_repeated_tokenization(spark):
    filtered_df = quality_rules.evaluate_rules(
        corpus.create_documents_df(spark, [])
    ).filter("kept AND n_words > 60")
    corpus.assert_no_python_udfs(filtered_df)
    assert filtered_df.collect() == [] and "Exchange" not in corpus.get_executed_plan(
        filtered_df
    )
    assert corpus.get_executed_plan(filtered_df).count(r"[^\x20\x09-\x0D]+") == 1
