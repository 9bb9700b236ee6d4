"""Rule-based document quality filtering: threshold rules compiled into a single projection of built-in functions.

Requires no shuffle or Python UDFs. Every measure is at worst O(n log n) in the text length.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from crankline.llm import columns
from crankline.llm.columns import let

SYMBOL_PATTERN = r"[#*$%&|<>]"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by at this are from have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les un une du en est que pour qui dans par pas sur
    el y los del las se por con no su para es al lo
    """.split())


class Rule(NamedTuple):
    """A quality rule that fails if `measure`, divided by `per` if given, is outside the inclusive bounds."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def value(self, measures: Column) -> Column:
        """Return the measure or ratio to check, or null if the divisor is 0."""
        return (
            try_divide(measures[self.measure], measures[self.per])
            if self.per
            else measures[self.measure]
        )

    def is_broken(self, measures: Column) -> Column:
        value = self.value(measures)
        return coalesce(
            (value < lit(self.at_least)) | (value > lit(self.at_most)), lit(False)
        )


BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.2),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.03),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("cut_lines", "n_cut_lines", per="n_lines", at_most=0.5),
)


def compute_measures(
    text: Column | str, stop_words: Sequence[str] = STOP_WORDS, only: Sequence[str] = ()
) -> Column:
    """Return a struct of counts over the full text, limited to `only` if given. All are 0 for null or empty text.

    n_words         words, split on ASCII whitespace
    word_chars      code points in words
    n_symbols       characters matching `SYMBOL_PATTERN`
    n_dup_lines     non-blank lines that duplicate an earlier line
    n_repeat_words  words covered by a repeated trigram, including its first occurrence
    n_stop_words    words whose lowercase form is in `stop_words`
    n_capitalised   words that contain an uppercase letter
    n_echoes        words that repeat the previous word
    n_unique_words  distinct words
    n_lines         non-blank lines
    n_bullet_lines  lines that start with a bullet
    n_cut_lines     lines that end in an ellipsis
    """

    def build_counts(words: Column, lines: Column) -> Column:
        def ends_with_ellipsis(line: Column) -> Column:
            return (
                rtrim(line, lit(columns.WHITESPACE))
                .substr(-3, 3)
                .rlike(r"(\.\.\.|…)\z")
            )

        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(columns.or_empty(text), lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_trigram_words(words)
            ).otherwise(0),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_capitalised": size(F.filter(words, lambda word: word != lower(word))),
            "n_echoes": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_unique_words": size(array_distinct(words)),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"\A\s*+[-*•‣▪]\s"))
            ),
            "n_cut_lines": size(F.filter(lines, ends_with_ellipsis)),
        }
        return struct(
            *[counts[name].cast("long").alias(name) for name in only or counts]
        )

    non_blank_lines = F.filter(
        columns.split_lines(text),
        lambda line: btrim(line, lit(columns.WHITESPACE)) != "",
    )
    return let(
        columns.words(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add the measures used by the rules, `broken_rules` (failed rule names) and `kept` (true if none failed).

    Existing columns with those names are replaced; others pass through unread. Rows are evaluated
    independently, so duplicate rows get the same result and empty input returns no rows. Null text is treated
    as empty, and long texts are not truncated. A rule passes if its divisor is 0 or its value equals the threshold.
    """
    measure_names = _required_measures(rules)

    def build_result(measures: Column) -> Column:
        broken_rules = _broken_rules(measures, rules)
        fields = [measures[name].alias(name) for name in measure_names]
        return struct(
            *fields,
            broken_rules.alias("broken_rules"),
            (size(broken_rules) == 0).alias("kept")
        )

    return columns.with_struct_fields(
        docs, let(compute_measures(text, stop_words, measure_names), build_result)
    )


def filter_passing(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Return the rows that `evaluate_rules` marks as `kept`, preserving the input schema."""
    measures_expr = compute_measures(text, stop_words, _required_measures(rules))
    return docs.filter(
        let(measures_expr, lambda measures: size(_broken_rules(measures, rules)) == 0)
    )


def _required_measures(rules: Sequence[Rule]) -> list[str]:
    return list(
        dict.fromkeys(
            name for rule in rules for name in (rule.measure, rule.per) if name
        )
    )


def _broken_rules(measures: Column, rules: Sequence[Rule]) -> Column:
    return array_compact(
        array(*[when(rule.is_broken(measures), rule.name) for rule in rules])
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make equal trigrams adjacent.

    Integers sort much faster than strings, so each trigram is first sorted as a long with its hash in the
    high bits and its position in the low bits. Only trigrams that share a hash are then sorted by their text.
    """

    def get_trigram(i: Column) -> list[Column]:
        return [words[i], words[i + 1], words[i + 2]]

    positions = sequence(lit(0), size(words) - 3)
    hashed = transform(
        positions, lambda i: shiftleft(F.hash(*get_trigram(i)).cast("long"), 32) + i
    )
    candidates = _find_duplicate_positions(
        hashed,
        lambda entry: shiftright(entry, 32),
        lambda entry: pmod(entry, 2**32).cast("int"),
    )
    trigrams = transform(
        candidates,
        lambda i: struct(concat_ws(" ", *get_trigram(i)).alias("run"), i.alias("at")),
    )
    starts = _find_duplicate_positions(
        trigrams, lambda entry: entry["run"], lambda entry: entry["at"]
    )
    return size(
        array_distinct(flatten(transform(starts, lambda i: array(i, i + 1, i + 2))))
    )


def _find_duplicate_positions(
    entries: Column,
    key: Callable[[Column], Column],
    position: Callable[[Column], Column],
) -> Column:
    """Return the positions of entries whose key occurs more than once. Entries must sort by their key first."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (key(entry) == key(get(sorted_entries, i - 1))) | (
                key(entry) == key(get(sorted_entries, i + 1))
            )

        return transform(F.filter(sorted_entries, is_duplicate), position)

    return let(sort_array(entries), find_adjacent_duplicates)
