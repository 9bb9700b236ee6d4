"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the top n-grams of one to three characters by descending frequency. Each document is assigned
the language with the smallest out-of-place distance to its own profile. Training counts the n-grams of all
labelled text, pre-aggregating within each task before the shuffle. Prediction is map-only.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from crankline.llm.columns import with_struct_fields
from crankline.llm.tasks import sanitize_utf8, with_small_arrow_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

# Three 21-bit code points fit in a long, so each n-gram packs into a collision-free key.
_CODE_BITS = 21
_WORD_BOUNDARY = ord(" ")
_CHARACTERS_PER_STEP = 2**20
_COUNTS_PER_FLUSH = 1_000_000
_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "gram": pa.int64(), "count": pa.int64()}
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's n-grams in rank order, with at most `length` n-grams per profile."""

    grams: dict[str, list[int]]
    length: int


def train_profiles(
    docs: DataFrame, length: int = 400, text: str = "text", label: str = "lang"
) -> LanguageProfiles:
    """Build language profiles from all labelled rows that contain at least one letter.

    Duplicate rows are counted each time. Frequency ties are broken by code point.
    """
    labelled_docs = docs.select(
        col(label).cast("string").alias("lang"), sanitize_utf8(text).alias("text")
    ).dropna()
    partial_counts = with_small_arrow_batches(labelled_docs).mapInArrow(
        _count_partition_ngrams, "lang string, gram long, count long"
    )
    total_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    top_grams = total_counts.withColumn("rank", rank).filter(col("rank") <= length)
    profiles_df = top_grams.groupBy("lang").agg(
        sort_array(collect_list(struct("rank", "gram")))["gram"]
    )
    profile_rows = profiles_df.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {label} has over {MAX_LANGUAGES} values, too many to be languages."
        )
    return LanguageProfiles(dict(profile_rows), length)


def identify(
    docs: DataFrame, profiles: LanguageProfiles, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and a similarity `score` from 0 (no shared n-grams) to 1 (identical ranking).

    Prediction uses only the text column, without truncation. Null text, text without letters, or an empty set
    of profiles yields `UNDETERMINED` and 0. Ties are broken by language name. All rows are preserved, including
    duplicates, and empty input gives empty output. Existing columns with the output names are replaced.
    """
    grams_by_lang = profiles.grams
    length = profiles.length

    @arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rank_index = _RankIndex(grams_by_lang, length)
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        for texts in batches:
            yield pa.array(
                [rank_index.closest(doc_text) for doc_text in texts.to_pylist()],
                result_type,
            )

    return with_struct_fields(
        with_small_arrow_batches(docs), predict_language(sanitize_utf8(text))
    )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts. Each run of letters is lowercased and space-padded."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    grams, counts = np.unique(
        _extract_inner_ngrams(code_points[: _CHARACTERS_PER_STEP + 2]),
        return_counts=True,
    )
    for start in range(
        _CHARACTERS_PER_STEP, len(code_points) - 2, _CHARACTERS_PER_STEP
    ):
        chunk_grams = _extract_inner_ngrams(
            code_points[start : start + _CHARACTERS_PER_STEP + 2]
        )
        grams, inverse = np.unique(
            np.concatenate([grams, chunk_grams]), return_inverse=True
        )
        counts = np.bincount(
            inverse, np.concatenate([counts, np.ones(len(chunk_grams))])
        ).astype(np.int64)
    return grams, counts


def spell(gram: int) -> str:
    """Decode a packed n-gram into a string."""
    return spell(gram >> _CODE_BITS) + chr(gram % 2**_CODE_BITS) if gram else ""


def _extract_inner_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Return the packed n-grams for each letter. The first and last code points are used only as context."""
    normalized = np.where(
        np.strings.isalpha(code_points.view("<U1")), code_points, _WORD_BOUNDARY
    ).astype(np.int64)
    positions = np.flatnonzero(normalized[1:-1] != _WORD_BOUNDARY)
    prev_char = normalized[positions]
    letter = normalized[positions + 1]
    next_char = normalized[positions + 2]
    bigrams = prev_char << _CODE_BITS | letter
    word_end_bigrams = (
        letter[next_char == _WORD_BOUNDARY] << _CODE_BITS | _WORD_BOUNDARY
    )
    return np.concatenate(
        [letter, bigrams, word_end_bigrams, bigrams << _CODE_BITS | next_char]
    )


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = _COUNTS_SCHEMA.empty_table()
    for batch in batches:
        texts_by_lang = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_lang[lang].append(text)
        tables = [buffer]
        for lang, texts in texts_by_lang.items():
            grams, counts = count_ngrams(" ".join(texts))
            tables.append(
                pa.table([pa.repeat(lang, len(grams)), grams, counts], _COUNTS_SCHEMA)
            )
        aggregated = (
            pa.concat_tables(tables)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        buffer = aggregated.select(["lang", "gram", "count_sum"]).rename_columns(
            _COUNTS_SCHEMA.names
        )
        if len(buffer) >= _COUNTS_PER_FLUSH:
            yield from buffer.to_batches()
            buffer = _COUNTS_SCHEMA.empty_table()
    yield from buffer.to_batches()


class _RankIndex:
    """An inverted index of all profiles, sorted by n-gram so that scoring reads only the matching entries."""

    def __init__(self, grams_by_lang: dict[str, list[int]], length: int):
        self._languages = sorted(grams_by_lang)
        self._length = length
        entries = [
            (gram, lang_index, rank)
            for lang_index, lang in enumerate(self._languages)
            for rank, gram in enumerate(grams_by_lang[lang])
        ]
        self._gram, self._language, self._rank = (
            np.array(sorted(entries), np.int64).reshape(-1, 3).T.copy()
        )

    def closest(self, text: str) -> tuple[str, float]:
        grams, counts = count_ngrams(text)
        if not len(grams) or not self._languages:
            return UNDETERMINED, 0.0
        doc_profile = grams[np.argsort(-counts, kind="stable")[: self._length]]
        match_starts = np.searchsorted(self._gram, doc_profile)
        match_counts = (
            np.searchsorted(self._gram, doc_profile, side="right") - match_starts
        )
        doc_ranks = np.repeat(np.arange(len(doc_profile)), match_counts)
        entry_indices = (
            np.arange(len(doc_ranks))
            + (match_starts + match_counts - np.cumsum(match_counts))[doc_ranks]
        )
        # A missing n-gram incurs the maximum distance (the profile length), so score each match against that.
        match_scores = self._length - np.abs(self._rank[entry_indices] - doc_ranks)
        lang_scores = np.bincount(
            self._language[entry_indices], match_scores, len(self._languages)
        )
        return self._languages[lang_scores.argmax()], lang_scores.max() / (
            self._length * len(doc_profile)
        )
