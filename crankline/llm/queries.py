"""Predefined queries that each apply one operator, with production settings, to a full table in a data directory."""

import hashlib
import os
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from crankline.llm import (
    bpe,
    embedding_dedup,
    html_extraction,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    quality_classifier,
    quality_rules,
    warc,
)
from crankline.llm.columns import or_empty
from crankline.llm.tasks import unpack_lists
from crankline.session import new_scratch_path, with_defaults

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = mixing.Budget(share=1.5, max_repeats=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return with_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = load_vocabulary()
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _ids_sha256("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near-duplicates, and whether it is the class representative."""
    classes = near_dedup.find_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )
    return classes.select("doc_id", "class_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training to measure accuracy."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    profiles = language_id.train_profiles(docs.filter(~col("held_out")))
    return language_id.identify(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the size of the corpus."""
    sizes = mixing.measure(read_table(spark, data_dir, "documents"))
    allocations = mixing.allocate_budget(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS), MIX_BUDGET
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it fails the base rules, and its result for the full rule set."""
    base_rules = lit([rule.name for rule in quality_rules.BASE_RULES])
    return quality_rules.evaluate_rules(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on weak labels from the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return quality_classifier.score(docs, quality_classifier.train(docs)).select(
        "doc_id", "quality_score", "kept"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives under the shared checkpoint directory, then read the records back."""
    pages = read_table(spark, data_dir, "pages")
    archives = warc.write_archives(
        pages, new_scratch_path(spark, "archives"), captured_at=datetime.now(UTC)
    )
    return warc.read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its connected component, and whether it is the representative."""
    return embedding_dedup.embedding_components(
        read_table(spark, data_dir, "embeddings")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    tree = html_extraction.train_tree(html_extraction.load_labelled_pages(spark))
    extracted = html_extraction.extract_main_text(
        read_table(spark, data_dir, "pages"), tree
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of common lines removed from each document and a digest of the remaining text."""
    deduplicated = line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(or_empty("text"), 256).alias("kept_sha256"),
    )


def _ids_sha256(ids_col: str) -> Column:
    @arrow_udf("string")
    def hash_ids(id_lists: pa.Array) -> pa.Array:
        flat_ids, offsets = unpack_lists(id_lists)
        flat_ids = flat_ids.to_numpy().astype("<u4")
        return pa.array(
            [
                hashlib.sha256(flat_ids[start:stop]).hexdigest()
                for start, stop in pairwise(offsets)
            ],
            pa.string(),
        )

    return hash_ids(ids_col)
