"""Turn raw documents into token ids: quality filtering, line and near deduplication, source mixing, tokenization.

Each stage consumes the full output of the previous one. Its result is written as Parquet under the shared
checkpoint directory and read back, so losing an executor never recomputes an earlier stage. All stages but the
last preserve their input columns, including extra columns of any name. Texts are not truncated, empty input
gives empty output, and each stage's operator defines how nulls, ties and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from crankline.llm import bpe, line_dedup, mixing, near_dedup, quality_rules, queries
from crankline.llm.columns import or_empty, unique_column_name
from crankline.session import build_session, materialize_to_parquet, with_defaults


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules. Null and empty texts are rejected as too short."""
    return quality_rules.filter_passing(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each common line in only one document and recompute `n_chars`. A document may end up empty."""
    with_defaults(spark)
    count_cols = unique_column_name(docs, "n_lines"), unique_column_name(
        docs, "n_dropped"
    )
    deduped_df = line_dedup.dedup_lines(docs, counts=count_cols).drop(*count_cols)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per cluster of exact or near duplicates. Texts without words form one cluster."""
    with_defaults(spark)
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Texts without words are dropped."""
    with_defaults(spark)
    sizes = mixing.measure(docs)
    return mixing.mix(
        docs,
        sizes,
        mixing.assign_cyclic_weights(sizes, queries.SOURCE_WEIGHTS),
        queries.MIX_BUDGET,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode back to its text. Null text has no tokens."""
    vocabulary = queries.load_vocabulary()
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == or_empty("text").cast("binary")).alias("round_trip_ok"),
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output
    )
