"""Deduplicate lines shared by many documents, such as notices and menus, using only built-in functions.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Lines whose key meets the minimum
length and document frequency are removed from every document except the one with the largest id.
Counting shuffles only 128-bit key hashes. Text is shuffled at most once, by document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from crankline.llm import columns
from crankline.llm.columns import let
from crankline.llm.line_index import LineIndex
from crankline.operators.joins import skew_aware_join
from crankline.session import new_scratch_path, materialize_to_parquet

MIN_CHARS = 40
MIN_DOCS = 5
COUNT_COLUMNS = ("n_lines", "n_dropped")

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = 4,
    text_col: str = "text",
    counts: tuple[str, str] = COUNT_COLUMNS,
) -> DataFrame:
    """Remove common lines from `docs` and add the original and dropped line counts as the `counts` columns.

    The corpus is loaded into a new `LineIndex` in `batches` batches, which bounds the size of each shuffle
    without affecting the result. For incremental loads, reuse a persistent index instead: add the
    `hash_lines` output of each new batch, then call `drop_common_lines`.

    All rows are preserved, and empty input gives empty output. Null or empty text counts as one empty line
    and is returned unchanged; long text is not truncated. Rows with the same id count as one document. Rows
    with a null id have common lines removed but do not contribute to document frequency. Existing columns
    named in `counts` are replaced; other columns pass through.
    """
    spark = docs.sparkSession
    scratch_path = new_scratch_path(spark, "lines")
    line_hashes = hash_lines(docs, min_chars, text_col).withColumn(
        "batch", pmod(xxhash64("doc_id"), lit(batches))
    )
    line_hashes.write.partitionBy("batch").parquet(f"{scratch_path}/hashes")
    line_hashes = spark.read.schema(line_hashes.schema).parquet(
        f"{scratch_path}/hashes"
    )

    index = LineIndex(spark, f"{scratch_path}/index", min_docs)
    for batch_id in range(batches):
        index.add(str(batch_id), line_hashes.filter(col("batch") == batch_id))
    return drop_common_lines(docs, line_hashes, index, text_col, counts)


def hash_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, text_col: str = "text"
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `line_no` and `line_hash` for lines with a key of at least `min_chars` code points."""
    hashed_docs = docs.select(
        "doc_id", xxhash64(text_col).alias("text_hash"), col(text_col).alias("text")
    )
    lines = hashed_docs.select(
        "doc_id",
        "text_hash",
        posexplode(columns.split_lines("text")).alias("line_no", "line"),
    )
    stripped = btrim("line", lit(columns.WHITESPACE))
    line_hash = substring(unhex(sha2(_lower_ascii(stripped), 256)), 1, 16)
    return (
        lines.filter(length(stripped) >= min_chars)
        .withColumn("line_hash", line_hash)
        .drop("line")
    )


def drop_common_lines(
    docs: DataFrame,
    line_hashes: DataFrame,
    index: LineIndex,
    text_col: str = "text",
    counts: tuple[str, str] = COUNT_COLUMNS,
) -> DataFrame:
    """Remove the index's common lines from `docs`, given their `hash_lines` output. See `dedup_lines` for the result."""
    lines_to_drop = skew_aware_join(
        line_hashes, materialize_to_parquet(index.common_lines()), "line_hash"
    )
    lines_to_drop = lines_to_drop.filter(~col("keeper").eqNullSafe(col("doc_id")))
    doc_id_col, text_hash_col, dropped_col = (
        columns.unique_column_name(docs, name)
        for name in ("owner", "text_hash", "dropped")
    )
    drops_by_doc = (
        lines_to_drop.groupBy("doc_id", "text_hash")
        .agg(collect_set("line_no"))
        .toDF(doc_id_col, text_hash_col, dropped_col)
    )
    join_condition = col("doc_id").eqNullSafe(col(doc_id_col)) & (
        xxhash64(text_col) == col(text_hash_col)
    )
    dropped_line_nos = coalesce(dropped_col, array().cast("array<int>"))

    def rebuild_text(all_lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(all_lines) - 1), dropped_line_nos
        )
        deduped_text = array_join(
            transform(retained_line_nos, lambda line_no: all_lines[line_no]), "\n"
        )
        return struct(
            when(size(dropped_line_nos) > 0, deduped_text)
            .otherwise(col(text_col))
            .alias(text_col),
            size(all_lines).cast("long").alias(counts[0]),
            size(dropped_line_nos).cast("long").alias(counts[1]),
        )

    joined_df = docs.join(drops_by_doc, join_condition, "left")
    return columns.with_struct_fields(
        joined_df, let(columns.split_lines(text_col), rebuild_text)
    ).drop(doc_id_col, text_hash_col, dropped_col)


def _lower_ascii(line: Column) -> Column:
    """Lowercase A-Z only. All-ASCII lines use `lower`, which is equivalent and much faster than `translate`."""
    is_ascii = length(line) == octet_length(line)
    return when(is_ascii, lower(line)).otherwise(
        translate(line, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
