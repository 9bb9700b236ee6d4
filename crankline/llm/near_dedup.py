"""Near-duplicate document detection using DartMinHash LSH banding and exact verification.

Two texts are linked if the weighted Jaccard similarity of their word shingles, weighted by frequency,
meets the threshold. A duplicate class is a connected component of the resulting graph.

1. Compute a sketch of every text, and pick one representative for texts with identical shingles.
2. Compare each member of an LSH bucket with the bucket's lowest id. This takes linear time and merges
   most of a large group of near-duplicates into one class.
3. In buckets that still contain multiple classes, compare the members outside the largest class with all
   others, in tiles. A common passage can fill a bucket with non-duplicates, so oversized buckets are
   first pruned, in linear time, of texts that provably cannot match another class.

The result is the same as an all-pairs comparison within every bucket. Only texts that share a bucket
are read a second time.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, explode, size

from crankline.llm.columns import unique_column_name
from crankline.llm.darts import (
    band_keys,
    hash_occurrences,
    hash_shingles,
    compute_signature,
)
from crankline.llm.links import find_component_roots
from crankline.llm.tasks import sanitize_utf8, with_small_arrow_batches, pack_lists
from crankline.llm.tiles import (
    compare_in_tiles,
    filter_multiclass_buckets,
    get_tile_indices,
    spanning_links,
)
from crankline.operators.joins import broadcast_if_small, skew_aware_join
from crankline.session import materialize_to_parquet

# Fixed load added to each text's shingle count, so that a tile of very short texts also has a bounded row count.
_MIN_LOAD = 256


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. The defaults miss 1 in 1,500 pairs at a similarity of exactly 0.8, and 3 in a million at 0.85."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_width: int = 8
    tile_shingles: int = 2**18


def find_duplicate_classes(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig(), text: str = "text"
) -> DataFrame:
    """Return one row per `doc_id` with its `class_id`, `kept` flag and `row_count`.

    `class_id` is the lowest id in the duplicate class, and `kept` is true only for that id.

    Words are split on ASCII whitespace and compared case-insensitively. A text shorter than one shingle
    matches only texts with the same words, long texts are not truncated, and null, empty and blank texts are
    duplicates of each other. Rows that share an id are one document, linked through any of their texts. Rows
    with a null id are dropped, empty input returns no rows, and other columns are ignored regardless of name.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), sanitize_utf8(text).alias("text")
    ).dropna(subset="id")
    sketches = materialize_to_parquet(_compute_sketches(texts, settings))
    members = materialize_to_parquet(_find_bucket_collisions(sketches))
    row_counts = sketches.groupBy("id").agg(count("*").alias("row_count"))
    candidates = _distinct_texts(
        texts,
        materialize_to_parquet(
            row_counts.join(members.select("id").distinct(), "id", "left_semi")
        ),
    )

    leader_groups = materialize_to_parquet(
        members.select(col("leader").alias("bucket"), "id", "load").distinct()
    )
    leader_groups = leader_groups.withColumn("leads", col("id") == col("bucket"))
    leader_links = _verify_candidates(
        leader_groups, candidates.withColumn("class_id", col("id")), settings
    )
    initial_roots = find_component_roots(
        _link_exact_duplicates(sketches).union(leader_links), "one", "other"
    )

    non_leaders = _with_class_id(
        members.filter(col("id") != col("leader")), initial_roots
    )
    classified = _with_class_id(candidates, initial_roots)
    unresolved = _prune_oversized_buckets(
        materialize_to_parquet(filter_multiclass_buckets(non_leaders)),
        classified,
        settings,
    )
    final_roots = find_component_roots(
        _verify_candidates(unresolved, classified, settings), "one", "other"
    )

    classes = _with_class_id(row_counts, initial_roots, final_roots)
    is_representative = col("id") == col("class_id")
    return classes.select(
        col("id").alias("doc_id"),
        "class_id",
        is_representative.alias("kept"),
        "row_count",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig(), text: str = "text"
) -> DataFrame:
    """Keep one row, with the lowest id, per class from `find_duplicate_classes`, plus all rows with a null id."""
    classes = find_duplicate_classes(docs, settings, text)
    join_key = unique_column_name(docs, "listed")
    duplicates = classes.filter(~col("kept") | (col("row_count") > 1))
    duplicates = materialize_to_parquet(
        duplicates.select(col("doc_id").alias(join_key), "kept")
    )
    join_condition = col("doc_id") == col(join_key)
    single_row_docs = docs.join(
        broadcast_if_small(duplicates.select(join_key)), join_condition, "left_anti"
    )
    multi_row_docs = docs.join(
        broadcast_if_small(duplicates.filter("kept").select(join_key)),
        join_condition,
        "left_semi",
    )
    return single_row_docs.union(multi_row_docs.dropDuplicates(["doc_id"]))


def _compute_sketches(texts: DataFrame, settings: MinHashConfig) -> DataFrame:
    @arrow_udf("digest binary, load long, buckets array<long>")
    def compute_sketch(batch: pa.Array) -> pa.Array:
        digests, loads, buckets = [], [], []
        for text in batch.to_pylist():
            shingles = hash_shingles(text, settings.shingle_words)
            signature = compute_signature(
                *np.unique(shingles, return_counts=True),
                settings.bands * settings.band_width
            )
            digests.append(xxhash.xxh3_128_digest(shingles))
            loads.append(len(shingles) + _MIN_LOAD)
            buckets.append(band_keys(signature, settings.bands))
        fields = [
            pa.array(digests, pa.binary()),
            pa.array(loads, pa.int64()),
            pack_lists(buckets, np.int64),
        ]
        return pa.StructArray.from_arrays(fields, ["digest", "load", "buckets"])

    return (
        with_small_arrow_batches(texts)
        .select("id", compute_sketch("text").alias("sketch"))
        .select("id", "sketch.*")
    )


def _distinct_texts(texts: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Return the distinct texts of each id in `row_counts`.

    Duplicate rows could fill a tile, so repeated ids are deduplicated. All other rows skip that shuffle.
    """
    candidates = materialize_to_parquet(
        texts.join(broadcast_if_small(row_counts), "id")
    )
    is_repeated = col("row_count") > 1
    return (
        candidates.filter(~is_repeated)
        .union(materialize_to_parquet(candidates.filter(is_repeated).distinct()))
        .drop("row_count")
    )


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    groups = sketches.groupBy("digest").agg(
        F.min("id").alias("other"), F.max("id").alias("last")
    )
    duplicates = skew_aware_join(
        sketches, groups.filter(col("other") != col("last")), "digest"
    )
    return duplicates.select(col("id").alias("one"), "other")


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return `bucket`, `id`, `load` and `leader` (the bucket's lowest id) for buckets with multiple distinct texts."""
    representatives = sketches.groupBy("digest", "load", "buckets").agg(
        F.min("id").alias("id")
    )
    members = representatives.select("id", "load", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("leader"), count("*").alias("crowd")
    )
    return skew_aware_join(
        members, buckets.filter(col("crowd") > 1).drop("crowd"), "bucket"
    )


def _prune_oversized_buckets(
    members: DataFrame, texts: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Prune buckets whose `leads` members exceed one tile's capacity. Other buckets already take linear time."""
    lead_loads = (
        members.filter("leads").groupBy("bucket").agg(F.sum("load").alias("load"))
    )
    oversized_buckets = broadcast_if_small(
        materialize_to_parquet(
            lead_loads.filter(col("load") > settings.tile_shingles).select("bucket")
        )
    )
    members_to_check = members.join(oversized_buckets, "bucket", "left_semi")
    texts_to_check = texts.join(
        broadcast_if_small(
            materialize_to_parquet(members_to_check.select("id").distinct())
        ),
        "id",
        "left_semi",
    )
    retained_members = members_to_check.join(
        _filter_by_shingle_overlap(texts_to_check, settings), "id", "left_semi"
    )
    return materialize_to_parquet(
        members.join(oversized_buckets, "bucket", "left_anti").unionByName(
            retained_members
        )
    )


def _filter_by_shingle_overlap(texts: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return the ids that could match another class.

    The fraction of a text's shingles that also occur in other classes is an upper bound on its similarity to them.
    """

    @arrow_udf("array<long>")
    def hash_shingle_occurrences(batch: pa.Array) -> pa.Array:
        hashes = [
            hash_occurrences(hash_shingles(text, settings.shingle_words)).view(np.int64)
            for text in batch.to_pylist()
        ]
        return pack_lists(hashes, np.int64)

    shingled = with_small_arrow_batches(texts).select(
        "id", "class_id", hash_shingle_occurrences("text").alias("shingles")
    )
    shingled = materialize_to_parquet(shingled.withColumn("size", size("shingles")))
    exploded = shingled.select(
        "id", "class_id", "size", explode("shingles").alias("shingle")
    )
    shingle_flags = exploded.groupBy("shingle").agg(
        (F.min("class_id") != F.max("class_id")).alias("is_shared")
    )
    shared = exploded.join(
        broadcast_if_small(
            materialize_to_parquet(shingle_flags.filter("is_shared").select("shingle"))
        ),
        "shingle",
        "left_semi",
    )
    return (
        shared.groupBy("id", "size")
        .count()
        .filter(col("count") / col("size") >= settings.threshold)
        .select("id")
    )


def _with_class_id(df: DataFrame, *root_mappings: DataFrame) -> DataFrame:
    """Add `class_id` by resolving each `id` through the node-to-root mappings in order."""
    df = df.withColumn("node", col("id"))
    for roots in root_mappings:
        df = (
            df.join(roots, "node", "left")
            .withColumn("node", coalesce("root", "node"))
            .drop("root")
        )
    return df.withColumnRenamed("node", "class_id")


def _verify_candidates(
    members: DataFrame, texts: DataFrame, settings: MinHashConfig
) -> DataFrame:
    return compare_in_tiles(
        members,
        texts,
        settings.tile_shingles,
        partial(_link_classes, settings),
        "one",
        "other",
    )


def _link_classes(settings: MinHashConfig, tile: pa.Table) -> np.ndarray:
    """Return class id pairs that connect all texts in the tile that meet the similarity threshold."""
    rows, columns = get_tile_indices(tile)
    if not len(rows) or not len(columns):
        return np.empty((0, 2), np.int64)
    shingle_sets = [
        hash_occurrences(hash_shingles(text, settings.shingle_words))
        for text in tile["text"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    unique_shingles, codes = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    shingle_sets = np.split(codes, np.cumsum(sizes)[:-1])
    column_codes = np.concatenate([shingle_sets[column] for column in columns])
    column_offsets = np.cumsum(sizes[columns]) - sizes[columns]

    intersection_sizes = np.empty((len(rows), len(columns)))
    row_mask = np.zeros(len(unique_shingles), np.int32)
    for position, row in enumerate(rows):
        row_mask[shingle_sets[row]] = 1
        intersection_sizes[position] = np.add.reduceat(
            row_mask[column_codes], column_offsets, dtype=np.int32
        )
        row_mask[shingle_sets[row]] = 0
    similarity = intersection_sizes / (
        sizes[rows, None] + sizes[columns] - intersection_sizes
    )
    return spanning_links(
        tile["class_id"].to_numpy(), rows, columns, similarity >= settings.threshold
    )
