"""Embedding deduplication: cross-polytope LSH generates candidate pairs and exact cosine similarity verifies them.

1. Vectors are hashed during the scan and only their keys are materialized. Exact duplicates are collapsed to
   one representative. Only vectors that share a bucket are read a second time.
2. Colliding vectors are grouped by the minimum id they collide with. Most groups turn out to be cliques,
   whose link counts follow from their size, so a large group of near-duplicates takes linear time.
3. In buckets with several cliques, members outside the largest clique are compared with all other members in
   tiles of bounded size. A pair is counted only at its first collision, so tiles emit link counts and a few
   spanning links, and the full list of pairs is never materialized.
"""

from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from crankline.llm.cliques import find_cliques
from crankline.llm.cross_polytope import CrossPolytope, normalize_rows
from crankline.llm.links import find_component_roots
from crankline.llm.tasks import with_small_arrow_batches, unpack_lists
from crankline.llm.tiles import (
    compare_in_tiles,
    filter_multiclass_buckets,
    get_tile_indices,
    spanning_links,
)
from crankline.operators.barrier import with_optimizer_barrier
from crankline.operators.joins import broadcast_if_small, skew_aware_join
from crankline.session import materialize_to_parquet

# Vector components per chunk, sized to fit in the CPU cache during rotation.
_COMPONENTS_PER_STEP = 2**16


def embedding_components(
    df: DataFrame,
    threshold: float = 0.95,
    hashing: CrossPolytope = CrossPolytope(),
    tile_vectors: int = 1024,
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning one row per `vec_id` with `n_links`, `component_id` and `kept`.

    Two vectors are linked if they share a bucket or clique and their double-precision cosine similarity is at
    least `threshold`. `n_links` counts direct links to other vectors. `component_id` is the minimum id in the
    vector's connected component, and the vector with that id is marked `kept`.

    Null, empty and zero vectors, and those with a null or non-finite component, have no links. Vectors of
    different dimensions are never linked. Rows are deduplicated by id, deterministically choosing one of
    their valid vectors. Rows with a null id are dropped, empty input yields no rows, and other columns are
    not read, regardless of their names.
    """
    vectors = df.select(
        col("vec_id").cast("long").alias("id"), col(vector_col).alias("vector")
    ).dropna(subset="id")
    vectors = vectors.withColumn("digest", _digest_if_valid(col("vector")))
    buckets = _buckets(when(col("digest").isNotNull(), col("vector")), hashing)
    sketches = materialize_to_parquet(
        with_optimizer_barrier(
            with_small_arrow_batches(vectors), "id", "vector"
        ).select("id", "digest", buckets)
    )
    id_mapping = materialize_to_parquet(_with_originals(sketches))
    members = materialize_to_parquet(
        _find_bucket_collisions(
            _select_original_sketches(sketches, id_mapping), hashing
        )
    )
    candidates = materialize_to_parquet(
        _build_candidates(members, vectors, sketches, id_mapping)
    )

    linked = _link_candidates(
        members, candidates, threshold, hashing, tile_vectors
    ).withColumnRenamed("id", "original")
    component_id = coalesce("component_id", "original")
    return skew_aware_join(id_mapping, linked, "original", "left").select(
        col("id").alias("vec_id"),
        coalesce("n_links", col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        (col("id") == component_id).alias("kept"),
    )


def _select_original_sketches(sketches: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Return one row of `id` and `buckets` per representative. Only ids with multiple rows are aggregated."""
    is_original = (col("id") == col("original")).alias("is_original")
    duplicates = materialize_to_parquet(
        id_mapping.filter(~is_original | (col("row_count") > 1)).select(
            "id", is_original
        )
    )
    unique = sketches.join(
        broadcast_if_small(duplicates.select("id")), "id", "left_anti"
    ).select("id", "buckets")
    return unique.union(
        materialize_to_parquet(
            _select_canonical_values(
                sketches,
                "buckets",
                broadcast_if_small(duplicates.filter("is_original")),
            )
        )
    )


def _build_candidates(
    members: DataFrame, vectors: DataFrame, sketches: DataFrame, id_mapping: DataFrame
) -> DataFrame:
    """Return each member's `vector`, `buckets` and `copies`, with the minimum `leader` of its buckets as `anchor`."""
    anchors = materialize_to_parquet(
        members.groupBy("id").agg(F.min("leader").alias("anchor"))
    )
    ids = broadcast_if_small(anchors.select("id"))
    payloads = _select_canonical_values(vectors, "vector", ids).join(
        _select_canonical_values(sketches, "buckets", ids), "id"
    )
    return payloads.join(anchors.join(id_mapping.select("id", "copies"), "id"), "id")


def _select_canonical_values(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Return `column` from the valid row with the minimum digest for each id in `ids`."""
    return (
        df.join(ids, "id", "left_semi")
        .groupBy("id")
        .agg(min_by(column, "digest").alias(column))
    )


def _link_candidates(
    members: DataFrame,
    candidates: DataFrame,
    threshold: float,
    hashing: CrossPolytope,
    tile_vectors: int,
) -> DataFrame:
    """Return `id`, `n_links` and `component_id` for the vectors that share a bucket."""
    cliques = materialize_to_parquet(find_cliques(candidates, threshold))

    class_ids = cliques.select("id", "class_id")
    multiclass = materialize_to_parquet(
        filter_multiclass_buckets(
            members.join(class_ids, "id").withColumn("load", lit(1))
        )
    )
    payloads = candidates.drop("anchor").join(class_ids, "id")
    compare = partial(_count_links, threshold, hashing)
    links = materialize_to_parquet(
        compare_in_tiles(
            multiclass, payloads, tile_vectors, compare, "id", "reaches", "links"
        )
    )

    link_counts = cliques.join(
        links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    )
    roots = find_component_roots(links, "id", "reaches").withColumnRenamed(
        "node", "class_id"
    )
    return skew_aware_join(link_counts, roots, "class_id", "left").select(
        "id",
        (col("class_size") - 1 + coalesce("links", lit(0))).alias("n_links"),
        coalesce("root", "class_id").alias("component_id"),
    )


def _find_bucket_collisions(sketches: DataFrame, hashing: CrossPolytope) -> DataFrame:
    """Return `bucket`, `id` and `leader` for shared buckets. `leader` is the minimum id with that primary bucket."""
    members = sketches.select("id", posexplode("buckets").alias("probe", "bucket"))
    primary_id = when(col("probe") % hashing.probes == 0, col("id"))
    buckets = members.groupBy("bucket").agg(
        F.min(primary_id).alias("leader"), count("*").alias("crowd")
    )
    collisions = materialize_to_parquet(
        buckets.filter((col("crowd") > 1) & col("leader").isNotNull()).drop("crowd")
    )
    return members.drop("probe").join(broadcast_if_small(collisions), "bucket")


def _digest_if_valid(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    digest = struct(
        xxhash64(vector).alias("high"), xxhash64(size(vector), vector).alias("low")
    )
    return when(is_finite & exists(vector, lambda value: value != 0), digest)


def _with_originals(sketches: DataFrame) -> DataFrame:
    """Return each `id` with its `row_count`, plus the min (`original`) and count (`copies`) of ids with its vector."""
    ids = sketches.groupBy("id").agg(
        F.min("digest").alias("digest"), count("*").alias("row_count")
    )
    groups = ids.groupBy("digest").agg(
        F.min("id").alias("original"), count("*").alias("copies")
    )
    joined = skew_aware_join(
        ids, groups.filter(col("copies") > 1), "digest", "left"
    ).drop("digest")
    return joined.withColumns(
        {"original": coalesce("original", "id"), "copies": coalesce("copies", lit(1))}
    )


def _buckets(vector: Column, hashing: CrossPolytope) -> Column:
    """Compute the LSH bucket keys for all tables and probes. A null vector yields an empty array."""
    num_keys = hashing.tables * hashing.probes

    @arrow_udf("array<long>")
    def hash_batch(batch: pa.Array) -> pa.Array:
        values, offsets = unpack_lists(batch)
        values = values.to_numpy()
        lengths = np.diff(offsets)
        keys = np.empty((len(batch), num_keys), np.int64)
        for length in np.unique(lengths[lengths > 0]).tolist():
            row_idx = np.flatnonzero(lengths == length)
            chunk_size = 1 + _COMPONENTS_PER_STEP // length
            for chunk in np.split(row_idx, range(chunk_size, len(row_idx), chunk_size)):
                keys[chunk] = hashing.buckets(
                    values[offsets[chunk, None] + np.arange(length)]
                ).reshape(len(chunk), -1)
        return pa.ListArray.from_arrays(
            np.cumsum([0, *(lengths > 0)]) * num_keys, keys[lengths > 0].ravel()
        )

    return hash_batch(vector).alias("buckets")


def _count_links(
    threshold: float, hashing: CrossPolytope, tile: pa.Table
) -> np.ndarray:
    """Compare a tile's vectors and return rows of (id, connected id, cross-clique link count to add to the first)."""
    rows, columns = get_tile_indices(tile)
    ids, class_ids, copies, leads = (
        tile[name].to_numpy() for name in ("id", "class_id", "copies", "leads")
    )
    normalized = normalize_rows(_column_to_matrix(tile, "vector"))
    adjacency = (normalized[rows] @ normalized[columns].T >= threshold) & (
        class_ids[rows, None] != class_ids[columns]
    )
    # When both members have `leads` set, the pair appears in both orders within a bucket. Count it only once.
    adjacency &= ~leads[columns] | (ids[rows, None] < ids[columns])
    if not adjacency.any():
        return np.empty((0, 3), np.int64)

    keys = _column_to_matrix(tile, "buckets").reshape(
        len(ids), hashing.tables, hashing.probes
    )
    row_idx, col_idx = np.nonzero(adjacency)
    pairs = np.stack([rows[row_idx], columns[col_idx]])
    lower, higher = np.where(ids[pairs[0]] < ids[pairs[1]], pairs, pairs[::-1])
    adjacency[row_idx, col_idx] = _is_first_collision(
        tile["bucket"][0].as_py(), keys, lower, higher
    )

    link_counts = np.zeros(len(ids), np.int64)
    link_counts[rows] += adjacency @ copies[columns]
    link_counts[columns] += copies[rows] @ adjacency
    spanning_rows = np.pad(
        spanning_links(class_ids, rows, columns, adjacency), [(0, 0), (0, 1)]
    )
    return np.concatenate(
        [np.column_stack([ids, ids, link_counts])[link_counts > 0], spanning_rows]
    )


def _is_first_collision(
    bucket: int, keys: np.ndarray, lower: np.ndarray, higher: np.ndarray
) -> np.ndarray:
    """Return whether each pair first collides in `bucket`, ordering by table, then the lower id's primary bucket."""
    is_first = np.zeros(len(lower), bool)
    pending = np.arange(len(lower))
    for table, (targets, queries) in product(
        range(keys.shape[1]), [(lower, higher), (higher, lower)]
    ):
        if not len(pending):
            break
        primary_buckets = keys[targets[pending], table, 0]
        collides = (keys[queries[pending], table] == primary_buckets[:, None]).any(
            axis=1
        )
        is_first[pending[collides]] = primary_buckets[collides] == bucket
        pending = pending[~collides]
    return is_first


def _column_to_matrix(tile: pa.Table, name: str) -> np.ndarray:
    return tile[name].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
