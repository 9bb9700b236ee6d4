"""Find cliques of mutually similar vectors without pairwise comparisons.

By the triangle inequality, two vectors within half an angle of a centroid are within that angle of each
other. A group of near-duplicates therefore needs only one comparison per member, regardless of its size.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    greatest,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from crankline.llm.columns import let
from crankline.operators.joins import skew_aware_join
from crankline.session import materialize_to_parquet

# Well above the rounding error of cosine similarity, so no pair below the threshold ends up in a clique.
_MARGIN = 1e-9


def find_cliques(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return each `id` with its clique's minimum id as `class_id` and total `copies` as `class_size`.

    `vectors` must have `id`, `copies`, a finite non-zero `vector`, and an `anchor` that defines candidate
    groups. Vectors close to their group's centroid form a clique, in which every pairwise cosine similarity
    is at least `threshold`. Each remaining vector is a singleton clique.
    """
    normalized = vectors.select(
        "id", "copies", "anchor", _normalize(col("vector")).alias("direction")
    )
    is_close = (
        _dot(col("direction"), col("centre"))
        >= math.sqrt((1 + threshold) / 2) + _MARGIN
    )
    joined = skew_aware_join(normalized, _compute_centroids(normalized), "anchor")
    assigned = materialize_to_parquet(
        joined.select("id", "copies", when(is_close, col("anchor")).alias("anchor"))
    )

    inliers = assigned.filter(col("anchor").isNotNull())
    outliers = assigned.filter(col("anchor").isNull())
    cliques = inliers.groupBy("anchor").agg(
        F.min("id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    members = skew_aware_join(inliers, cliques, "anchor").select(
        "id", "class_id", "class_size"
    )
    return members.union(outliers.select("id", "id", "copies"))


def _compute_centroids(normalized: DataFrame) -> DataFrame:
    """Compute each anchor's unit centroid. Summing per component allows partial aggregation of large groups."""
    components = normalized.select(
        "anchor", posexplode("direction").alias("axis", "value")
    )
    sums = components.groupBy("anchor", "axis").agg(F.sum("value").alias("value"))
    totals = sums.groupBy("anchor").agg(
        sort_array(collect_list(struct("axis", "value")))["value"].alias("total")
    )
    return totals.select("anchor", _normalize(col("total")).alias("centre"))


def _normalize(vector: Column) -> Column:
    """L2-normalize a vector; a zero vector yields all nulls. Max-abs scaling first avoids overflow and underflow."""

    def divide_elements(values: Column, divisor: Column) -> Column:
        return let(
            divisor,
            lambda denominator: transform(
                values, lambda value: try_divide(value, denominator)
            ),
        )

    doubles = vector.cast("array<double>")
    scaled = divide_elements(doubles, greatest(array_max(doubles), -array_min(doubles)))
    return let(
        scaled, lambda values: divide_elements(values, sqrt(_dot(values, values)))
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
