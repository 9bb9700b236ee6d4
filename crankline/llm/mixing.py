"""Mix sources to target weights by sampling whole documents, with word-level precision.

Each source is repeated in full as many times as fit in its target. The remainder is a subset-sum problem over
the source's document counts by length, solved as a bounded knapsack. For each length, the documents with the
lowest seeded hashes are selected. The plan has one row per source and length, and applying it needs only a
document's source, length and hash. Rows are numbered only when hashes tie at a quota boundary.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from crankline.llm import columns
from crankline.llm.knapsack import fit_budget
from crankline.operators import ordered
from crankline.operators.joins import broadcast_if_small
from crankline.session import materialize_to_parquet

# Leading hash bits used to range-shard the documents of one source and length, so each task ranks one shard.
_SHARD_BITS = 10
_PLAN_KEY = ["source_key", "size"]


@dataclass(frozen=True)
class Budget:
    """A budget of `share` times the corpus word count, using each source or document at most `max_repeats` times."""

    share: float = 1.0
    max_repeats: int = 1
    seed: int = 0


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Materialize each row's `doc_id`, `source` and `size` in words, the only columns needed for planning."""
    return materialize_to_parquet(
        docs.select("doc_id", "source", _word_count(text).alias("size"))
    )


def assign_cyclic_weights(doc_sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources in code point order and nulls last.

    There may be one source per website, so each partition is numbered locally and only partition counts are combined.
    """
    sorted_sources = (
        doc_sizes.select("source").distinct().orderBy(asc_nulls_last("source"))
    )
    indexed_sources = materialize_to_parquet(
        sorted_sources.withColumns(
            {"part": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed_sources.groupBy("part").agg(
        count("*").alias("count"), F.min("place").alias("first")
    )
    offset = F.sum("count").over(Window.orderBy("part")) - col("count") - col("first")
    pattern_index = (col("place") + col("shift")) % len(pattern)
    weight = lit([float(weight) for weight in pattern])[pattern_index]
    return indexed_sources.join(
        partition_stats.select("part", offset.alias("shift")), "part"
    ).select("source", weight.alias("weight"))


def allocate_budget(
    doc_sizes: DataFrame, weights: DataFrame, budget: Budget
) -> DataFrame:
    """Add `source_size`, the source's `target`, `copies` and `taken` (words selected) to the output of `measure`.

    `weights` has `source` and `weight` columns; sources without a positive weight get no allocation. The
    budget is split by weight, and any source's shortfall is redistributed among the others.

    Null is treated as a regular source. Null and empty texts have size 0 and are never selected. Each row counts
    as a document, even with a null or duplicate id, and rows with equal hashes are selected only as needed to
    meet the target. Documents are never truncated, so one that exceeds the remaining budget is selected only if
    it brings the total closer. Empty input gives empty output. The result is deterministic for given rows and seed.
    """
    sources = _compute_source_targets(doc_sizes, weights, budget)
    allocated_df = _with_copies(
        doc_sizes,
        "size",
        "copies",
        _build_sampling_plan(doc_sizes, sources, budget),
        budget.seed,
        "doc_id",
    )
    joined_df = allocated_df.withColumn("source_key", _source_key()).join(
        sources, "source_key"
    )
    selected_words = col("copies") * col("size")
    return joined_df.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        selected_words.alias("taken"),
    )


def mix(
    docs: DataFrame,
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: Budget,
    text: str = "text",
) -> DataFrame:
    """Return each row of `docs` once per copy assigned by `allocate_budget`.

    `doc_sizes` is the output of `measure` for `docs`. All input columns are preserved, regardless of name.
    """
    plan = _build_sampling_plan(
        doc_sizes, _compute_source_targets(doc_sizes, weights, budget), budget
    )
    size_col, copies_col, copy_col = (
        columns.unique_column_name(docs, name) for name in ("size", "copies", "copy")
    )
    allocated_df = _with_copies(
        columns.with_column_once(docs, size_col, _word_count(text)),
        size_col,
        copies_col,
        plan,
        budget.seed,
        text,
    )
    return allocated_df.select(
        "*", explode(array_repeat(lit(0), col(copies_col))).alias(copy_col)
    ).drop(size_col, copies_col, copy_col)


def _word_count(text: str) -> Column:
    return F.size(columns.words(text)).cast("long")


def _source_key() -> Column:
    """Return a non-null, fixed-width join key for the source, so that plan rows have a known size."""
    return coalesce(unhex(md5(col("source").cast("string"))), lit(b""))


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: Budget
) -> DataFrame:
    """Return `source_key`, `source_size` and `target` for each source.

    Uses water-filling: the words per unit of weight are increased until the budget is fully allocated.
    """
    source_sizes = doc_sizes.groupBy(_source_key().alias("source_key")).agg(
        F.sum("size").alias("source_size")
    )
    weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize_to_parquet(
        source_sizes.join(weights, "source_key", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    weight = col("weight")
    capacity = col("source_size") * float(budget.max_repeats)

    words_per_weight, next_estimate = -math.inf, 0.0
    while next_estimate is not None and next_estimate > words_per_weight:
        words_per_weight = next_estimate
        is_capped = weight * words_per_weight > capacity
        remaining_budget = F.sum("source_size") * budget.share - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_estimate = sources.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
    return sources.select(
        "source_key",
        "source_size",
        least(weight * words_per_weight, capacity).alias("target"),
    )


def _build_sampling_plan(
    doc_sizes: DataFrame, sources: DataFrame, budget: Budget
) -> DataFrame:
    """Return, per source and size, the number of full `passes` and the inclusive hash `cutoff` for an extra copy.

    If more rows tie at the cutoff than the quota allows, `room` is how many of them fit. Otherwise it is null.
    """
    hashed_docs = doc_sizes.filter(col("size") > 0).select(
        _source_key().alias("source_key"),
        "size",
        _sampling_hash(budget.seed).alias("draw"),
    )
    quotas = materialize_to_parquet(
        _compute_quotas(
            hashed_docs.groupBy(*_PLAN_KEY).count().join(sources, "source_key"),
            budget.seed,
        )
    )
    return materialize_to_parquet(
        quotas.join(_compute_cutoffs(hashed_docs, quotas), _PLAN_KEY, "left").drop(
            "quota"
        )
    )


def _compute_quotas(lengths: DataFrame, seed: int) -> DataFrame:
    """Compute how many documents of each length to select in the final, partial pass.

    Groups stay small because a source with n words has fewer than sqrt(2n) distinct lengths.
    """

    def solve_source(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        passes, remainder = divmod(
            round(histogram["target"][0].as_py()), histogram["source_size"][0].as_py()
        )
        quotas = fit_budget(
            histogram["size"].to_numpy(), histogram["count"].to_numpy(), remainder, seed
        )
        source_plan = histogram.select(_PLAN_KEY).append_column(
            "passes", pa.repeat(passes, len(histogram))
        )
        return source_plan.append_column("quota", pa.array(quotas))

    return lengths.groupBy("source_key").applyInArrow(
        solve_source, "source_key binary, size long, passes long, quota long"
    )


def _compute_cutoffs(hashed_docs: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the hash at which each quota is reached. Shard counts locate the boundary shard, and only it is ranked."""

    def find_quota_boundary(counts: DataFrame, order_col: str) -> DataFrame:
        preceding_count = F.sum("count").over(
            Window.partitionBy(*_PLAN_KEY).orderBy(order_col)
        ) - col("count")
        return counts.withColumn("quota", col("quota") - preceding_count).filter(
            col("quota").between(1, col("count"))
        )

    hashed_docs = hashed_docs.withColumn("shard", shiftright("draw", 64 - _SHARD_BITS))
    shard_key = [*_PLAN_KEY, "shard"]
    shard_counts = (
        hashed_docs.groupBy(*shard_key)
        .count()
        .join(quotas.filter(col("quota") > 0), _PLAN_KEY)
    )
    hash_counts = (
        hashed_docs.groupBy(*shard_key, "draw")
        .count()
        .join(find_quota_boundary(shard_counts, "shard").drop("count"), shard_key)
    )
    tie_quota = when(col("quota") < col("count"), col("quota"))
    return find_quota_boundary(hash_counts, "draw").select(
        *_PLAN_KEY, col("draw").alias("cutoff"), tie_quota.alias("room")
    )


def _with_copies(
    df: DataFrame,
    size: str,
    copies: str,
    plan: DataFrame,
    seed: int,
    tie_breaker_col: str,
) -> DataFrame:
    plan_cols = [
        columns.unique_column_name(df, f"planned_{name}") for name in plan.columns
    ]
    source_key, planned_size, passes, cutoff, tie_quota = map(col, plan_cols)
    join_condition = (_source_key() == source_key) & (col(size) == planned_size)
    n_copies = when(_sampling_hash(seed) <= cutoff, passes + 1).otherwise(
        coalesce(passes, lit(0))
    )
    allocated_df = df.join(
        broadcast_if_small(plan.toDF(*plan_cols)), join_condition, "left"
    ).withColumn(copies, n_copies.cast("int"))
    if plan.dropna(subset="room").isEmpty():
        return allocated_df.drop(*plan_cols)

    is_tied = tie_quota.isNotNull() & (_sampling_hash(seed) == cutoff)
    row_id_col = columns.unique_column_name(df, "place")
    tied_df = materialize_to_parquet(
        allocated_df.filter(is_tied).withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    candidates = tied_df.select(
        source_key, planned_size, xxhash64(tie_breaker_col), row_id_col, tie_quota
    )
    over_quota_col = columns.unique_column_name(df, "surplus")
    resolved_df = tied_df.join(
        _flag_over_quota(candidates.toDF(*_PLAN_KEY, "lot", "place", "room")).toDF(
            row_id_col, over_quota_col
        ),
        row_id_col,
    )
    resolved_df = resolved_df.withColumn(
        copies, col(copies) - col(over_quota_col).cast("int")
    ).drop(row_id_col, over_quota_col)
    return allocated_df.filter(~is_tied).union(resolved_df).drop(*plan_cols)


def _flag_over_quota(candidates: DataFrame) -> DataFrame:
    """Return each row id (`place`) and whether its rank by tie-breaker hash (`lot`) exceeds the quota (`room`).

    Ranks are computed with a blocked window, which splits large groups across tasks.
    """
    blocks = struct("lot", ordered.block_id("place")), shiftright(
        "lot", 64 - _SHARD_BITS
    )
    window_spec = ordered.Sequence(tuple(_PLAN_KEY), ("lot", "place"), blocks)
    return ordered.with_window_aggregates(
        candidates, window_spec, turn=ordered.Sum(lit(1))
    ).select("place", col("turn") > col("room"))
