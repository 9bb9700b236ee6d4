"""Cluster duplicate pairs into connected components.

Star contraction needs several shuffles per iteration, and most edges in a duplicate cluster are redundant.
Each task therefore first reduces its edges, in bounded chunks, to star graphs with the same connectivity.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crankline.operators.components import find_connected_components
from crankline.session import materialize_to_parquet

# Contracting this many edges uses about 150 MB of memory.
LINKS_PER_TASK = 1_000_000


def find_component_roots(
    edges: DataFrame, src_col: str, dst_col: str, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its connected component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_edges = [np.empty((0, 2), np.int64)], 0
        for batch in batches:
            buffer.append(np.column_stack(batch.columns))
            if (n_edges := n_edges + len(batch)) >= links_per_task:
                yield pa.record_batch(
                    list(to_star_edges(np.concatenate(buffer)).T),
                    names=[src_col, dst_col],
                )
                buffer, n_edges = buffer[:1], 0
        yield pa.record_batch(
            list(to_star_edges(np.concatenate(buffer)).T), names=[src_col, dst_col]
        )

    materialized_edges = materialize_to_parquet(
        edges.select(src_col, dst_col).filter(col(src_col) != col(dst_col))
    )
    coalesced_edges = materialized_edges.coalesce(
        max(math.ceil(materialized_edges.count() / links_per_task), 1)
    )
    return find_connected_components(
        coalesced_edges.mapInArrow(
            contract_partition, f"{src_col} long, {dst_col} long"
        ),
        src_col,
        dst_col,
    )


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return a (node, root) edge for each non-root node, where the root is the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parents = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    return np.column_stack([nodes, nodes[parents]])[nodes != nodes[parents]]
