from collections import Counter

import numpy as np

from crankline.llm.links import find_component_roots
from crankline.llm.tiles import compare_in_tiles, get_tile_indices, spanning_links
from tests.llm import corpus


def test_each_leader_member_pair_is_compared_once_in_bounded_tiles(spark):
    members = [(1, n, n % 3 == 0, 1) for n in range(200)] + [
        (2, 0, True, 1),
        (3, 1, False, 1),
        (3, 2, False, 1),
    ]

    def enumerate_pairs(tile):
        ids, (rows, columns) = tile["id"].to_numpy(), get_tile_indices(tile)
        tile_pairs = [
            (ids[row], ids[column], len(tile)) for row in rows for column in columns
        ]
        return np.array(tile_pairs, np.int64).reshape(-1, 3)

    members_df = corpus.create_df(
        spark, members, "bucket long, id long, leads boolean, load long"
    )
    pairs = compare_in_tiles(
        members_df, spark.range(200), 20, enumerate_pairs, "row", "column", "members"
    ).collect()
    assert Counter(row[:2] for row in pairs) == Counter(
        (row, n) for row in range(0, 200, 3) for n in range(200)
    )
    assert max(row.members for row in pairs) < 70


def test_spanning_links_preserve_connected_components():
    adjacency = np.random.default_rng(1).random((20, 50)) < 0.03
    expected_roots = corpus.find_connected_components(
        range(50),
        lambda a, b: a < 20 and (adjacency[a, b] or b < 20 and adjacency[b, a]),
    )
    edges = spanning_links(np.arange(50), np.arange(20), np.arange(50), adjacency)
    assert dict(edges.tolist()) == {
        node: root for node, root in expected_roots.items() if node != root
    }


def test_finds_component_roots_across_partitions(spark):
    nodes = np.random.default_rng(1).permutation(60).tolist()
    chains = nodes[:40], nodes[40:]
    edges = sorted(edge for chain in chains for edge in zip(chain, chain[1:]))
    roots_df = find_component_roots(
        corpus.create_df(spark, edges + [(99, 99)], "a long, b long"),
        "a",
        "b",
        links_per_task=10,
    )
    assert dict(roots_df.collect()) == {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }
