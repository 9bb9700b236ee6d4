import numpy as np

from crankline.llm import embedding_dedup
from crankline.llm.cliques import find_cliques
from crankline.llm.cross_polytope import (
    CrossPolytope,
    hadamard_transform,
    normalize_rows,
)
from crankline.llm.embedding_dedup import embedding_components
from crankline.llm.tiles import compare_in_tiles
from tests.llm import corpus

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def generate_similar_vectors(vectors, cosine, rng):
    vectors, noise = normalize_rows(vectors), rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def collect_results(df):
    rows = df.collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    return sorted((row.vec_id, row.n_links, row.component_id) for row in rows)


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == expected


def test_lsh_buckets_collide_for_pairs_at_threshold_but_not_unrelated_pairs():
    rng = np.random.default_rng(1)
    lsh = CrossPolytope()
    vectors = rng.normal(size=(1_000, 64))
    buckets = lsh.buckets(vectors)
    neighbor_buckets = lsh.buckets(generate_similar_vectors(vectors, 0.95, rng))

    def collision_rate(left, right):
        return (
            ((left[:, :, :1] == right) | (right[:, :, :1] == left))
            .any(axis=(1, 2))
            .mean()
        )

    assert (
        collision_rate(buckets, neighbor_buckets)
        >= 0.995
        > collision_rate(buckets[:, :, :1], neighbor_buckets[:, :, :1])
    )
    assert collision_rate(buckets, np.roll(neighbor_buckets, 1, axis=0)) == 0


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(60, 50))
    cluster = generate_similar_vectors(
        np.repeat(base_vectors[:1], 150, axis=0),
        rng.uniform(0.96, 0.999, (150, 1)),
        rng,
    )
    chain = [base_vectors[1:2]]
    for _ in range(8):
        chain.append(generate_similar_vectors(chain[-1], 0.96, rng))
    near_threshold = generate_similar_vectors(
        base_vectors[2:12], 0.9499, rng
    ), generate_similar_vectors(base_vectors[12:22], 0.9501, rng)
    duplicates = cluster[:5], cluster[:2], base_vectors[30:33] * 7
    vectors = rng.permutation(
        np.vstack([base_vectors, cluster, *duplicates, *chain, *near_threshold])
    )
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    component_ids = corpus.find_connected_components(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )
    components_df = embedding_components(
        corpus.create_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA),
        tile_vectors=32,
    )
    assert collect_results(components_df) == [
        (i, adjacency[i].sum() - 1, component_ids[i]) for i in range(len(vectors))
    ]


def test_large_dense_cluster_is_compared_only_with_surrounding_vectors(
    spark, monkeypatch
):
    rng, leader_ids = np.random.default_rng(3), set()

    def compare_in_tiles_spy(members_df, *args):
        leader_ids.update(row.id for row in members_df.filter("leads").collect())
        return compare_in_tiles(members_df, *args)

    monkeypatch.setattr(embedding_dedup, "compare_in_tiles", compare_in_tiles_spy)
    centroids = np.repeat(rng.normal(size=(1, 64)), 2_000, axis=0)
    vectors = np.vstack(
        [
            generate_similar_vectors(centroids, 0.995, rng),
            generate_similar_vectors(centroids[:5], 0.956, rng),
        ]
    )
    link_counts = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    assert ((link_counts[2_000:] > 0) & (link_counts[2_000:] < 2_000)).all()
    components_df = embedding_components(
        corpus.create_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    )
    assert collect_results(components_df) == [
        (i, count, 0) for i, count in enumerate(link_counts)
    ]
    assert len(leader_ids) < 20


def test_cliques_exclude_pairs_below_threshold(spark):
    def make_vector(cosine, scale=1.0):
        return [scale * cosine, scale * (1 - cosine**2) ** 0.5]

    similar_rows = [
        (2, 1, 0, make_vector(1, 1e300)),
        (1, 3, 0, make_vector(0.950001, 1e-300)),
    ]
    dissimilar_rows = [
        (3, 1, 3, make_vector(1)),
        (4, 2, 3, make_vector(0.949999)),
        (5, 1, 5, make_vector(1)),
        (6, 1, 5, make_vector(-1)),
    ]
    vectors_df = corpus.create_df(
        spark,
        similar_rows + dissimilar_rows,
        "id long, copies long, anchor long, vector array<double>",
    )
    expected = [(1, 1, 4), (2, 1, 4), (3, 3, 1), (4, 4, 2), (5, 5, 1), (6, 6, 1)]
    assert sorted(find_cliques(vectors_df, 0.95).collect()) == expected


def test_invalid_vectors_have_no_links_and_duplicate_rows_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    similar_rows = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (20, None),
        (21, [3e300, 4e300]),
        (22, [3e-300, 4e-300]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *similar_rows,
        (None, [3.0, 4.0]),
        (23, [3.0, 4.0, 0.0]),
        (24, [-3.0, -4.0]),
        (25, [2.0]),
    ]
    expected = [(i, 0, i) for i in (*range(12), 23, 24, 25)] + [
        (i, 2, 20) for i in (20, 21, 22)
    ]
    components_df = embedding_components(
        corpus.add_colliding_columns(corpus.create_df(spark, rows, EMBEDDINGS_SCHEMA))
    )
    assert collect_results(components_df) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_components(corpus.create_df(spark, [], EMBEDDINGS_SCHEMA)).collect()
        == []
    )
