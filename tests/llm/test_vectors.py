"""Test top-k vector search and near-duplicate detection against brute-force pairwise comparison."""

import math
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from roadrisk.llm import impact_search, lattice, links, queries
from roadrisk.sources.literals import create_literal_df
from tests.llm.support import (
    to_sorted_tuples,
    find_connected_components,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

INVALID_VECTORS = [None, [None, 1.0], [math.nan, 1.0], [1.0, math.inf]]


def embeddings(spark, rows):
    df = create_literal_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    return with_clashing_columns(df.repartition(3))


def search(spark, vectors: list, k: int, shard_size: int = 4096) -> list[tuple]:
    quantized_df = impact_search.quantize_vectors(
        embeddings(spark, [(*row, None) for row in vectors])
    )
    index_df = impact_search.build_index(quantized_df, shard_size)
    return sorted(
        impact_search.top_k(
            index_df, quantized_df.where("vec_id % 10 = 0"), k, shard_size // 4
        ).collect()
    )


@pytest.mark.parametrize(
    "query", [queries.highest_inner_products, queries.near_duplicate_embeddings]
)
def test_embedding_query_matches_reference_sql(spark, sample, query):
    assert_same_rows(
        collect_rows(query(spark, sample)), run_reference_sql(sample, query.__name__)
    )


@pytest.mark.parametrize("size", [60, 4096])
def test_top_k_is_exact_with_ties_across_shard_sizes(spark, size):
    rng = np.random.default_rng(1)
    scales = rng.choice(
        [0, 0.004, 0.2, 1, 3000], (400, 1), p=[0.1, 0.3, 0.3, 0.29, 0.01]
    )
    matrix = rng.standard_normal((400, 12)) * scales
    matrix[::3] = matrix[9]
    scores = (
        np.floor(256 * matrix).astype(np.int64)
        @ np.floor(256 * matrix).astype(np.int64).T
    )
    expected = [
        (query_id, rank, vec_id, -neg_score)
        for query_id in range(0, 400, 10)
        for rank, (neg_score, vec_id) in enumerate(
            sorted((-scores[query_id, i], i) for i in range(400) if i != query_id)[:5],
            1,
        )
    ]
    assert search(spark, list(enumerate(matrix.tolist())), 5, size) == expected


def test_search_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (1, [-0.001]),
        (2, []),
        (3, [1.0, 0.0, 5.0]),
        (3, [1.0, 0.0, 5.0]),
    ]
    invalid_rows = [
        (None, [9.0]),
        (20, [1e30]),
        *zip(range(30, 70, 10), INVALID_VECTORS),
    ]
    assert search(spark, valid_rows + invalid_rows, 5) == [
        (0, 1, 3, 65536),
        (0, 2, 2, 0),
        (0, 3, 1, -256),
    ]
    assert search(spark, valid_rows[:1], 5) == search(spark, [], 5) == []
    assert search(spark, [(0, []), (1, [])], 5) == [(0, 1, 1, 0)]


def test_score_bounds_prune_most_candidates_before_rescoring(spark):
    matrix = np.random.default_rng(2).integers(-90, 90, (2000, 32))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(2000), "vector": matrix.tolist()})
    )
    shard = impact_search.Shard(
        impact_search.build_index(vectors_df).toArrow().to_struct_array()[0]
    )
    assert (np.diff(np.abs(shard.impacts)) <= 0).all()
    assert all(
        5 <= len(candidates) < 100
        for _, candidates in shard.possible_members(np.arange(50), matrix[:50], 5)
    )


def test_e8_decoder_returns_nearest_lattice_point():
    points = np.random.default_rng(3).uniform(-4, 4, (2000, 8))
    nearest = lattice.nearest_e8_points(points)
    neighbour_offsets = lattice.e8_neighbours()
    assert len(neighbour_offsets) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    assert ((points - nearest) @ neighbour_offsets.T <= 1).all()


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize("n_vectors", [0, 10**8, 10**11])
@pytest.mark.parametrize("dimensions", [3, 64, 384])
def test_pairs_at_similarity_threshold_share_an_lsh_bucket(dimensions, n_vectors):
    base, noise = map(
        unit, np.random.default_rng(4).standard_normal((2, 3000, dimensions))
    )
    perturbed = 0.98 * base + math.sqrt(1 - 0.98**2) * unit(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    buckets = [
        lattice.LatticeHash.for_size(n_vectors).cells(vectors, 0.2)
        for vectors in (base, perturbed)
    ]
    assert np.mean([np.isin(*pair).any() for pair in zip(*buckets)]) >= 0.999


def test_hash_tables_sized_for_more_vectors_have_fewer_collisions():
    loosely_related = unit(1.5 + np.random.default_rng(7).standard_normal((3000, 64)))
    collisions = []
    for n_vectors in (10**6, 10**8, 10**11):
        _, sizes = np.unique(
            lattice.LatticeHash.for_size(n_vectors).cells(loosely_related, 0.2),
            return_counts=True,
        )
        collisions.append((sizes * (sizes - 1)).sum())
    assert collisions[0] > 5 * collisions[1] > 25 * collisions[2]


def test_hash_tables_are_sized_by_max_distinct_vectors_per_label(spark, monkeypatch):
    for_size_spy = Mock(wraps=lattice.LatticeHash.for_size)
    monkeypatch.setattr(lattice, "LatticeHash", Mock(for_size=for_size_spy))
    monkeypatch.setattr(lattice, "DEFAULT_CAPACITY", 2)
    rows = [
        (0, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1.0, 0.1], 1),
        (3, [0.0, 1.0], 1),
        (4, [1.0, 0.0], 2),
    ]
    clusters_df = lattice.cluster_similar_vectors(
        embeddings(spark, rows), within="label"
    ).drop("kept")
    assert sorted(clusters_df.collect()) == [
        (0, 2, 0),
        (1, 2, 0),
        (2, 2, 0),
        (3, 0, 3),
        (4, 0, 4),
    ]
    for_size_spy.assert_called_once_with(3)


@pytest.mark.parametrize(("dimensions", "block"), [(4, 40), (32, 1024)])
def test_link_counts_and_components_match_brute_force(spark, dimensions, block):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, dimensions))[
        np.minimum(rng.integers(60, size=400), 39)
    ]
    noise = rng.standard_normal(centres.shape) * rng.choice([0, 0.1, 0.15], (400, 1))
    matrix = (centres + noise) * rng.choice([1, 7], (400, 1))
    labels = rng.integers(2, size=400)
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = (matrix @ matrix.T / np.outer(norms, norms) >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = find_connected_components(range(400), lambda i, j: adjacency[i, j])

    vectors_df = embeddings(spark, zip(range(400), matrix.tolist(), labels.tolist()))
    clusters_df = lattice.cluster_similar_vectors(
        vectors_df, within="label", block_vectors=block
    )
    assert sorted(clusters_df.collect()) == [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(400)
    ]


def test_large_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    by_tile_spy = Mock(wraps=links.by_tile)
    monkeypatch.setattr(links, "by_tile", by_tile_spy)
    matrix = 1 + np.random.default_rng(6).standard_normal((3000, 16)) / 100
    clusters_df = lattice.cluster_similar_vectors(
        embeddings(spark, [(n, vector, 0) for n, vector in enumerate(matrix.tolist())])
    )
    assert clusters_df.groupBy("n_links", "component_id").count().collect() == [
        (2999, 0, 3000)
    ]
    assert by_tile_spy.call_args.args[0].isEmpty()


def test_invalid_vectors_form_singleton_clusters(spark):
    singletons = (
        [(vector, 1) for vector in (*INVALID_VECTORS, [], [0.0, -0.0])] * 2
        + [([1.0, 2.0], None)] * 2
        + [([1.0, 2.0], 2)]
    )
    linked = [
        (50, [1.0, 2.0], 1),
        (50, [1.0, 2.0], 1),
        (51, [1e300, 2e300, 0.0], 1),
        (52, [1e-300, 2e-300], 1),
    ]
    rows = [
        *((vec_id, *row) for vec_id, row in enumerate(singletons)),
        *linked,
        (None, [1.0, 2.0], 1),
    ]
    expected = [(n, 0, n, True) for n in (*range(len(singletons)), None)] + [
        (n, 3, 50, n == 50) for n, _, _ in linked
    ]
    clusters_df = lattice.cluster_similar_vectors(
        embeddings(spark, rows), within="label"
    )
    assert to_sorted_tuples(clusters_df.collect()) == to_sorted_tuples(expected)
    assert lattice.cluster_similar_vectors(embeddings(spark, [])).collect() == []
