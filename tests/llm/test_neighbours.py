"""Tests for random-projection nearest neighbour search against brute-force inner products."""

import numpy as np
import pytest

from tests.brute_force.study import group_by_key
from tests.llm.support import create_partitioned_df, read_parquet_rows
from tests.support import assert_same_rows, collect_rows
from unbasket.llm import neighbours
from unbasket.llm.kd_tree import KdTree
from unbasket.llm.neighbours import (
    Projection,
    ShardIndex,
    chi_square_quantile,
    nearest_neighbours,
)
from unbasket.llm.queries import embedding_neighbours

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(result_df, vectors, k):
    """Validate neighbour scores and ordering, then return recall@k. Ids are row indices into `vectors`."""
    matches_by_query = group_by_key(
        (row[0], row[1:]) for row in sorted(collect_rows(result_df))
    )
    hits = []
    assert list(matches_by_query) == list(range(0, len(vectors), 20))
    for query_id, matches in matches_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ranks, ids, actual_scores = map(list, zip(*matches))
        assert ranks == list(range(1, k + 1)) and len({query_id, *ids}) == k + 1
        assert actual_scores == pytest.approx(scores[ids], rel=1e-12, abs=1e-12)
        assert matches == sorted(matches, key=lambda row: (-row[2], row[1]))
        scores[query_id] = -np.inf
        hits += np.isin(np.argsort(-scores, kind="stable")[:k], ids).tolist()
    return np.mean(hits)


def generate_clustered_vectors(n_rows, seed=0):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(40, 24))[rng.integers(40, size=n_rows)] + rng.normal(
        0, 0.15, (n_rows, 24)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("probability", "degrees", "known"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.99, 8, 20.090)],
)
def test_chi_square_quantiles(probability, degrees, known):
    assert chi_square_quantile(probability, degrees) == pytest.approx(known, abs=1e-3)


def test_kd_tree_visits_all_leaves_in_range_and_prunes_most_others():
    points, queries = np.split(
        np.random.default_rng(0).integers(30, size=(2050, 3)).astype(float), [2000]
    )
    tree, leaves = KdTree.build(points, 6)
    visits = set(zip(*tree.leaves_within(queries, np.full(50, 9.0))))
    in_range = ((queries[:, None] - points) ** 2).sum(axis=2) <= 9
    assert visits >= {
        (query, leaf)
        for query in range(50)
        for leaf in range(64)
        if in_range[query, leaves[leaf]].any()
    }
    assert visits >= set(enumerate(tree.leaf_of(queries))) and len(visits) < 50 * 64 / 6


def test_search_terminates_early_on_well_separated_clusters():
    vectors = generate_clustered_vectors(8000)
    matrix = np.random.default_rng(0).normal(size=(24, 8))
    index = ShardIndex(
        Projection(matrix, 1.0, chi_square_quantile(0.95, 8)), np.arange(8000), vectors
    )
    ids, _ = index.search(np.arange(100), vectors[:100], np.full(100, -np.inf), 10)
    exact_ids = np.argsort(-vectors[:100] @ vectors.T)[:, 1:11]
    assert (
        np.mean([np.isin(expected, actual) for expected, actual in zip(exact_ids, ids)])
        >= 0.9
    )
    assert index.n_verified < 0.1 * 100 * 8000


@pytest.mark.parametrize("n_rows", [0, 1, 2000])
def test_dense_leaf_screening_does_not_change_results(monkeypatch, n_rows):
    rng = np.random.default_rng(0)
    vectors, queries, matrix = (
        rng.uniform(-1, 1, shape) for shape in ((n_rows, 64), (50, 64), (64, 8))
    )
    index = ShardIndex(
        Projection(matrix, 8.0, chi_square_quantile(0.95, 8)),
        np.arange(n_rows),
        vectors,
    )
    screened_results = index.search(np.full(50, -1), queries, np.full(50, -np.inf), 10)
    monkeypatch.setattr(neighbours, "_DENSE_SHARE", 1)
    assert np.array_equal(
        index.search(np.full(50, -1), queries, np.full(50, -np.inf), 10),
        screened_results,
    )


@pytest.mark.parametrize("scale", [1e-6, 1.0, 1e6])
def test_duplicate_vectors_tie_exactly_at_score_threshold(scale):
    vectors = scale * generate_clustered_vectors(3000)
    matrix = np.random.default_rng(0).normal(size=(24, 8))
    vectors[::3] = vectors[0]
    index = ShardIndex(
        Projection(matrix, scale, chi_square_quantile(0.95, 8)),
        np.arange(3000),
        vectors,
    )
    query_ids = np.arange(300, 600, 3)
    ids, scores = index.search(query_ids, vectors[query_ids], np.full(100, -np.inf), 10)
    assert (ids == np.arange(0, 30, 3)).all() and len(np.unique(scores)) == 1
    assert np.array_equal(
        index.search(query_ids, vectors[query_ids], scores[:, -1], 10)[0], ids
    )


@pytest.mark.parametrize("spread_of_norms", [0, 1])
def test_recall_with_many_shards_and_duplicate_vectors(spark, spread_of_norms):
    vectors = generate_clustered_vectors(3000) * np.random.default_rng(1).lognormal(
        0, spread_of_norms, (3000, 1)
    )
    vectors[::3] = vectors[0]
    vectors_df = create_partitioned_df(
        spark, enumerate(vectors.tolist()), VECTOR_SCHEMA
    )
    result_df = nearest_neighbours(
        vectors_df.where("vec_id % 20 = 0"), vectors_df, 10, shard_bytes=25_000
    )
    assert compute_recall(result_df, vectors, 10) >= 0.9


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [np.inf, 1.0]]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [9.0, 9.0]),
        (2, [3.0]),
        (3, [1.0, 1.0, 5.0]),
        (4, [-1.0, -2.0]),
    ]
    vectors_df = create_partitioned_df(
        spark,
        [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0]), *valid_rows],
        VECTOR_SCHEMA,
    )
    result_df = nearest_neighbours(
        vectors_df.where("vec_id = 1 OR vec_id >= 10"), vectors_df, 20
    )
    assert_same_rows(result_df, [(1, 1, 2, 3.0), (1, 2, 3, 3.0), (1, 3, 4, -5.0)])


def test_empty_or_single_vector_input_returns_no_neighbours(spark):
    single_df = create_partitioned_df(spark, [(0, [1.0])], VECTOR_SCHEMA)
    empty_df = create_partitioned_df(spark, [], VECTOR_SCHEMA)
    for queries_df, vectors_df in (
        (single_df, single_df),
        (single_df, empty_df),
        (empty_df, single_df),
    ):
        result_df = nearest_neighbours(queries_df, vectors_df, 3)
        assert result_df.dtypes == [
            ("query_id", "bigint"),
            ("rank", "int"),
            ("vec_id", "bigint"),
            ("score", "double"),
        ]
        assert not result_df.count()


def test_recall_on_sample_corpus(spark, sample):
    rows = sorted(
        read_parquet_rows(sample, "embeddings"), key=lambda row: row["vec_id"]
    )
    assert (
        compute_recall(
            embedding_neighbours(spark, sample),
            np.array([row["embedding"] for row in rows]),
            20,
        )
        >= 0.9
    )
