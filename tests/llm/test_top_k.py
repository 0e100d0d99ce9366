"""Test ball-tree top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from bondmill.llm import queries
from bondmill.llm.ball_tree import NO_SCORE, TopKSearch, inner_products
from bondmill.llm.sql import NEAREST_EMBEDDINGS_SQL
from bondmill.llm.top_k import quantise, top_inner_products
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.texts import with_clashing_columns

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    query_vectors: dict[int, list[int]], vectors: dict[int, list[int]], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in query_vectors.items():
        candidates = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
        ]
        top_k = sorted(
            candidate for candidate in candidates if candidate[1] != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def test_matches_brute_force_with_ties_across_shards_and_blocks(spark, as_if_large):
    points = np.random.default_rng(0).integers(-3, 4, (900, 5))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -100))
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 25 == 0
    }
    input_dfs = (
        spark.createDataFrame(list(side.items()), SCHEMA)
        for side in (query_vectors, vectors)
    )
    result_df = top_inner_products(*input_dfs, k=7, shard_rows=45, block_rows=15)
    assert_same_rows(
        collect_rows(result_df), brute_force_top_k(query_vectors, vectors, 7)
    )


def test_prunes_clustered_points_and_shared_lower_bound_improves_pruning():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.integers(-1000, 1000, (40, 8)), 200, axis=0) + rng.integers(
        -60, 60, (8000, 8)
    )
    ids = np.arange(8000)
    query_ids = np.arange(0, 8000, 400)
    baseline_search = TopKSearch(
        query_ids, points[query_ids], np.full(len(query_ids), NO_SCORE), k=5
    )
    baseline_search.run(ids, points)
    bounded_search = TopKSearch(
        query_ids, points[query_ids], baseline_search.scores[:, -1], k=5
    )
    bounded_search.run(ids, points)
    expected = brute_force_top_k(
        {i: points[i].tolist() for i in query_ids}, dict(enumerate(points.tolist())), 5
    )
    assert (
        baseline_search.ids.ravel().tolist()
        == bounded_search.ids.ravel().tolist()
        == [row[2] for row in expected]
    )
    assert (
        bounded_search.pairs_scored
        < baseline_search.pairs_scored
        < len(query_ids) * len(points) / 2
    )


def test_handles_edge_case_rows(spark):
    valid_vectors = {1: [1, 2], 2: [0, 0], 3: [-5], 4: [], 5: [2**30 + 1, 2**30 + 1, 7]}
    rows = [
        *valid_vectors.items(),
        (1, [1, 2]),
        (1, [9, 9]),
        (None, [3, 3]),
        (6, None),
        (7, [1, None]),
    ]
    df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(
        collect_rows(top_inner_products(df, df, k=10)),
        brute_force_top_k(valid_vectors, valid_vectors, 10),
    )


def test_products_are_exact_beyond_double_precision_and_saturate_beyond_64_bits():
    products = inner_products(np.array([[2**30 + 1], [2**62]]), np.array([[2**30 + 1]]))
    assert products.ravel().tolist() == [(2**30 + 1) ** 2, 2**63 - 1]


@pytest.mark.parametrize("n_queries, n_vectors", [(0, 0), (1, 0), (0, 1), (1, 1)])
def test_returns_no_rows_without_candidates(spark, n_queries, n_vectors):
    input_dfs = (
        spark.createDataFrame([(1, [1])] * count, SCHEMA)
        for count in (n_queries, n_vectors)
    )
    assert top_inner_products(*input_dfs, k=3).collect() == []


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [([0.26, -0.26],), ([math.nan],), ([-math.inf],), ([None, 1.0],), (None,)]
    quantised_df = spark.createDataFrame(rows, "embedding array<float>").select(
        quantise("embedding", 4)
    )
    assert [row[0] for row in quantised_df.collect()] == [
        [1, -2],
        None,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, medium_tables):
    assert assert_matches_sql(
        queries.nearest_embeddings(spark, medium_tables),
        NEAREST_EMBEDDINGS_SQL,
        medium_tables,
    )
