"""Test MinHash sketch properties and check near-duplicate groups against all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from bondmill.llm import crowded_buckets, queries
from bondmill.llm.link_groups import resolve_components
from bondmill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from bondmill.llm.shingles import ShingleSets
from bondmill.llm.sql import NEAR_DUPLICATE_COMPONENTS_SQL
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    random_words,
    with_clashing_columns,
    split_words,
)


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(
    rows: list[tuple[int, str | None]], shingle_size: int
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = split_words((text or "").encode().lower().decode())
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        } - {()}

    sets = {doc_id: get_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) > 0
    ]
    return [
        (doc_id, len(sets[doc_id]), root, root == doc_id)
        for doc_id, root in find_connected_components(sets, edges).items()
    ]


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def test_sketches_fill_all_bins_and_are_independent_of_batching():
    texts = ["only", make_numbered_words(0, 3), make_numbered_words(0, 5000)]
    batch_sketches = ShingleSets.of(pa.array(texts), 1).sketches(288)
    assert (batch_sketches != np.iinfo(np.uint64).max).all()
    assert np.array_equal(
        batch_sketches,
        np.vstack(
            [ShingleSets.of(pa.array([text]), 1).sketches(288) for text in texts]
        ),
    )


@pytest.mark.parametrize("union", [10, 100, 2000])
def test_sketch_agreement_estimates_jaccard_similarity(union):
    starts = range(0, 200 * union, union)
    left = ShingleSets.of(
        pa.array(
            [make_numbered_words(start, start + union * 9 // 10) for start in starts]
        ),
        1,
    )
    right = ShingleSets.of(
        pa.array(
            [
                make_numbered_words(start + union // 10, start + union)
                for start in starts
            ]
        ),
        1,
    )
    agreement = (left.sketches(288) == right.sketches(288)).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.006)
    assert agreement.std() < 1.15 * (0.8 * 0.2 / 288) ** 0.5


@pytest.mark.parametrize(
    "similarity, pivots",
    [(SimilarityConfig(2), 1000), (SimilarityConfig(2, bands=12, band_size=1), 5)],
)
def test_chains_borderline_pairs_and_large_groups_match_brute_force(
    spark, tiny_batches, monkeypatch, similarity, pivots
):
    monkeypatch.setattr(crowded_buckets, "MAX_PIVOTS", pivots)
    rng = random.Random(0)
    texts = [make_numbered_words(start, start + 46) for start in range(0, 100, 5)]
    texts += [make_numbered_words(start, start + 45) for start in range(1000, 1050, 5)]
    for n_copies, max_edits in [(90, 0), (90, 2), (50, 7), (3, 4), (3, 4)]:
        original = random_words(rng, 60)
        for _ in range(n_copies):
            edit_positions = set(rng.sample(range(60), rng.randint(0, max_edits)))
            texts.append(
                " ".join(
                    rng.choice("xy") if i in edit_positions else word
                    for i, word in enumerate(original)
                )
            )
    rows = list(enumerate(rng.sample(texts, len(texts)), -20))
    assert_same_rows(
        collect_rows(find_near_duplicate_groups(documents(spark, rows), similarity)),
        brute_force_clusters(rows, 2),
    )


def test_prefix_filter_finds_all_similar_pairs_across_set_sizes(spark):
    rng = random.Random(1)
    sets = [
        frozenset(rng.sample("abcdefghijkl", rng.randint(1, 11))) for _ in range(150)
    ]
    docs_df = documents(spark, enumerate(map(" ".join, sets))).selectExpr(
        "*", "doc_id AS group"
    )
    prefix_index_df = crowded_buckets.build_prefix_index(docs_df, 1, Fraction(4, 5))
    candidates_df = crowded_buckets.generate_pivot_pairs(
        crowded_buckets.attach_pivots(
            prefix_index_df, crowded_buckets.choose_pivots(prefix_index_df)
        )
    )
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(150), 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    assert similar_pairs and similar_pairs <= {
        tuple(sorted(pair)) for pair in collect_rows(candidates_df)
    }


def test_resolves_connected_components_across_tiles(spark):
    rng = random.Random(2)
    chain = rng.sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((500, low) for low in range(200, 260)),
        (301, 300),
        (301, 300),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    expected = [
        (node, root)
        for node, root in find_connected_components(sum(edges, ()), edges).items()
        if node != root
    ]
    assert_same_rows(
        collect_rows(
            resolve_components(edges_df.repartition(5), n_ids=183, tile_ids=25)
        ),
        expected,
    )


def test_handles_edge_case_rows(spark):
    distinct_rows = make_edge_case_rows()[:-2] + [
        (20, "ONE"),
        (21, None),
        (22, "b a"),
        (23, "a b"),
        (24, "É"),
        (25, "é"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, distinct_rows + make_edge_case_rows()[-2:])
    )
    groups = brute_force_clusters(distinct_rows, 5)
    assert_same_rows(
        collect_rows(find_near_duplicate_groups(docs_df)),
        [*groups, groups[4], (None, 1, None, True)],
    )
    assert_same_rows(
        collect_rows(drop_near_duplicates(docs_df)),
        [row for row in set(collect_rows(docs_df)) if row[0] != 20],
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql_after_shuffle_output_loss(
    spark, medium_tables, lost_shuffles
):
    groups_df = queries.near_duplicate_components(spark, medium_tables)
    assert assert_matches_sql(groups_df, NEAR_DUPLICATE_COMPONENTS_SQL, medium_tables)
