"""Test source mixing against targets computed with exact arithmetic."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from bondmill.llm import queries, recipe
from bondmill.llm.mixing import Mixture
from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import (
    make_edge_case_rows,
    random_words,
    with_clashing_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(
    sizes: dict[str | None, int],
) -> dict[str | None, Fraction]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped: dict[str | None, Fraction] = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            source: Fraction(2 * sizes[source])
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def assert_meets_targets(shares: list, rows: list[tuple]) -> None:
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes)
    assert sorted((row.doc_id, row.size) for row in shares) == sorted(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for row in shares:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )
    assert (
        max(
            Counter(
                row.source for row in shares if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    rng = random.Random(4)
    sources = rng.choices(
        ["hot", "Z", "a", "é", "￿", "😀", None], [40, 1, 12, 9, 2, 15, 10], k=600
    )
    rows = [
        (n, " \n".join(random_words(rng, rng.randint(0, 40))), source)
        for n, source in enumerate(sources)
    ]
    return [*rows, (600, None, "wordless")]


def test_sources_meet_targets_regardless_of_partitioning(
    spark, as_if_large, skewed_rows
):
    docs_df = spark.createDataFrame(skewed_rows, SCHEMA)
    shares_df = recipe.standard_mixture(docs_df).shares()
    assert_meets_targets(shares_df.collect(), skewed_rows)
    assert_same_rows(
        collect_rows(recipe.standard_mixture(docs_df.repartition(3)).shares()),
        collect_rows(shares_df),
    )


def test_mixed_documents_match_sampled_word_counts_without_python_udfs(
    spark, skewed_rows
):
    docs_df = with_clashing_columns(spark.createDataFrame(skewed_rows, SCHEMA))
    mixture = recipe.standard_mixture(docs_df)
    mixed_df = mixture.documents()
    sampled_counts = Counter()
    for row in mixed_df.collect():
        assert skewed_rows[row.doc_id][1].startswith(row.text) and row.text
        sampled_counts[row.doc_id] += len(split_words(row.text))
    assert sampled_counts == Counter(
        {row.doc_id: row.taken for row in mixture.shares().collect()}
    )
    assert mixed_df.dtypes == docs_df.dtypes
    assert "Python" not in mixed_df._jdf.queryExecution().optimizedPlan().toString()


def test_truncates_tied_rows_equally_and_skips_unweighted_sources(spark):
    rows = [(1, "a b c d e", "tied")] * 4 + [
        (*row, "unlisted") for row in make_edge_case_rows()
    ]
    total_words = sum(len(split_words(text)) for _, text, _ in rows)
    weights_df = spark.createDataFrame(
        [("tied", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    shares = (
        Mixture(
            spark.createDataFrame(rows, SCHEMA),
            weights_df,
            total_share=13 / total_words,
        )
        .shares()
        .collect()
    )
    assert (
        sorted(row.taken for row in shares)
        == [0] * len(make_edge_case_rows()) + [3] * 4
    )


def test_truncates_long_text_to_exact_word_count(spark):
    docs_df = spark.createDataFrame([(None, "wörd\t " * 100_000, None)], SCHEMA)
    mixed_rows = recipe.standard_mixture(docs_df).documents().collect()
    assert sorted(len(split_words(row.text)) for row in mixed_rows) == [50_000, 100_000]


def test_empty_input_returns_no_rows(spark):
    mixture = recipe.standard_mixture(spark.createDataFrame([], SCHEMA))
    assert mixture.shares().collect() == mixture.documents().collect() == []


def test_query_meets_targets_after_shuffle_output_loss(
    spark, medium_tables, lost_shuffles
):
    rows = collect_rows(
        recipe.read_table(spark, medium_tables, "documents").select(
            "doc_id", "text", "source"
        )
    )
    assert_meets_targets(
        queries.source_mix_shares(spark, medium_tables).collect(), rows
    )
