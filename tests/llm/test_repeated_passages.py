"""Test sparse suffix array passage deduplication against a brute-force sliding window."""

import random
from itertools import groupby

import pytest

from bondmill.llm import queries, recipe
from bondmill.llm.repeated_passages import cut_repeated_passages, drop_repeated_passages
from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    random_words,
    with_clashing_columns,
    split_words,
)


def brute_force_remove_passages(
    rows: list[tuple[int, str | None]], min_words: int
) -> list[tuple]:
    """Return each document's ID, remaining words, removed word count and removed spans."""
    first_seen, expected = {}, []
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - min_words + 1):
            if (
                first_seen.setdefault(
                    " ".join(words[start : start + min_words]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + min_words))
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        remaining_words = [word for i, word in enumerate(words) if i not in removed]
        expected.append(
            (
                doc_id,
                remaining_words,
                len(removed),
                [(run[0], run[-1] + 1) for run in runs],
            )
        )
    return expected


def summarize_removals(rows) -> list[tuple]:
    return [
        (
            row.doc_id,
            split_words(row.text),
            row.n_removed_words,
            list(map(tuple, row.spans)),
        )
        for row in rows
    ]


@pytest.mark.parametrize("length", [2, 7, 12])
def test_overlapping_repeats_match_brute_force(spark, tiny_batches, length):
    rng = random.Random(length)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 60))))
        for doc_id in range(-5, 55)
    ]
    assert_same_rows(
        summarize_removals(
            cut_repeated_passages(documents(spark, rows), length).collect()
        ),
        brute_force_remove_passages(rows, length),
    )


def test_deduplicates_partial_copies_of_frequent_passage(spark, tiny_batches):
    rng = random.Random(0)
    passage = random_words(rng, 90)

    def make_text(doc_id: int) -> str:
        excerpt = (
            passage[rng.randint(0, 25) : rng.randint(65, 90)] if doc_id % 3 == 0 else []
        )
        return rng.choice([" ", "\n "]).join(
            random_words(rng, doc_id % 40) + excerpt + random_words(rng, doc_id % 7)
        )

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(240)]
    result_df = cut_repeated_passages(documents(spark, rows))
    assert_same_rows(
        summarize_removals(result_df.collect()), brute_force_remove_passages(rows, 50)
    )
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
    assert "ReusedExchange [doc_id" in final_plan


def test_preserves_remaining_whitespace_and_drops_emptied_documents(spark):
    rows = [
        (1, "é b c"),
        (2, "Ünï\n\né  b\tc tail\tend"),
        (3, "head é b c\n"),
        (4, " é b c "),
        (5, "é B c "),
    ]
    result_df = drop_repeated_passages(documents(spark, rows), min_words=3)
    assert sorted(collect_rows(result_df)) == [
        (1, "é b c"),
        (2, "Ünï\n\ntail\tend"),
        (3, "head"),
        (5, "é B c "),
    ]


def test_preserves_edge_case_rows_and_schema(spark):
    long_text = " ".join(random_words(random.Random(1), 150_000))
    rows = make_edge_case_rows() + [
        (20, long_text),
        (20, long_text[:900]),
        (None, long_text[:900]),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = drop_repeated_passages(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(collect_rows(result_df), collect_rows(docs_df))
    assert cut_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_brute_force_after_shuffle_output_loss(
    spark, medium_tables, lost_shuffles
):
    expected = brute_force_remove_passages(
        collect_rows(
            recipe.read_table(spark, medium_tables, "documents").select(
                "doc_id", "text"
            )
        ),
        50,
    )
    assert any(
        remaining_words and n_removed for _, remaining_words, n_removed, _ in expected
    )
    assert_same_rows(
        summarize_removals(
            queries.repeated_passage_cuts(spark, medium_tables).collect()
        ),
        expected,
    )
