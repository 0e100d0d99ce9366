"""Test text signals against plain Python, the label model against known accuracies, and both quality filters."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from bondmill.llm import queries, recipe
from bondmill.llm.label_model import ABSTAIN, BAD, fit_label_model
from bondmill.llm.quality_classifier import classify_quality, train_quality_classifier
from bondmill.llm.quality_rules import score_quality, standard_rules
from bondmill.llm.text_signals import text_signals
from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    random_prose,
    with_clashing_columns,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def is_corrupted(doc_id: int) -> bool:
    return doc_id % 5 == 0


def make_mixed_corpus(ids: range) -> list[tuple[int, str]]:
    """Generate prose documents, corrupting every fifth one in one of three ways."""
    rng = random.Random(ids.start)
    corruptions = (
        lambda word: f"{word}$$$",
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
    )

    def make_text(doc_id: int) -> str:
        clean_text = random_prose(rng, rng.randint(4, 20))
        return (
            " ".join(map(rng.choice(corruptions), clean_text.split()))
            if is_corrupted(doc_id)
            else clean_text
        )

    return [(doc_id, make_text(doc_id)) for doc_id in ids]


def test_counts_match_python_reference_on_edge_case_rows(spark):
    rng = random.Random(3)
    alphabet = ["a", "b", "é", "|", " ", " ", " ", "\n", "\r"]
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(alphabet, k=n * 9))) for n in range(150)
    ]
    scored_df = score_quality(with_clashing_columns(documents(spark, rows)))
    assert_same_rows(
        collect_rows(scored_df.select(*BASE_COLUMNS)),
        [compute_expected_counts(*row) for row in rows],
    )
    assert scored_df.filter("base_failed AND kept OR quality IS NULL").isEmpty()


def test_expectation_maximisation_recovers_true_accuracies(spark):
    rng = np.random.default_rng(0)
    true_accuracies = np.array(
        [[0.9, 0.95], [0.6, 0.9], [0.8, 0.7], [0.5, 0.5], [0.7, 0.99]]
    )
    labels = (rng.random(20_000) < 0.7).astype(int)
    votes = np.where(
        rng.random((5, len(labels))) < true_accuracies[:, labels], labels, 1 - labels
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    votes_df = spark.createDataFrame(votes.T.tolist(), list("abcde"))
    model = fit_label_model(votes_df, {name: col(name) for name in votes_df.columns})
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.03)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_drops_corrupted_text_but_keeps_clean_text_failing_one_rule(spark):
    rows = make_mixed_corpus(range(400))
    captioned_df = documents(
        spark,
        [
            (
                1001,
                random_prose(random.Random(9), 30).replace("\n", " ") + "\nFigure." * 4,
            )
        ],
    )
    assert (
        text_signals(captioned_df).select(standard_rules()["repeated_lines"]).first()[0]
        == BAD
    )
    kept_by_id = dict(
        collect_rows(
            score_quality(documents(spark, rows).union(captioned_df)).select(
                "doc_id", "kept"
            )
        )
    )
    assert kept_by_id == {
        doc_id: not is_corrupted(doc_id) for doc_id in [*range(400), 1001]
    }


def test_classifier_generalises_to_unseen_and_edge_case_rows(spark):
    train_df = documents(
        spark, make_mixed_corpus(range(100, 600)) + make_edge_case_rows()
    )
    classifier = train_quality_classifier(
        with_clashing_columns(train_df), max_examples=400
    )
    predictions_df = classify_quality(
        documents(spark, make_mixed_corpus(range(1000, 1200))), classifier
    )
    assert all(
        is_kept != is_corrupted(doc_id)
        for doc_id, _, is_kept in collect_rows(predictions_df)
    )
    edge_cases = collect_rows(
        classify_quality(
            with_clashing_columns(documents(spark, make_edge_case_rows())), classifier
        )
    )
    assert [row[0] for row in edge_cases] == [row[0] for row in make_edge_case_rows()]
    assert [score for _, score, _ in edge_cases[:3]] == [0, 0, 0] and all(
        0 <= score <= 1 for _, score, _ in edge_cases
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        score_quality(docs_df).count()
        == classify_quality(docs_df, train_quality_classifier(docs_df)).count()
        == 0
    )


def test_quality_verdicts_counts_match_python_reference(spark, medium_tables):
    rows = collect_rows(
        recipe.read_table(spark, medium_tables, "documents").select("doc_id", "text")
    )
    scored_df = queries.quality_verdicts(spark, medium_tables).select(*BASE_COLUMNS)
    assert_same_rows(
        collect_rows(scored_df), [compute_expected_counts(*row) for row in rows]
    )


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.quality_scores])
def test_filters_agree_with_held_out_human_labels(spark, medium_tables, query):
    labels_df = recipe.read_table(spark, medium_tables, "labels")
    grouped_by_label = (
        query(spark, medium_tables)
        .select("doc_id", "kept")
        .join(labels_df, "doc_id")
        .groupBy("quality")
    )
    pass_rates = dict(collect_rows(grouped_by_label.agg(avg(col("kept").cast("int")))))
    assert pass_rates[1] > 0.96 and pass_rates[0] < 0.04
