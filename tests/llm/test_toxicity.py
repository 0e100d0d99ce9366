"""Tests for the positive-unlabelled (PU) toxicity classifier, including held-out evaluation."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from bondmill.llm import queries, recipe
from bondmill.llm.linear import SparseRows, compute_margins, sigmoid
from bondmill.llm.toxicity import (
    drop_toxic,
    fit_non_negative_risk,
    score_toxicity,
    train_toxicity,
)
from tests.compare import collect_rows
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    random_words,
    with_clashing_columns,
)

# Synthetic tokens that stand in for real insults.
INSULTS = ("grobnik", "Zlurf!", "snerdlé")


def is_toxic(doc_id: int) -> bool:
    return doc_id % 7 == 0


def make_corpus(ids: range) -> list[tuple[int, str]]:
    rng = random.Random(ids.start)

    def make_text(doc_id: int) -> str:
        words = random_words(rng, rng.randint(20, 150)) + (
            rng.choices(INSULTS, k=3) if is_toxic(doc_id) else []
        )
        return " ".join(rng.sample(words, len(words)))

    return [(doc_id, make_text(doc_id)) for doc_id in ids]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, make_corpus(range(1400)))
    return train_toxicity(
        with_clashing_columns(docs), docs.filter("doc_id % 14 = 0"), prior=1 / 7
    )


@pytest.mark.parametrize(
    "ids", [range(1400), range(5000, 5400)], ids=["unlabelled", "unseen"]
)
def test_detects_toxic_documents_without_negative_labels(spark, model, ids):
    scored = collect_rows(score_toxicity(documents(spark, make_corpus(ids)), model))
    assert {doc_id for doc_id, _, predicted in scored if predicted} == set(
        filter(is_toxic, ids)
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = " ".join(random_words(random.Random(1), 30_000))
    docs = documents(
        spark, [(1, clean_text), (2, f"{clean_text} {' '.join(INSULTS * 300)}")]
    )
    assert [row.doc_id for row in drop_toxic(docs, model).collect()] == [1]


def test_vocabulary_excludes_rare_words_shared_by_long_toxic_documents(spark):
    rng = random.Random(2)
    rare_words = "heron quince zither"
    long_docs = [
        (n, " ".join([*random_words(rng, 5_000), rare_words, *INSULTS * 30]))
        for n in range(7_000, 7_070, 14)
    ]
    docs = documents(spark, make_corpus(range(700)) + long_docs)
    trained_model = train_toxicity(docs, docs.filter("doc_id % 14 = 0"), prior=1 / 7)
    n_rare_features, n_insult_features = trained_model.vocabulary.features(
        pa.array([rare_words, INSULTS[0]])
    ).lengths
    assert n_insult_features and not n_rare_features


def test_edge_case_rows_are_scored_and_kept_unchanged(spark, model):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    scores = [score for _, score, _ in collect_rows(score_toxicity(docs, model))]
    assert scores[0] == scores[1] == min(scores) and all(
        0 <= score < 0.5 for score in scores
    )
    assert drop_toxic(docs, model).collect() == docs.collect()


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows()], ids=["no rows", "odd rows"]
)
def test_keeps_all_documents_without_positive_examples(spark, rows):
    docs = documents(spark, rows)
    labels = spark.createDataFrame(
        [(None, 1), (1, None), (999, 1)], "doc_id long, toxic int"
    )
    assert drop_toxic(
        docs, recipe.train_standard_toxicity_model(docs, labels)
    ).count() == len(rows)


def test_clean_class_risk_stays_non_negative_when_model_can_overfit():
    positive = SparseRows(np.ones(20, int), np.arange(20), np.ones(20))
    unlabelled = SparseRows(np.ones(100, int), np.arange(20, 120), np.ones(100))
    parameters = fit_non_negative_risk(positive, unlabelled, prior=0.3, n_features=120)
    losses = [
        sigmoid(compute_margins(rows, parameters)).mean()
        for rows in (unlabelled, positive)
    ]
    assert losses[0] - 0.3 * losses[1] > -0.01


def test_classifies_held_out_documents_without_label_leakage(spark, medium_tables):
    docs, labels = (
        recipe.read_table(spark, medium_tables, name)
        for name in ("documents", "labels")
    )
    predictions = (
        queries.toxicity_scores(spark, medium_tables)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.toxic for row in predictions]) > 0.94
    assert np.mean([row.predicted for row in predictions if row.toxic]) >= 0.5
    flipped_labels = labels.withColumn(
        "toxic", when(recipe.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    models = [
        recipe.train_standard_toxicity_model(docs, labels_df)
        for labels_df in (labels, flipped_labels)
    ]
    assert np.array_equal(models[0].parameters, models[1].parameters)
