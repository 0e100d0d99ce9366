"""Test the five pipeline stages end to end on synthetic documents with known outcomes."""

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bondmill.llm import recipe
from bondmill.sources.scratch import materialize
from tests.llm.test_toxicity import make_corpus, is_toxic
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    random_words,
    with_clashing_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, rows: list[tuple[int | None, str | None]]) -> str:
    doc_rows = [
        (
            doc_id,
            text,
            None,
            f"s{(doc_id or 0) % 4}",
            None if text is None else len(text),
        )
        for doc_id, text in rows
    ]
    with_clashing_columns(spark.createDataFrame(doc_rows, SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(is_toxic(doc_id)))
        for doc_id, _ in rows
        if doc_id is not None and doc_id < 350
    ]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path, vocabularies):
    rng = random.Random(5)
    original = " ".join(random_words(rng, 200))
    unique_text = " ".join(random_words(rng, 100))
    duplicates = [
        (1001, original),
        (1002, original),
        (1003, f"{original} more"),
        (1004, f"{unique_text} {original}"),
    ]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 2000),
        (2003, EDGE_CASE_TEXTS[3]),
        (None, "no id"),
    ]
    data_dir = write_corpus(
        spark, tmp_path, make_corpus(range(700)) + duplicates + edge_cases
    )
    docs_df = recipe.read_table(spark, data_dir, "documents")
    outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        outputs[name] = docs_df.collect()

    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }
    assert id_counts["toxicity"] == Counter(
        [doc_id for doc_id in range(700) if not is_toxic(doc_id)]
        + [r[0] for r in duplicates + edge_cases]
    )
    assert (
        id_counts["near_duplicates"]
        == id_counts["repeated_passages"]
        == Counter(id_counts["toxicity"].keys() - {1002, 1003})
    )
    changed_rows = set(outputs["repeated_passages"]) - set(outputs["near_duplicates"])
    assert [(row.doc_id, row.text, row.n_chars) for row in changed_rows] == [
        (1004, unique_text, len(unique_text))
    ]
    n_words_before_mix, n_words_after_mix = (
        sum(len(split_words(row.text)) for row in outputs[name])
        for name in ("repeated_passages", "source_mix")
    )
    assert n_words_after_mix == pytest.approx(1.5 * n_words_before_mix, abs=2)
    tokenizer = Tokenizer.from_file(str(vocabularies / recipe.VOCABULARY_FILE))
    expected = Counter(
        (row.doc_id, len(tokenizer.encode(row.text).ids))
        for row in outputs["source_mix"]
    )
    assert Counter((row.doc_id, row.n_tokens) for row in outputs["bpe"]) == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path, vocabularies):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
