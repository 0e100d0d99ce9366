"""Predefined corpus queries. Each takes a SparkSession and a table directory and processes a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bondmill.llm import recipe
from bondmill.llm.html_extraction import extract_main_text
from bondmill.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from bondmill.llm.quality_classifier import classify_quality, train_quality_classifier
from bondmill.llm.quality_rules import score_quality
from bondmill.llm.recipe import read_table
from bondmill.llm.repeated_passages import cut_repeated_passages
from bondmill.llm.top_k import quantise, top_inner_products
from bondmill.llm.toxicity import score_toxicity


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it was held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    scored = score_toxicity(
        docs,
        recipe.train_standard_toxicity_model(docs, read_table(spark, sf_dir, "labels")),
    )
    return scored.select(
        "doc_id", recipe.held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic text statistics and its result from the rule-based quality filter."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = score_quality(read_table(spark, sf_dir, "documents"))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    return recipe.tokenise_documents(read_table(spark, sf_dir, "documents")).drop(
        "token_ids"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, quantised to 1/1024."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 1024).alias("vector"))
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def repeated_passage_cuts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in a document with a lower id."""
    return cut_repeated_passages(read_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on weak labels from the same corpus."""
    docs = read_table(spark, sf_dir, "documents")
    return classify_quality(docs, train_quality_classifier(docs))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using a Jaccard threshold of 0.8 on word bigrams."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def source_mix_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mixture."""
    return recipe.standard_mixture(read_table(spark, sf_dir, "documents")).shares()
