"""Convert raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes a Spark session, the previous stage's output and the input table directory.
All but the last preserve the schema of ``documents``. Null and empty texts pass through the first three
stages and contribute nothing to the mixture. The second stage also deduplicates rows by id.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from bondmill.llm import recipe
from bondmill.llm.near_duplicates import drop_near_duplicates
from bondmill.llm.repeated_passages import drop_repeated_passages
from bondmill.llm.toxicity import drop_toxic
from bondmill.session import build_session
from bondmill.sources.scratch import new_scratch_path, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the confirmed toxic documents and drop the documents it flags."""
    return drop_toxic(
        docs,
        recipe.train_standard_toxicity_model(
            docs, recipe.read_table(spark, sf_dir, "labels")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping each only in the first document that contains it."""
    return _recompute_char_counts(drop_repeated_passages(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their id."""
    return _recompute_char_counts(recipe.standard_mixture(docs).documents())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with checksums for verification."""
    return recipe.tokenise_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each stage's output to the shared scratch folder."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def main() -> None:
    parser = ArgumentParser(description="Turn a corpus into token ids for training.")
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the token ids, as Parquet"
    )
    args = parser.parse_args()
    with scratch_scope():
        run(build_session("corpus-pipeline"), args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
