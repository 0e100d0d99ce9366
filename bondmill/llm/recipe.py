"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from bondmill.llm.batches import limit_batch_bytes
from bondmill.llm.bpe import BytePairCodec, round_trip
from bondmill.llm.mixing import Mixture, cyclic_weights
from bondmill.llm.toxicity import ToxicityModel, estimate_toxic_prior, train_toxicity

VOCABULARY_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, limiting the session's batch size to handle document-sized rows."""
    limit_batch_bytes(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout split, whose labels must not be used in training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_standard_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train with the documents labelled toxic as positives. Non-toxic labels only inform the class prior."""
    train_labels = labels.filter(~held_out())
    positive_ids = train_labels.filter(col("toxic") == 1).select("doc_id")
    return train_toxicity(
        docs.filter(~held_out()), positive_ids, estimate_toxic_prior(train_labels)
    )


def standard_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture 1.5x the corpus size, with source weights cycling through 3, 1, 2 and at most 2 epochs."""
    return Mixture(docs, cyclic_weights(docs, (3, 1, 2)), total_share=1.5, max_epochs=2)


def tokenise_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise ``docs`` and checksum the ids and decoded text. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    codec = BytePairCodec(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return round_trip(docs, codec).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )
