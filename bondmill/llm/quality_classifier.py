"""A weakly supervised quality classifier that needs no human labels.

Overlapping heuristic rules label the corpus and are weighted by expectation-maximisation. The resulting
soft labels train a logistic regression over hashed words and word shapes. The model gives a continuous
score even where the rules abstain, and can be applied to new text without them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from bondmill.llm.arrays import duplicate_mask, mix64, hash_with_tags
from bondmill.llm.batches import make_text_udf, select_text_columns
from bondmill.llm.label_model import LabelModel, Rules, fit_label_model
from bondmill.llm.linear import (
    SparseRows,
    collect_features,
    compute_gradient,
    compute_margins,
    minimise_with_adam,
    sample_texts,
    sigmoid,
)
from bondmill.llm.quality_rules import standard_rules, fails_base_checks
from bondmill.llm.text_signals import BYTE_CLASSES, N_BYTE_CLASSES, text_signals
from bondmill.llm.words import Words
from bondmill.sources.scratch import materialize, scratch_scope

# Number of hash buckets. Also caps the features per text, regardless of its length.
N_BUCKETS = 2**12
_PHRASE_WORDS = 3
_STEPS, _RATE, _DECAY = 120, 0.5, 0.02


def hashed_features(texts: pa.Array) -> SparseRows:
    """Return the square-rooted relative frequencies of hashed words and word shapes in each text.

    A word shape encodes the classes of the word's first byte and last two bytes, and whether the word
    starts a phrase repeated in the text. One extra feature encodes the log-scale bucket of the word count.
    """
    words = Words(texts)
    hashes = words.hashes()
    starts, phrase_hashes = words.windows(hashes, _PHRASE_WORDS)
    shapes = np.zeros(len(hashes), np.uint64)
    shapes[starts] = duplicate_mask(hash_with_tags(phrase_hashes, words.owners[starts]))
    for byte_offsets in (words.starts, words.ends - 2, words.ends - 1):
        shapes = (
            shapes * np.uint64(N_BYTE_CLASSES) + BYTE_CLASSES[words.bytes[byte_offsets]]
        )
    word_counts = np.maximum(words.counts, 1)
    length_hashes = mix64(mix64(np.log2(word_counts).astype(np.uint64)))
    features = np.concatenate(
        [hashes, mix64(shapes), np.repeat(length_hashes, words.counts)]
    )
    counts = SparseRows.counting(
        np.tile(words.owners, 3), features % np.uint64(N_BUCKETS), len(texts)
    )
    return replace(
        counts, values=np.sqrt(counts.values / np.repeat(word_counts, counts.lengths))
    )


@dataclass(frozen=True)
class QualityClassifier:
    label_model: LabelModel
    parameters: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return a quality score from 0 to 1 (higher is better). Null texts and texts without words score 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = hashed_features(texts)
            return pa.array(
                sigmoid(compute_margins(features, self.parameters))
                * (features.lengths > 0)
            )

        return make_text_udf(score_batch, "double")(text)


def train_quality_classifier(
    docs: DataFrame, rules: Rules | None = None, max_examples: int = 8_000
) -> QualityClassifier:
    """Fit a label model for ``rules`` on all ``docs``, then train on at most ``max_examples`` documents.

    Each example's target is its posterior probability of being high quality, or 0 if it is too short
    or too repetitive. Rows with a null id contribute to the rule accuracy estimates but are not used
    as training examples. With no training examples, every text that contains a word scores 0.5.
    """
    rules = rules or standard_rules()
    with scratch_scope():
        signals = materialize(text_signals(docs))
        label_model = fit_label_model(signals, rules)
        target = when(fails_base_checks(), 0.0).otherwise(label_model.posterior(rules))
        sample = sample_texts(
            select_text_columns(docs),
            signals.select("doc_id", target.alias("target")),
            max_examples,
        )
        features, examples = collect_features(sample, hashed_features)
    return QualityClassifier(
        label_model, _fit_soft_labels(features, examples["target"].to_numpy())
    )


def classify_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``kept`` for each row, including duplicates. Other columns are ignored."""
    scored = select_text_columns(docs).select(
        "doc_id", classifier.score("text").alias("score")
    )
    return scored.withColumn("kept", col("score") >= threshold)


def _fit_soft_labels(features: SparseRows, targets: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to soft labels by minimising cross-entropy with weight decay."""

    def loss_gradient(parameters: np.ndarray) -> np.ndarray:
        errors = sigmoid(compute_margins(features, parameters)) - targets
        return compute_gradient(features, errors, len(parameters)) + _DECAY * parameters

    return minimise_with_adam(loss_gradient, np.zeros(N_BUCKETS + 1), _STEPS, _RATE)
