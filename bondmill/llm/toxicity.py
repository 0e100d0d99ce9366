"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators label some toxic documents but no clean ones, so the rest of the corpus contains both. Given
the toxic class prior, the risk on clean text is the risk on unlabelled text minus the prior times the
risk on toxic text. A negative estimate indicates overfitting, so training keeps it non-negative. See
Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).

Features are length-normalised frequencies of hashed words and stems. Spark sums them over the whole
unlabelled corpus to select those overrepresented in toxic text; numpy fits their weights on a bounded
sample. Weights are non-negative, so no word can offset the toxic terms in a text.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, make_valid_utf8

from bondmill.llm.arrays import distinct_mask, mix64, hash_with_tags
from bondmill.llm.batches import (
    Batches,
    make_text_udf,
    slice_text_batches,
    select_text_columns,
)
from bondmill.llm.linear import (
    SparseRows,
    collect_features,
    compute_gradient,
    compute_margins,
    minimise_with_adam,
    sample_texts,
    sigmoid,
)
from bondmill.llm.words import WHITE_SPACE, Words, byte_lookup_table
from bondmill.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.5

_SEPARATORS = byte_lookup_table(WHITE_SPACE + string.punctuation.encode())
_STEM_BYTES = (4, 5, 6, 7)
_HASH_FILTER_BITS = 22
_MIN_TOXIC_DOCUMENTS = 2
# Minimum ratio of a feature's density in toxic text to its density in the whole corpus.
_MIN_LIFT = 2.0
# Features saturate at this value, so heavy repetition in a single text cannot make a word look toxic.
_MAX_FEATURE_VALUE = 2.0
# Fixed-point unit for summing features, so totals do not depend on task order.
_SUM_UNIT = 2**-16
_STEPS, _RATE, _SPARSITY = 300, 0.3, 0.01


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem, and the word count per text."""
    words = Words(pc.utf8_lower(texts), _SEPARATORS)
    text_indices = [words.owners]
    hashes = [words.hashes()]
    for stem_size in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > stem_size)
        text_indices.append(words.owners[long_words])
        hashes.append(mix64(words.load(words.starts[long_words], stem_size)))
    return (
        np.concatenate(text_indices),
        np.concatenate(hashes).view(np.int64),
        words.counts,
    )


class _Vocabulary:
    """A set of terms, indexed in ascending hash order."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms)
        self._sieve = np.zeros(2**_HASH_FILTER_BITS, bool)
        self._sieve[self.terms & (2**_HASH_FILTER_BITS - 1)] = True

    def features(self, texts: pa.Array) -> SparseRows:
        """Return each text's term frequencies, with length normalisation and saturation applied."""
        text_indices, terms, n_words = _extract_terms(texts)
        candidates = np.flatnonzero(self._sieve[terms & (2**_HASH_FILTER_BITS - 1)])
        columns = np.searchsorted(self.terms, terms[candidates])
        in_vocab = self.terms.take(columns, mode="clip") == terms[candidates]
        counts = SparseRows.counting(
            text_indices[candidates[in_vocab]], columns[in_vocab], len(texts)
        )
        density = counts.values / np.repeat(1 + n_words / 100, counts.lengths)
        return replace(
            counts,
            values=_MAX_FEATURE_VALUE * np.tanh(density**0.75 / _MAX_FEATURE_VALUE),
        )


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: _Vocabulary
    parameters: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1, higher if more likely toxic. Null or empty text scores lowest."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    compute_margins(self.vocabulary.features(texts), self.parameters)
                )
            )

        return make_text_udf(score_batch, "double")(make_valid_utf8(text))


def estimate_toxic_prior(labels: DataFrame) -> float:
    """Estimate the class prior from a random audit's ``toxic`` labels (1, 0 or null); 0 if there are none."""
    return labels.agg(avg("toxic")).first()[0] or 0.0


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_examples: int = 20_000,
    max_features: int = 200_000,
) -> ToxicityModel:
    """Train on documents whose ``doc_id`` is in ``toxic_ids`` as positives and all ``docs`` as unlabelled.

    ``prior`` is the fraction of ``docs`` that are toxic. Weights are fitted on at most ``max_examples``
    positive and ``max_examples`` unlabelled documents, for at most ``max_features`` terms. Null and
    unknown ids are ignored, and duplicate ids count as one example. With no positive examples, the
    model never predicts toxic.
    """
    texts = select_text_columns(docs).withColumn("text", make_valid_utf8("text"))
    ids = texts.select("doc_id")
    with scratch_scope():
        toxic_docs = materialize(
            sample_texts(
                texts, ids.join(toxic_ids, "doc_id", "left_semi"), max_examples
            )
        )
        vocabulary = _select_terms_by_lift(toxic_docs, texts, prior, max_features)
        positive, _ = collect_features(toxic_docs, vocabulary.features)
    unlabelled, _ = collect_features(
        sample_texts(texts, ids, max_examples), vocabulary.features
    )
    parameters = fit_non_negative_risk(
        positive, unlabelled, prior, len(vocabulary.terms)
    )
    return ToxicityModel(vocabulary, parameters)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 for toxic) for every row, including duplicates."""
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted toxic, keeping all columns. Requires no shuffle."""
    return docs.filter(model.score("text") < THRESHOLD)


def _select_terms_by_lift(
    toxic_docs: DataFrame, corpus: DataFrame, prior: float, max_features: int
) -> _Vocabulary:
    """Select terms whose density is significantly higher in toxic documents than in the whole corpus.

    Document frequency alone is not enough: a few long toxic documents share many rare words by chance.
    """

    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            text_indices, terms, _ = _extract_terms(batch["text"])
            distinct_terms = terms[
                distinct_mask(hash_with_tags(terms.view(np.uint64), text_indices))
            ]
            yield pa.record_batch(
                list(np.unique(distinct_terms, return_counts=True)), ["term", "n"]
            )

    doc_freqs = (
        toxic_docs.mapInArrow(count_doc_frequencies, "term long, n long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
    )
    frequent_terms = doc_freqs.filter(col("n") >= _MIN_TOXIC_DOCUMENTS).orderBy(
        desc("n"), "term"
    )
    candidates = _Vocabulary(
        frequent_terms.limit(max_features).toArrow()["term"].to_numpy()
    )
    observed = _feature_totals(toxic_docs, candidates)
    expected = (
        _feature_totals(corpus, candidates)
        * toxic_docs.count()
        / max(corpus.count(), 1)
    )
    # A term found only in toxic text has a lift of 1 / prior, so lower the threshold for a high prior.
    min_lift = min(_MIN_LIFT, 2 / (1 + prior))
    # Z-score of a Poisson count. The threshold grows with the number of terms to allow for multiple testing.
    is_significant = 2 * (np.sqrt(observed) - np.sqrt(expected)) >= 0.5 * np.sqrt(
        np.log1p(len(observed))
    )
    return _Vocabulary(
        candidates.terms[(observed >= min_lift * expected) & is_significant]
    )


def _feature_totals(texts: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    """Sum each term's feature value over all texts."""
    n_terms = len(vocabulary.terms)

    def sum_partition(batches: Batches) -> Batches:
        units = np.zeros(n_terms, np.int64)
        for batch in slice_text_batches(batches):
            features = vocabulary.features(batch["text"])
            np.add.at(
                units,
                features.columns,
                np.ceil(features.values / _SUM_UNIT).astype(np.int64),
            )
        term_indices = np.flatnonzero(units)
        yield pa.record_batch({"term": term_indices, "units": units[term_indices]})

    partial_sums = texts.select("text").mapInArrow(
        sum_partition, "term long, units long"
    )
    totals = partial_sums.groupBy("term").agg(F.sum("units").alias("units")).toArrow()
    return (
        np.bincount(totals["term"].to_numpy(), totals["units"].to_numpy(), n_terms)
        * _SUM_UNIT
    )


def fit_non_negative_risk(
    positive: SparseRows, unlabelled: SparseRows, prior: float, n_features: int
) -> np.ndarray:
    """Fit weights and bias to minimise ``prior * R_p+ + max(0, R_u- - prior * R_p-)`` with sigmoid loss.

    ``R_p+`` is the mean loss of the positive rows against a positive label. ``R_p-`` and ``R_u-`` are
    the mean losses of the positive and unlabelled rows against a negative label. When
    ``R_u- - prior * R_p-`` is negative, the step does gradient ascent on it instead of reducing the risk.
    """
    n_positive = len(positive.lengths)
    n_unlabelled = len(unlabelled.lengths)
    n_params = n_features + 1
    initial = np.append(np.zeros(n_features), -2.0)
    if not (n_positive and n_unlabelled and n_features):
        return initial
    l1_penalty = np.append(np.full(n_features, _SPARSITY * prior / n_positive), 0)

    def mean_score_and_grad(
        rows: SparseRows, parameters: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = sigmoid(compute_margins(rows, parameters))
        return scores.mean(), compute_gradient(
            rows, scores * (1 - scores) / len(scores), n_params
        )

    def gradient(parameters: np.ndarray) -> np.ndarray:
        positive_mean, positive_grad = mean_score_and_grad(positive, parameters)
        unlabelled_mean, unlabelled_grad = mean_score_and_grad(unlabelled, parameters)
        clean_grad = unlabelled_grad - prior * positive_grad
        if unlabelled_mean < prior * positive_mean:
            return l1_penalty - clean_grad
        return l1_penalty + clean_grad - prior * positive_grad

    return minimise_with_adam(
        gradient,
        initial,
        _STEPS,
        _RATE,
        lowest=np.append(np.zeros(n_features), -np.inf),
    )
