"""Weak supervision: estimate the accuracy of labelling rules from their agreement alone.

Uses the model of Dawid and Skene (1979). A document is either good or bad, and each rule has a
separate accuracy for each class. Abstentions carry no information. Spark counts the documents per
vote pattern, and expectation-maximisation runs on those counts, so fitting covers the whole corpus
in a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

from bondmill.llm.linear import sigmoid

BAD, GOOD, ABSTAIN = range(3)
# There are at most 3 ** rules vote patterns, which bounds the rows collected to the driver.
MAX_RULES = 13

# Priors, weighted by a pseudo-count of documents. They determine which of the two latent classes is
# labelled good, and keep accuracies away from 0 and 1.
_PRIOR_ACCURACIES = np.array([0.5, 0.98])
_PRIOR_GOOD_FRACTION = 0.8
_PRIOR_PSEUDO_COUNT = 20
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9

Rules = Mapping[str, Column]


def vote(bad: Column, good: Column) -> Column:
    """Build a rule's vote column. The rule abstains where both conditions are false or null."""
    return when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model, where ``accuracies[rule, true_label]`` is a rule's accuracy on that class."""

    names: tuple[str, ...]
    good_share: float
    accuracies: np.ndarray

    @property
    def evidence(self) -> np.ndarray:
        """Log-likelihood ratios: ``evidence[rule, vote]`` is added to the log-odds that a document is good."""
        accuracy_bad, accuracy_good = self.accuracies.T
        return np.log(
            [
                (1 - accuracy_good) / accuracy_bad,
                accuracy_good / (1 - accuracy_bad),
                np.ones(len(self.names)),
            ]
        ).T

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def posterior(self, rules: Rules) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        log_ratios = (
            lit(weights)[rules[name]]
            for name, weights in zip(self.names, self.evidence.tolist())
        )
        return 1 / (1 + exp(-sum(log_ratios, lit(self.prior_log_odds))))


def fit_label_model(df: DataFrame, rules: Rules) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows. Empty input gives the prior model."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give from 1 to {MAX_RULES} rules, not {len(rules)}")
    place_values = 3 ** np.arange(len(rules))
    pattern = sum(
        vote_col * value
        for vote_col, value in zip(rules.values(), place_values.tolist())
    )
    pattern_counts = (
        df.groupBy(pattern.alias("pattern")).count().toArrow().sort_by("pattern")
    )
    votes = pattern_counts["pattern"].to_numpy() // place_values[:, None] % 3
    return expectation_maximisation(
        tuple(rules), votes, pattern_counts["count"].to_numpy()
    )


def expectation_maximisation(
    names: tuple[str, ...], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the model to ``votes[rule, pattern]``, given the document ``counts`` per pattern."""

    def smooth_rate(
        successes: np.ndarray, trials: np.ndarray, prior: np.ndarray | float
    ) -> np.ndarray:
        return (successes + _PRIOR_PSEUDO_COUNT * prior) / (
            trials + _PRIOR_PSEUDO_COUNT
        )

    model = LabelModel(
        names, _PRIOR_GOOD_FRACTION, np.tile(_PRIOR_ACCURACIES, (len(names), 1))
    )
    for _ in range(_MAX_ITERATIONS):
        log_odds = model.prior_log_odds + np.take_along_axis(
            model.evidence, votes, axis=1
        ).sum(axis=0)
        n_good = counts * sigmoid(log_odds)
        n_bad = counts - n_good
        n_correct = np.column_stack([(votes == BAD) @ n_bad, (votes == GOOD) @ n_good])
        accuracies = smooth_rate(
            n_correct,
            (votes != ABSTAIN) @ np.column_stack([n_bad, n_good]),
            _PRIOR_ACCURACIES,
        )
        converged = np.abs(accuracies - model.accuracies).max() < _TOLERANCE
        model = LabelModel(
            names,
            float(smooth_rate(n_good.sum(), counts.sum(), _PRIOR_GOOD_FRACTION)),
            accuracies,
        )
        if converged:
            break
    return model
