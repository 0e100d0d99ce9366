"""Quality filtering by weighted rule voting, rather than requiring every rule to pass.

Each vote is weighted by the rule's estimated accuracy on the corpus, so a single outlier signal, such
as one caused by a numeric table or a repeated caption, does not reject an otherwise good document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from bondmill.llm.label_model import Rules, fit_label_model, vote
from bondmill.llm.text_signals import text_signals
from bondmill.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Rules that test for the absence of a feature abstain on shorter texts, where the signal is unreliable.
_MIN_WORDS_FOR_VOTE = 30


def fails_base_checks() -> Column:
    """Return a predicate for texts that are too short or too repetitive to keep, regardless of the votes."""
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | is_repetitive


def standard_rules() -> dict[str, Column]:
    """Return overlapping voting rules over the ``text_signals`` columns, for space-delimited languages."""

    def per_word(count: Column | str) -> Column:
        return try_divide(count, "n_words")

    def null_if_too_short(value: Column) -> Column:
        return when(col("n_words") >= _MIN_WORDS_FOR_VOTE, value)

    letter_ratio = try_divide("n_letters", col("word_chars") - col("n_digits"))
    # Vocabulary size grows roughly as a power of text length (Heaps' law).
    lexical_diversity = try_divide("n_distinct_words", F.pow("n_words", 0.8))
    return {
        "length": _vote_at_least(col("n_words"), bad=MIN_WORDS, good=50),
        "symbols": _vote_at_most(
            per_word(col("n_symbols") + col("n_exclamations")), good=0.05, bad=0.25
        ),
        "letters": _vote_at_least(letter_ratio, bad=0.9, good=0.94),
        "plain_words": _vote_at_least(per_word("n_plain_words"), bad=0.7, good=0.9),
        "capitals": _vote_at_most(
            try_divide("n_capitals", "n_letters"), good=0.15, bad=0.4
        ),
        "digits": _vote_at_most(
            try_divide("n_digits", "word_chars"), good=0.1, bad=0.3
        ),
        "word_length": _within(per_word("word_chars"), good=(4, 8), tolerable=(3, 10)),
        "function_words": _vote_at_least(
            null_if_too_short(per_word("n_short_words")), bad=0.08, good=0.15
        ),
        "sentences": _within(
            null_if_too_short(per_word("n_sentences")),
            good=(0.03, 0.25),
            tolerable=(0.01, 0.4),
        ),
        "repeated_lines": _vote_at_most(
            try_divide("n_dup_lines", "n_lines"), good=0.1, bad=0.3
        ),
        "repeated_phrases": _vote_at_most(
            per_word("n_repeat_words"), good=0.05, bad=MAX_REPEAT_PERCENT / 100
        ),
        "echoes": _vote_at_most(per_word("n_echoes"), good=0.05, bad=0.2),
        "variety": _vote_at_least(
            null_if_too_short(lexical_diversity), bad=0.8, good=1.2
        ),
    }


def _vote_at_least(value: Column, bad: float, good: float) -> Column:
    return vote(bad=value < bad, good=value >= good)


def _vote_at_most(value: Column, good: float, bad: float) -> Column:
    return vote(bad=value > bad, good=value <= good)


def _within(
    value: Column, good: tuple[float, float], tolerable: tuple[float, float]
) -> Column:
    return vote(bad=~value.between(*tolerable), good=value.between(*good))


def score_quality(
    docs: DataFrame, rules: Rules | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the text signals, ``base_failed``, ``quality`` and ``kept`` for each input row.

    ``quality`` is the posterior probability that a document is good, given rule accuracies estimated
    from all of ``docs``. A document is kept if its quality is at least ``threshold``, unless it matches
    :func:`fails_base_checks`, as null and empty texts do.

    Duplicate rows get identical results and null ids are passed through. Other columns are ignored,
    and empty input produces empty output. The texts are scanned once and never shuffled.
    """
    rules = rules or standard_rules()
    signals = materialize(text_signals(docs))
    quality = fit_label_model(signals, rules).posterior(rules)
    scored = signals.withColumns(
        {"base_failed": fails_base_checks(), "quality": quality}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )
