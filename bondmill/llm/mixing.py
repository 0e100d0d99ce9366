"""Mix sources according to target weights, using only DataFrame operations.

Each document is hashed to a pseudo-random sort key. Word counts are range-sorted by source and key, a
distributed prefix sum finds the document that exhausts each source's budget, and that document is
truncated at a word boundary. The resulting plan has one row per source, so the texts are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from bondmill.llm.words import WORD_PATTERN
from bondmill.operators.joins import lookup_join
from bondmill.operators.ordering import Ordering, running_count, running_sum
from bondmill.sources.scratch import materialize

_SPACED_WORD_PATTERN = r"\G[\x20\x09-\x0D]*+" + WORD_PATTERN


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code-point order with nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumns({"all": lit(0), "missing": isnull("source")})
    )
    ranked = Ordering(["all"], ["missing", "source"]).add(sources, rank=running_count())
    cycle_index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select("source", lit(list(cycle))[cycle_index].alias("weight"))


class Mixture:
    """A plan to sample ``total_share`` times the word count of ``docs``, allocated to sources by weight.

    ``weights`` has ``source`` and ``weight``; a source without a positive weight is not sampled. Each
    source is capped at ``max_epochs`` times its word count, and any excess is redistributed to the
    others by weight. Each source contributes its target, rounded to a whole word: as many full epochs
    as fit, then documents in an order that depends only on ``seed``, their id and their text.

    Null sources and ids are treated as ordinary values, and null or empty text has size 0. Rows with
    the same source, id and text are truncated identically, which may undershoot the target by less
    than one word per row. Other columns do not affect sampling, and empty input gives empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        total_share: float = 1.0,
        max_epochs: int = 2,
        seed: int = 0,
    ):
        self._rows = docs.select(
            struct("*").alias("row"),
            _group().alias("group"),
            xxhash64(lit(seed), "doc_id", "text").alias("key"),
            coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
            .cast("long")
            .alias("size"),
        )
        self._sizes = materialize(
            self._rows.select("row.doc_id", "group", "key", "size")
        )
        targets = _compute_source_targets(self._sizes, weights, total_share, max_epochs)
        self._cuts = materialize(_cuts(self._sizes, targets))

    def shares(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source``."""
        with_cutoffs = lookup_join(self._sizes, self._cuts, ["group"])
        sampled_words = col("epochs") * col("size") + _last_epoch_words()
        return with_cutoffs.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "group.source",
        )

    def documents(self) -> DataFrame:
        """Return each row once per epoch that samples it, truncating the document at each source's cutoff."""
        with_cutoffs = lookup_join(self._rows, self._cuts, ["group"]).withColumn(
            "last", _last_epoch_words()
        )
        full_sizes = array_repeat(
            "size", when(col("size") > 0, col("epochs")).otherwise(0).cast("int")
        )
        epoch_sizes = when(
            col("last") > 0, array_append(full_sizes, col("last"))
        ).otherwise(full_sizes)
        exploded = with_cutoffs.select(
            "row", "size", explode(epoch_sizes).alias("words")
        )
        spaced_words = regexp_extract_all("row.text", lit(_SPACED_WORD_PATTERN), 0)
        truncated = array_join(F.slice(spaced_words, 1, col("words").cast("int")), "")
        text = when(col("words") < col("size"), truncated).otherwise(col("row.text"))
        return exploded.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )


def _group() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _last_epoch_words() -> Column:
    before_cutoff = when(col("key") < col("cut_key"), col("size"))
    return before_cutoff.when(
        col("key") == col("cut_key"), least("size", "cut_words")
    ).otherwise(0)


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Return each source's size and ``target`` word count, split into full ``epochs`` and a ``remainder``."""
    source_weights = weights.groupBy(_group().alias("group")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        sizes.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "group", "left")
    )
    sources = materialize(sources.withColumn("weight", greatest("weight", lit(0.0))))
    max_words = max_epochs * col("source_size")
    target = least(
        max_words.cast("double"),
        col("weight") * _words_per_weight(sources, max_words, total_share),
    )
    budgets = sources.withColumns(
        {"target": target, "budget": F.round(target).cast("long")}
    )
    return budgets.selectExpr(
        "group",
        "source_size",
        "target",
        "budget DIV greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS remainder",
    )


def _words_per_weight(
    sources: DataFrame, max_words: Column, total_share: float
) -> float:
    """Compute words per unit weight by water-filling: redistribute excess until no more sources hit their cap."""
    scale = 0.0
    while True:
        is_capped = col("weight") * scale > max_words
        remaining_budget, uncapped_weight = sources.agg(
            total_share * F.sum("source_size")
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= scale:
            return scale
        scale = remaining_budget / uncapped_weight


def _cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each target the ``cut_key`` that exhausts its remainder and the ``cut_words`` kept at that key."""
    key_sizes = sizes.groupBy("group", "key").agg(
        F.sum("size").alias("size"), count("*").alias("ties")
    )
    running_totals = Ordering(["group"], ["key"]).add(
        key_sizes, through=running_sum(col("size"))
    )
    with_remainder = lookup_join(
        running_totals, targets.select("group", "remainder"), ["group"], "inner"
    )
    cutoffs = with_remainder.filter(
        "through - size < remainder AND remainder <= through"
    ).selectExpr(
        "group", "key AS cut_key", "(remainder - through + size) DIV ties AS cut_words"
    )
    return targets.join(cutoffs, "group", "left")
