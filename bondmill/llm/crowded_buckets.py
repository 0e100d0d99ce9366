"""Exact similarity join for documents whose LSH band buckets contain more than one group.

Many documents can be similar yet below the threshold, such as variants of a template, and comparing
all pairs in such a bucket is quadratic. Prefix filtering instead orders each document's shingles by
ascending frequency. If the first shingle two sets share comes late in either order, too few remain to
reach the threshold (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
This prunes such documents individually, with no false negatives.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    max_by,
    row_number,
    size,
    struct,
    when,
)

from bondmill.llm.batches import Batches, cached, slice_text_batches
from bondmill.llm.shingles import ShingleSets
from bondmill.operators.joins import lookup_join
from bondmill.sources.scratch import materialize

# Up to this rank, Spark applies a window group limit before the shuffle, which reduces skew from hot shingles.
MAX_PIVOTS = 1000


def build_prefix_index(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Index documents by each ``shingle`` that could be the first they share with a near-duplicate.

    Each posting has the document's ``group``, its ``size`` and the size of its ``largest`` possible match.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            sets = ShingleSets.of(batch["text"], shingle_words)
            metadata = batch.drop_columns("text").append_column(
                "size", pa.array(sets.sizes())
            )
            yield metadata.take(sets.owners).append_column(
                "shingle", pa.array(sets.shingles.view(np.int64))
            )

    # The version distinguishes different texts with the same id.
    versions = texts.select("doc_id", "group", F.hash("text").alias("version"), "text")
    postings = materialize(
        versions.mapInArrow(
            explode_shingles,
            "doc_id long, group long, version int, size long, shingle long",
        )
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("n_documents"), F.min("size").alias("smallest")
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        desc("n_documents"), "shingle"
    )
    # With overlap o, the two set sizes can sum to at most o * (1 + 1 / threshold).
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = expr(
        f"overlap * {numerator + denominator}L DIV {numerator} - size"
    )
    with cached(shingle_stats.filter("n_documents > 1")) as shared_shingles:
        return materialize(
            lookup_join(postings, shared_shingles, ["shingle"], "inner")
            .withColumn("overlap", dense_rank().over(frequency_window))
            .withColumn("largest", max_match_size)
            .filter("largest >= greatest(smallest, overlap)")
            .select("shingle", "doc_id", "size", "largest", "group")
        )


def choose_pivots(postings: DataFrame) -> DataFrame:
    """Select the ``pivots`` to compare other postings against, for each shingle that spans multiple groups.

    Pivots are drawn round-robin from the groups, excluding the group drawn from last. A few outliers
    next to one huge group are therefore all selected at once, which resolves their posting list. A
    list is ``unsettled`` if it may have more pivots than fit in one pass.
    """
    rank_in_group = row_number().over(
        Window.partitionBy("shingle", "group").orderBy("doc_id")
    )
    rank_in_list = row_number().over(
        Window.partitionBy("shingle").orderBy("turn", "doc_id")
    )
    ranked = postings.withColumn("turn", rank_in_group).filter(
        col("turn") <= MAX_PIVOTS
    )
    by_shingle = (
        ranked.withColumn("place", rank_in_list)
        .filter(col("place") <= MAX_PIVOTS)
        .groupBy("shingle")
    )
    candidates = by_shingle.agg(
        collect_list(_posting_struct()).alias("chosen"),
        max_by("group", "place").alias("last"),
        collect_set(when(col("place") > MAX_PIVOTS - 3, col("group"))).alias(
            "closing_groups"
        ),
    )
    pivots = F.filter("chosen", lambda pivot: pivot["group"] != col("last"))
    # A group fills three consecutive positions only after all other groups are exhausted.
    is_unresolved = size("closing_groups") > 1
    pivot_lists = candidates.select(
        "shingle", pivots.alias("pivots"), is_unresolved.alias("unsettled")
    )
    return pivot_lists.filter(size("pivots") > 0)


def attach_pivots(postings: DataFrame, pivots: DataFrame) -> DataFrame:
    """Inner-join postings to their shingle's ``pivots`` and add an ``is_pivot`` flag."""
    postings_with_pivots = lookup_join(postings, pivots, ["shingle"], "inner")
    return postings_with_pivots.withColumn(
        "is_pivot", array_contains("pivots", _posting_struct())
    )


def generate_pivot_pairs(postings_with_pivots: DataFrame) -> DataFrame:
    """Return the cross-group candidate pairs of ``pivot`` and ``doc_id`` that pass the size filter."""

    def is_candidate(pivot: Column) -> Column:
        within_size_bounds = (pivot["size"] <= col("largest")) & (
            col("size") <= pivot["largest"]
        )
        is_canonical_pair = ~col("is_pivot") | (pivot["doc_id"] < col("doc_id"))
        return within_size_bounds & is_canonical_pair & (pivot["group"] != col("group"))

    return postings_with_pivots.select(
        explode(F.filter("pivots", is_candidate)["doc_id"]).alias("pivot"), "doc_id"
    )


def _posting_struct() -> Column:
    return struct("doc_id", "size", "largest", "group")
