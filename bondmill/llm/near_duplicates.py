"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Documents with identical shingle sets are deduplicated first. The rest become candidates when their
sketches match on a whole band. Buckets are never expanded into all pairs: each member is verified
against the first, so a million near-duplicates cost a few comparisons each. Buckets that still span
multiple groups are resolved by :mod:`bondmill.llm.crowded_buckets`, so no candidate edge is lost.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    isnull,
    min_by,
    struct,
    to_json,
)

from bondmill.llm.arrays import min_per_key, mix64, hash_with_tags, window_hashes
from bondmill.llm.batches import (
    Batches,
    cached,
    pack_segments,
    make_text_udf,
    make_struct_array,
    slice_text_batches,
    select_text_columns,
    drop_singleton_keys,
)
from bondmill.llm.crowded_buckets import (
    choose_pivots,
    attach_pivots,
    generate_pivot_pairs,
    build_prefix_index,
)
from bondmill.llm.link_groups import resolve_components
from bondmill.llm.shingles import ShingleSets
from bondmill.operators.joins import lookup_join
from bondmill.sources.scratch import materialize

_PAIR_SCHEMA = "pivot long, doc_id long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.
    A pair with similarity s shares no band with probability ``(1 - s ** band_size) ** bands``. With
    the defaults, this false negative rate is 1 in 2 million at 0.8 and 1 in 10 ** 15 at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    band_size: int = 6

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's lowest id) and ``kept`` for
    each input row. Other columns are ignored, and empty input produces empty output.

    A text shorter than the shingle width counts as one shingle. A null text, or one without words,
    has no shingles and never matches. Rows sharing an id form one node that can match on any of
    their texts. Rows with a null id are kept and have a null component.
    """
    texts = select_text_columns(docs)
    sketches = materialize(_compute_sketches(texts, config))
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    roots = _resolve_duplicate_edges(texts, valid_sketches, config).selectExpr(
        "high AS doc_id", "low AS root"
    )
    with_roots = lookup_join(sketches.select("doc_id", "n_shingles"), roots, ["doc_id"])
    return with_roots.select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id row of each group, with all its columns. Rows sharing an id are deduplicated."""
    groups = find_near_duplicate_groups(docs, config).filter(col("doc_id").isNotNull())
    affected_ids = materialize(
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    deduplicated = lookup_join(
        rows, affected_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        versions = lookup_join(rows, duplicate_ids, ["doc_id"], "left_semi").groupBy(
            "doc_id"
        )
        deduplicated = deduplicated.unionByName(
            versions.agg(min_by("row", to_json("row")).alias("row"))
        )
    return deduplicated.select("row.*")


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    bands, band_size = config.bands, config.band_size

    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(batch, config.shingle_words)
        banded = shingle_sets.sketches(bands * band_size).reshape(-1, bands, band_size)
        buckets = mix64(
            hash_with_tags(window_hashes(banded, band_size)[..., 0], np.arange(bands))
        ).view(np.int64)
        return make_struct_array(
            n_shingles=shingle_sets.sizes(),
            fingerprint=pack_segments(
                shingle_sets.fingerprints().ravel(), np.full(len(batch), 2)
            ),
            buckets=pa.FixedSizeListArray.from_arrays(buckets.ravel(), bands).cast(
                pa.list_(pa.int64())
            ),
        )

    sketch_col = make_text_udf(
        sketch_batch, "n_shingles long, fingerprint binary, buckets array<long>"
    )("text")
    return texts.select("doc_id", sketch_col.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    """Return an edge from each duplicate document to the lowest id with the same shingle set."""
    id_ranges = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("last")
    )
    with cached(
        id_ranges.filter("low < last").select("fingerprint", "low")
    ) as duplicate_fingerprints:
        members = lookup_join(
            sketches.selectExpr("fingerprint", "doc_id AS high"),
            duplicate_fingerprints,
            ["fingerprint"],
            "inner",
        )
        return materialize(members.filter("high > low").select("high", "low"))


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``bucket`` and ``doc_id`` for possible band collisions, using the lowest id per shingle set."""
    representatives = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
    )
    members = representatives.select(explode("buckets").alias("bucket"), "doc_id")
    return drop_singleton_keys(members, "bucket", ["doc_id"])


def _resolve_duplicate_edges(
    texts: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return an edge from each exact duplicate or verified near-duplicate to its group's lowest id."""
    members = materialize(_find_candidate_buckets(sketches))
    n_documents = sketches.count()
    texts = materialize(
        texts.join(
            materialize(members.select("doc_id").distinct()), "doc_id", "left_semi"
        )
    )

    def merge_verified_pairs(edges: DataFrame, pairs: DataFrame) -> DataFrame:
        return resolve_components(
            edges.unionByName(_verify_candidate_pairs(pairs, texts, config)),
            n_documents,
        )

    edges = merge_verified_pairs(
        _exact_duplicate_edges(sketches),
        members.mapInArrow(_pair_with_first_member, _PAIR_SCHEMA),
    )
    members = _assign_groups(members, edges)
    with cached(_find_multi_group_buckets(members)) as mixed_buckets:
        unresolved = (
            lookup_join(members, mixed_buckets, ["bucket"], "left_semi")
            .select("doc_id", "group")
            .distinct()
        )
        prefix_index = build_prefix_index(
            texts.join(unresolved, "doc_id"),
            config.shingle_words,
            config.exact_threshold,
        )
    while not (pivots := materialize(choose_pivots(prefix_index))).isEmpty():
        with_pivots = attach_pivots(prefix_index, pivots)
        edges = merge_verified_pairs(edges, generate_pivot_pairs(with_pivots))
        if pivots.filter("unsettled").isEmpty():
            break
        pending = with_pivots.filter("unsettled AND NOT is_pivot").select(
            prefix_index.columns
        )
        prefix_index = materialize(_assign_groups(pending.drop("group"), edges))
    return edges


def _pair_with_first_member(batches: Batches) -> Batches:
    """Pair each member with its bucket's lowest id within the batch, to avoid collecting whole buckets."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        pivot_ids = min_per_key(batch["bucket"].to_numpy(), doc_ids)
        yield pa.record_batch({"pivot": pivot_ids, "doc_id": doc_ids}).filter(
            pivot_ids < doc_ids
        )


def _assign_groups(df: DataFrame, edges: DataFrame) -> DataFrame:
    joined = df.join(edges.withColumnRenamed("high", "doc_id"), "doc_id", "left")
    return joined.select(*df.columns, coalesce("low", "doc_id").alias("group"))


def _find_multi_group_buckets(members: DataFrame) -> DataFrame:
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("has_several_groups")
    )
    return bucket_flags.filter("has_several_groups").select("bucket")


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges for the candidate pairs whose exact Jaccard similarity meets the threshold."""
    threshold = config.exact_threshold

    def verify_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, ["text", "pivot_text"]):
            doc_shingles, pivot_shingles = (
                ShingleSets.of(batch[name], config.shingle_words)
                for name in ("text", "pivot_text")
            )
            intersection_sizes = doc_shingles.overlaps(pivot_shingles)
            union_sizes = (
                doc_shingles.sizes() + pivot_shingles.sizes() - intersection_sizes
            )
            meets_threshold = (
                threshold.denominator * intersection_sizes
                >= threshold.numerator * union_sizes
            )
            yield batch.select(["doc_id", "pivot"]).filter(
                meets_threshold & (intersection_sizes > 0)
            )

    # Both sides of this join are plain shuffles, so Spark can split partitions skewed by a hot pivot.
    with_pivot = pairs.distinct().join(texts.toDF("pivot", "pivot_text"), "pivot")
    verified_pairs = with_pivot.join(texts, "doc_id").mapInArrow(
        verify_batches, "doc_id long, pivot long"
    )
    return verified_pairs.selectExpr(
        "greatest(doc_id, pivot) AS high", "least(doc_id, pivot) AS low"
    )
