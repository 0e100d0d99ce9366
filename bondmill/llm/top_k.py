"""Exact top-k inner-product search for any number of queries over any number of vectors.

Vectors are hash-partitioned into shards and queries into blocks. Each task searches one shard's ball
tree for one block; nothing is broadcast. Shards are searched in waves of increasing size. After each
wave, a query's current k-th best score is passed to the remaining shards as a lower bound. They use it
to prune from the root and return only candidates that meet it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from bondmill.llm.ball_tree import NO_SCORE, TopKSearch
from bondmill.sources.scratch import materialize

# Growth factor for the number of shards searched. Each wave returns about this many times k rows per query.
_WAVE_GROWTH = 16


def quantise(vector: Column | str, scale: int) -> Column:
    """Apply ``floor(scale * x)`` to each component; null if the vector or a component is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are ignored.
    Ties go to the smaller id, and a query never matches the vector with its own id. Rows with a null
    id, vector or component are dropped, and shorter vectors are zero-padded. Rows are deduplicated by
    id, keeping the smallest vector. A query with fewer than ``k`` candidates returns all of them, or
    no rows if it has none. Each task holds about ``shard_rows + block_rows`` vectors.
    """
    queries = materialize(_deduplicate_vectors(_filter_valid_vectors(queries)))
    vectors = _filter_valid_vectors(vectors)
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))
    queries = queries.withColumn("block", _hash_bucket(n_blocks))
    vectors = vectors.withColumn("shard", _hash_bucket(n_shards))
    top_k, end_shard = None, 0
    while end_shard < n_shards:
        start_shard = end_shard
        end_shard = min(n_shards, max(1, end_shard * _WAVE_GROWTH))
        shard_queries = _add_score_floors(queries, top_k, k).withColumn(
            "shard", _explode_range(start_shard, end_shard)
        )
        shards = _deduplicate_vectors(
            vectors.filter(col("shard").between(start_shard, end_shard - 1))
        )
        matches = _search_shards(
            shard_queries, shards.withColumn("block", _explode_range(0, n_blocks)), k
        )
        top_k = materialize(
            _rank_top_k(
                matches if top_k is None else matches.unionByName(top_k.drop("rank")), k
            )
        )
    return top_k


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.drop("vector").columns).agg(F.min("vector").alias("vector"))


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")


def _explode_range(start: int, end: int) -> Column:
    return explode(sequence(lit(start), lit(end - 1)))


def _add_score_floors(queries: DataFrame, top_k: DataFrame | None, k: int) -> DataFrame:
    if top_k is None:
        return queries.withColumn("floor", lit(None).cast("long"))
    score_floors = top_k.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    return queries.join(score_floors, "vec_id", "left")


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_shards(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        n_dims = max(
            pc.max(pc.list_value_length(table["vector"])).as_py() or 0
            for table in (block, shard)
        )
        query_ids = block["vec_id"].to_numpy()
        search = TopKSearch(
            query_ids,
            _to_matrix(block, n_dims),
            block["floor"].fill_null(NO_SCORE).to_numpy(),
            k,
        )
        if len(block) and len(shard):
            search.run(shard["vec_id"].to_numpy(), _to_matrix(shard, n_dims))
        hits = np.nonzero(search.scores != NO_SCORE)
        return pa.table(
            {
                "query_id": query_ids[hits[0]],
                "vec_id": search.ids[hits],
                "score": search.scores[hits],
            }
        )

    cogrouped = queries.groupBy("shard", "block").cogroup(
        vectors.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )


def _to_matrix(table: pa.Table, n_dims: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(table), n_dims), np.int64)
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
