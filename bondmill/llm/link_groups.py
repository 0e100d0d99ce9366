"""Connected components over integer ids, for graphs of mostly small or star-shaped clusters.

Tasks run union-find in memory on bounded hash partitions (tiles) of the edges. Between passes, each
edge's low endpoint is replaced by its lowest neighbour, as in the large-star step of Kiveris et al.
(2014), so a chain spanning tiles takes about log2(length) passes. The edge count never grows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    pmod,
    posexplode,
    xxhash64,
)

from bondmill.llm.batches import Batches
from bondmill.operators.joins import lookup_join
from bondmill.sources.scratch import materialize

_EDGE_SCHEMA = "high long, low long"


def resolve_components(
    edges: DataFrame, n_ids: int, tile_ids: int = 500_000
) -> DataFrame:
    """Map each non-root id to its component's minimum, given edges ``high > low`` over at most ``n_ids`` ids."""
    n_tiles = n_ids // tile_ids + 1
    while True:
        edges = materialize(_resolve_tiles(edges, n_tiles))
        if n_tiles == 1 or _is_star_forest(edges):
            return edges
        min_neighbours = edges.groupBy(col("high").alias("low")).agg(
            F.min("low").alias("lowest")
        )
        edges = lookup_join(edges, min_neighbours, ["low"]).select(
            "high", coalesce("lowest", "low").alias("low")
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with an edge to a lower id has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("downwards", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("downwards").alias("downwards"), count("*").alias("links")
    )
    return degrees.filter("downwards = 1 AND links > 1").isEmpty()


def _resolve_tiles(edges: DataFrame, n_tiles: int) -> DataFrame:
    def resolve_batches(batches: Batches) -> Batches:
        return (pa.record_batch(_union_find(batch)) for batch in batches)

    def resolve_tile(tile: pa.Table) -> pa.Table:
        return pa.table(_union_find(tile))

    # Resolve each batch before the shuffle to limit skew: each ``high`` id keeps only one edge per batch.
    resolved = edges.mapInArrow(resolve_batches, _EDGE_SCHEMA)
    tiled = resolved.withColumn("tile", pmod(xxhash64("high"), n_tiles))
    return tiled.groupBy("tile").applyInArrow(resolve_tile, _EDGE_SCHEMA)


def _union_find(edges: pa.RecordBatch | pa.Table) -> dict[str, np.ndarray]:
    """Run vectorised union-find: attach each edge's higher root to the lower, then compress all paths."""
    ids, endpoints = np.unique(
        [edges["high"].to_numpy(), edges["low"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(ids))
    endpoints = endpoints.reshape(2, len(edges))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = ids[roots] != ids
    return {"high": ids[is_non_root], "low": ids[roots[is_non_root]]}
