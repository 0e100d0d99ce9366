"""Replay archived records, unmodified, in their original delivery format."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from bondmill.model import Delivery
from bondmill.operators.sizing import repartition_if_small
from bondmill.sources.delivery import write_delivery
from bondmill.sources.scratch import new_scratch_path, scratch_scope

REPLAY_PARTS = 3
# Writing a record costs about as much as shuffling it, so only the smallest tables benefit from repartitioning.
_CORE_BYTES = 2**19


@contextmanager
def delivered_files(spark: SparkSession, delivery: Delivery) -> Iterator[str]:
    """Write the delivery as gzipped CSV part files and yield their folder. The block runs in a scratch scope."""
    with scratch_scope():
        folder = new_scratch_path(spark, "delivery")
        repartitioned = {
            entity: repartition_if_small(df, _CORE_BYTES)
            for entity, df in delivery.items()
        }
        write_delivery(repartitioned, folder, compression="gzip")
        yield folder


def split_into_ranges(
    df: DataFrame, position: str, parts: int = REPLAY_PARTS
) -> list[DataFrame]:
    """Split records into ranges of roughly equal size on the ``position`` column, which must be non-null."""
    quantiles = [part / parts for part in range(parts)]
    boundaries = df.agg(percentile_approx(position, quantiles, 100)).first()[0] or []
    part_index = sum(
        ((col(position) > boundary).cast("int") for boundary in boundaries[1:]), lit(0)
    )
    return [df.filter(part_index == part) for part in range(parts)]
