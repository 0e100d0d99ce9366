"""Broadcast and partitioning helpers based on Spark's size estimates. None of them triggers a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Estimates are in compressed bytes; the data takes about eight times as much memory in a task.
_PARTITION_BYTES = 8 * 2**20


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: roughly the file size for scans, but far too high after a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def split_bytes(rows: DataFrame) -> int:
    """Return the session's maximum input split size, ``spark.sql.files.maxPartitionBytes``."""
    return _get_sql_conf(rows).filesMaxPartitionBytes()


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return _get_sql_conf(rows).numShufflePartitions()


def partitions_for(rows: DataFrame) -> int:
    """Choose a partition count for shuffles that Spark cannot coalesce at runtime.

    Uses the session's shuffle partition count, reduced to as few as one per core for small inputs.
    """
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        estimated_bytes(rows) // _PARTITION_BYTES,
    )
    return min(num_partitions, shuffle_partitions(rows))


def repartition_if_small(
    rows: DataFrame, bytes_per_core: int | None = None
) -> DataFrame:
    """Repartition a small input across all cores to parallelize expensive parsing.

    An input with at least ``bytes_per_core`` for each core (one full split by default) already has
    enough splits and is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(rows) < num_cores * (bytes_per_core or split_bytes(rows))
    return rows.repartition(num_cores) if is_small else rows


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()
