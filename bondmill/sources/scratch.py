"""Materialize intermediate results in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives Spark
accurate size statistics for planning the next join.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from bondmill.sources.files import FileSystem, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="bondmill-", ignore_cleanup_errors=True)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary folder."""
    checkpoint_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder
    if spark.sparkContext.master.partition("[")[0] == "local":
        return _get_local_temp_folder().name
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint folder, registered for cleanup if a scratch scope is active."""
    parent = get_checkpoint_folder(spark)
    folder = FileSystem(spark, parent).new_folder(parent, f"bondmill-{purpose}")
    tracked_folders = _scope.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder.path


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    *,
    by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``rows`` to scratch Parquet and read them back, using ``spark`` if given or else their own session.

    ``by`` partitions the output on that column to enable partition pruning. ``compression`` overrides
    the session's Parquet codec.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path, partitionBy=by, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit.

    DataFrames that read them must be consumed inside the block. Folders created outside any scope are
    kept, because a lazily evaluated result may still need them.
    """
    tracked_folders: list[ManagedFolder] = []
    token = _scope.set(tracked_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in tracked_folders:
            folder.remove()
