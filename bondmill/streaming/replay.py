"""Replay archived records through a streaming job to backfill its tables or test a change."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from bondmill.concurrency import run_concurrently_on_frames
from bondmill.operators.sizing import partitions_for
from bondmill.session import STREAM_STATE_SETTINGS, temporary_settings
from bondmill.sources.replay import REPLAY_PARTS, split_into_ranges
from bondmill.sources.scratch import new_scratch_path, scratch_scope
from bondmill.sources.store import TableStore
from bondmill.streaming.feeds import read_feed


def replay(
    job: Callable[..., DataStreamWriter],
    store: TableStore,
    *archives: DataFrame,
    position: str = "linha",
    parts: int = REPLAY_PARTS,
) -> TableStore:
    """Write each archive to a landing folder in consecutive chunks, running the job after each chunk.

    Each run resumes from the checkpoint, processes all available data and stops, like a scheduled job.
    """
    spark = store.spark
    # A streaming query keeps one state store per shuffle partition, no matter how small the state is.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(max(map(partitions_for, archives)))
    }
    with scratch_scope():
        feeds = {new_scratch_path(spark, "landing"): archive for archive in archives}
        chunks = run_concurrently_on_frames(
            feeds, lambda _, archive: split_into_ranges(archive, position, parts)
        )
        for chunk_index in range(parts):
            current_chunks = {folder: chunks[folder][chunk_index] for folder in feeds}
            run_concurrently_on_frames(
                current_chunks,
                lambda folder, df: df.write.mode("append").parquet(folder),
            )
            streams = [
                read_feed(spark, folder, dict(df.dtypes))
                for folder, df in feeds.items()
            ]
            with temporary_settings(spark, STREAM_STATE_SETTINGS | shuffle_settings):
                query = job(store, *streams).trigger(availableNow=True).start()
            query.awaitTermination()
    return store
