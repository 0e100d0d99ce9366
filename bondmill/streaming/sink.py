"""A ``foreachBatch`` sink that applies each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from bondmill.sources.files import FileSystem
from bondmill.sources.scratch import materialize, scratch_scope
from bondmill.sources.store import WriteTransform, Release, TableStore

BatchHandler = Callable[[Release, DataFrame], object]

MAX_FOLDERS = 8


def write_batches(
    stream: DataFrame,
    store: TableStore,
    job: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` on every micro-batch and checkpoints under the store root."""
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{job}")
        .foreachBatch(
            lambda batch_df, number: apply_batch(store, job, handler, batch_df, number)
        )
    )


def apply_batch(
    store: TableStore, job: str, handler: BatchHandler, batch_df: DataFrame, number: int
) -> None:
    """Commit a micro-batch's changes atomically with its batch number, making retries idempotent.

    Spark retries a batch if the job fails between this commit and Spark's own checkpoint.
    """
    with scratch_scope():
        # Materialize even on a retry: Spark saves streaming state only once the batch is fully consumed.
        materialized_df = materialize(batch_df, store.spark)
        release = store.latest()
        last_applied = release.applied_batches.get(job, -1)
        if number < last_applied:
            raise RuntimeError(
                f"The checkpoint of {job} is at batch {number}, its tables at {last_applied}"
            )
        if number > last_applied:
            handler(release, materialized_df)
            release.applied_batches[job] = number
            store.publish(release)


def compact_table(
    release: Release,
    table: str,
    sort_col: str,
    transform: WriteTransform = lambda df: df,
) -> None:
    """Compact a table's newest folders once it has more than ``MAX_FOLDERS``, sorting by ``sort_col``.

    Compaction starts at the first folder no larger than all newer ones combined, so large old folders
    are rarely rewritten. Sorting enables data skipping for the range filters of later batches.
    """
    folders = release.tables[table].folders
    store = release.store
    if len(folders) <= MAX_FOLDERS:
        return
    sizes = [FileSystem(store.spark, folder).size(folder) for folder in folders]
    start_index = next(
        (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), MAX_FOLDERS
    )
    release.compact(
        table,
        min(start_index, MAX_FOLDERS - 1),
        lambda df: transform(df).orderBy(sort_col),
    )


def upsert_aggregates(
    release: Release,
    table: str,
    df: DataFrame,
    keys: Sequence[str],
    keep: Column | None = None,
    **aggregations: Column,
) -> None:
    """Upsert rows into an aggregate table.

    For each key, ``aggregations`` combine the existing row with the new ones. Groups that then
    fail the ``keep`` predicate are removed from the table.
    """
    if table in release.tables:
        df = df.unionByName(release.read(table))
    aggregated_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    release.replace(
        table, aggregated_df if keep is None else aggregated_df.filter(keep)
    )
