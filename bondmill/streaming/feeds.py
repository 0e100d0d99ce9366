"""Read landing folders as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct

from bondmill.model import TableSchema, to_ddl


def read_feed(spark: SparkSession, folder: str, schema: TableSchema) -> DataFrame:
    """Read the Parquet files in a landing folder as a stream with the given schema."""
    return spark.readStream.schema(to_ddl(schema)).parquet(folder)


def deduplicate_by_id(records: DataFrame) -> DataFrame:
    """Deduplicate by ``id``, keeping the lowest ``linha`` from its first batch. Requires update mode.

    ``dropDuplicates`` would pick an arbitrary record from that batch and send all duplicates of an id
    to one task. An aggregation combines duplicates before the shuffle, and update mode emits the ids in
    the current batch; an id is new if its first and last batch timestamps are equal. Batch timestamps
    are stored in the checkpoint, so a retried batch produces the same rows.
    """
    payload = struct(*(name for name in records.columns if name not in ("id", "linha")))
    return (
        records.withColumn("batch_time", current_timestamp())
        .groupBy("id")
        .agg(
            F.min(struct("batch_time", "linha", payload.alias("content"))).alias(
                "first"
            ),
            F.max("batch_time").alias("last_batch_time"),
        )
        .filter(col("first.batch_time") == col("last_batch_time"))
        .select("id", "first.linha", "first.content.*")
    )
