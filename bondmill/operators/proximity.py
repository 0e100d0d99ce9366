"""Event counts within a time window, computed without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, when

from bondmill.operators.frames import union_all
from bondmill.operators.ordering import running_min, running_sum, split_by_group_size


def count_nearby(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    row_id: str,
    at: str,
    radius: int,
) -> DataFrame:
    """For each probe, count the events with the same key at most ``radius`` before or after it.

    Both DataFrames must have the key columns, a ``row_id`` unique within that DataFrame and an
    integer time column ``at``. Each matched probe yields one row: ``row_id``, ``matches`` and
    ``first_match``, the smallest event id.

    A range join would be quadratic for a hot key. Instead, time is bucketed into blocks as wide as
    the window, so every window spans a suffix of one block and a prefix of the next. One forward
    and one backward sweep over each block compute the results for all probes.
    """

    def build_sweep_rows(df: DataFrame, is_probe: bool) -> DataFrame:
        direction = col("direction")
        sweep_time = col(at) + direction * (radius if is_probe else 0)
        return (
            df.dropna(subset=[*keys, at])
            .withColumn("direction", explode(lit([-1, 1])))
            .select(
                *keys,
                "direction",
                (sweep_time - pmod(sweep_time, lit(2 * radius))).alias("block"),
                (sweep_time * direction).alias("progress"),
                lit(is_probe).alias("is_probe"),
                row_id,
            )
        )

    if radius <= 0:
        raise ValueError("The radius must be positive")
    is_event = ~col("is_probe")
    running_aggs = {
        "matches": running_sum(is_event.cast("int")),
        "first_match": running_min(when(is_event, col(row_id))),
    }
    combined_df = build_sweep_rows(probes, True).unionByName(
        build_sweep_rows(events, False)
    )
    # Events sort before probes with the same sweep time, making both window bounds inclusive.
    parts = split_by_group_size(
        combined_df, [*keys, "block", "direction"], ["progress", "is_probe", row_id]
    )
    cumulative_df = union_all(
        ordering.add(part_df, **running_aggs) for part_df, ordering in parts
    )
    return (
        cumulative_df.filter(col("is_probe") & (col("matches") > 0))
        .groupBy(row_id)
        .agg(
            F.sum("matches").alias("matches"), F.min("first_match").alias("first_match")
        )
    )
