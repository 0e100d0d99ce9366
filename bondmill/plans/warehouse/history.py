"""Contract status history (SCD Type 2), built from the records sent over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, upper, when

from bondmill.functions.text import clean_text
from bondmill.operators.frames import union_all
from bondmill.operators.ordering import (
    Ordering,
    previous_row,
    running_sum,
    split_by_group_size,
)


def build_status_history(records: DataFrame) -> DataFrame:
    """Collapse each contract's consecutive same-status records, ordered by send time, into periods.

    A period is valid from the date of its first record to the start date of the next period.
    """
    events = records.select(
        "id", upper(clean_text("status")).alias("status"), "enviado_em", "linha"
    ).dropna(subset=["id", "status"])
    splits = split_by_group_size(events, ["id"], ["enviado_em", "linha"])
    return union_all(_build_status_periods(df, ordering) for df, ordering in splits)


def _build_status_periods(events: DataFrame, ordering: Ordering) -> DataFrame:
    is_period_start = ~col("before.status").eqNullSafe(col("status"))
    with_previous = ordering.add(events, before=previous_row("status"))
    with_period = ordering.add(
        with_previous, period=running_sum(is_period_start.cast("int"))
    )
    # Duplicate each period's first record into the previous period to set that period's valid_to.
    period_offsets = when(is_period_start & (col("period") > 1), lit([0, 1])).otherwise(
        lit([0])
    )
    is_original = col("back") == 0
    sent_date = col("enviado_em").cast("date")
    return (
        with_period.withColumn("back", explode(period_offsets))
        .groupBy(
            "id",
            (col("period") - col("back")).cast("int").alias("period_no"),
            when(is_original, col("status"))
            .otherwise(col("before.status"))
            .alias("status"),
        )
        .agg(
            F.min(sent_date).alias("valid_from"),
            F.max(when(~is_original, sent_date)).alias("valid_to"),
            count_if(is_original).alias("records"),
        )
    )
