"""Monitor the volume and data quality of incoming feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, datediff, explode
from pyspark.sql.streaming import DataStreamWriter

from bondmill.functions.dates import date_range, parse_iso_date
from bondmill.model import ENTITIES
from bondmill.operators.frames import union_all
from bondmill.sources.store import Release, TableStore
from bondmill.streaming.sink import write_batches

FEED_HEALTH = "live_feed_health"
WINDOW_DAYS = 7
LATE_AFTER_DAYS = 30

_COUNT_COLUMNS = ("records", "null_ids", "bad_dates", "late_records")


def monitor_feeds(
    store: TableStore,
    customers: DataFrame,
    contracts: DataFrame,
    prizes: DataFrame,
    redemptions: DataFrame,
) -> DataStreamWriter:
    """Maintain counts of records, null ids, invalid dates and late records per feed and 7-day sliding window.

    The streaming state holds one row per feed and day. Windows are rolled up from those daily counts,
    which avoids duplicating every record into its seven windows.
    """
    records = union_all(
        feed.select(
            entity.label,
            "id",
            parse_iso_date(entity.date).alias("dated"),
            col("enviado_em").cast("date").alias("day"),
        )
        for entity, feed in zip(ENTITIES, (customers, contracts, prizes, redemptions))
    )
    days = records.groupBy("entity", "day").agg(
        count("*").alias("records"),
        count_if(col("id").isNull()).alias("null_ids"),
        count_if(col("dated").isNull()).alias("bad_dates"),
        count_if(datediff("day", "dated") > LATE_AFTER_DAYS).alias("late_records"),
    )
    return write_batches(days, store, FEED_HEALTH, _write_weekly_counts, "complete")


def _write_weekly_counts(release: Release, days: DataFrame) -> None:
    window_starts = date_range(date_sub("day", WINDOW_DAYS - 1), col("day"))
    by_window = days.withColumn("window_start", explode(window_starts)).groupBy(
        "entity", "window_start"
    )
    release.replace(
        FEED_HEALTH,
        by_window.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS)),
    )
