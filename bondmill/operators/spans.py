"""Daily and monthly date spines, so that results include periods with no activity."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit

from bondmill.functions.dates import date_range, month_range
from bondmill.operators.frames import union_all


def days_since(
    date_dfs: Iterable[DataFrame], end_date: date, default_start: date | None = None
) -> DataFrame:
    """Return each day ``dt`` from the earliest date in the single-column ``date_dfs`` through ``end_date``."""
    days = date_range(col("first"), lit(end_date))
    return _min_date(date_dfs, default_start).select(explode(days).alias("dt"))


def months_since(
    date_dfs: Iterable[DataFrame], end_date: date, default_start: date | None = None
) -> DataFrame:
    """Return the first day ``mes`` of each month that overlaps the ``days_since`` date range."""
    months = month_range(col("first"), lit(end_date))
    return _min_date(date_dfs, default_start).select(explode(months).alias("mes"))


def _min_date(date_dfs: Iterable[DataFrame], default: date | None) -> DataFrame:
    start_date = coalesce(F.min("day"), lit(default)).alias("first")
    return union_all(df.toDF("day") for df in date_dfs).agg(start_date)
