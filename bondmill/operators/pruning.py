"""Pushdown filters that limit a large table scan to the ranges a small batch can match."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

_RANGE_BUCKETS = 32


def build_range_filter(batch_df: DataFrame, column: str, radius: int = 0) -> Column:
    """Build a predicate covering all values within ``radius`` of the batch's integer ``column`` values.

    The predicate may also match other values. It consists of a few ranges, which Parquet checks
    against row group and page statistics. An outlier, such as an unusually old value, gets its own
    range so it does not widen the others.
    """
    value = col(column)
    min_value, max_value = batch_df.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        return lit(False)
    bucket = expr(f"`{column}` DIV {(max_value - min_value) // _RANGE_BUCKETS + 1}")
    ranges = (
        batch_df.dropna(subset=[column])
        .groupBy(bucket)
        .agg(F.min(value), F.max(value))
        .collect()
    )
    return reduce(
        or_,
        (
            value.between(lower - radius, upper + radius)
            for _, lower, upper in sorted(ranges)
        ),
    )
