"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects every distinct value of a group in one task. This module first uses
a quantile sketch to find a narrow interval (bracket) guaranteed to contain the quantile. A second
pass counts the values below the bracket and ranks only those inside it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from bondmill.operators.joins import lookup_join
from bondmill.operators.ordering import Ordering, running_sum
from bondmill.sources.scratch import materialize

_ACCURACY = 10_000
# Bracket half-width as a fraction of the group size: ten times the sketch's rank error.
_MARGIN = 10 / _ACCURACY
# Below this size the margin is under four rows, so the bracket covers the whole group.
_SMALL_GROUP = 4 / _MARGIN
# Above this size a bracket may contain over a million distinct values, too many for one task.
_HUGE_GROUP = 1_000_000 / (2 * _MARGIN)


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group that has a non-null value, with a column for each named quantile.

    Quantile ``q`` of ``n`` sorted values is linearly interpolated at the 0-based position
    ``q * (n - 1)``. Null keys form their own group. ``df`` is scanned twice.
    """
    values = df.select(
        struct(*group_cols).alias("group"), col(value).cast("double").alias("value")
    ).filter(col("value").isNotNull())
    bounds_df = materialize(_approx_quantile_bounds(values, list(quantiles.values())))
    # Values below a bracket are aggregated into one row with a null value, which sorts first.
    counts_df = (
        lookup_join(values, bounds_df, ["group"], how="inner")
        .select("group", "size", "value", inline("brackets"))
        .filter(col("value") <= col("high"))
        .withColumn("value", when(col("value") >= col("low"), col("value")))
        .groupBy("group", "size", "q", "value")
        .count()
    )
    has_huge_group = not bounds_df.filter(col("size") > _HUGE_GROUP).isEmpty()
    ordering = Ordering(["group", "q"], ["value"], sliced=has_huge_group)
    ranked_df = ordering.add(counts_df, through=running_sum(col("count")))
    quantile_cols = [
        _interpolate_quantile(q).alias(name) for name, q in quantiles.items()
    ]
    return (
        ranked_df.groupBy("group", "size")
        .agg(*quantile_cols)
        .select("group.*", *quantiles)
    )


def _approx_quantile_bounds(values: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    unique_quantiles = sorted(set(quantiles))
    probabilities = [
        p
        for q in unique_quantiles
        for p in (max(0.0, q - _MARGIN), min(1.0, q + _MARGIN))
    ]
    stats_df = values.groupBy("group").agg(
        count("*").alias("size"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        percentile_approx("value", probabilities, _ACCURACY).alias("edges"),
    )
    is_small_group = col("size") < _SMALL_GROUP
    brackets = [
        struct(
            lit(float(q)).alias("q"),
            when(is_small_group, col("lowest"))
            .otherwise(col("edges")[2 * i])
            .alias("low"),
            when(is_small_group, col("highest"))
            .otherwise(col("edges")[2 * i + 1])
            .alias("high"),
        )
        for i, q in enumerate(unique_quantiles)
    ]
    return stats_df.select("group", "size", array(*brackets).alias("brackets"))


def _interpolate_quantile(q: float) -> Column:
    position = (col("size") - 1) * float(q)

    def get_value_at(index: Column) -> Column:
        return F.min(when((col("q") == q) & (col("through") > index), col("value")))

    lower = get_value_at(floor(position))
    upper = get_value_at(ceil(position))
    return lower + (position - floor(position)) * (upper - lower)
