"""Many-to-one joins that adapt to the size of either side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct

from bondmill.operators.sizing import fits_broadcast
from bondmill.operators.skew import find_hot_keys


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    A small lookup table is broadcast. Otherwise only its rows for a bounded number of hot keys are
    broadcast, so those keys join without a shuffle while the rest use a shuffle join.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    if fits_broadcast(df.select(keys)):
        return df.join(prefilter_by_keys(lookup_df, df, keys), keys, how)
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df.join(lookup_df, keys, how)
    if df.select(keys).dtypes != lookup_df.select(keys).dtypes:
        raise TypeError(
            f"The key columns {keys} must have the same types on both sides"
        )
    hot_df = df.filter(hot_keys.matches).join(
        broadcast(lookup_df.filter(hot_keys.matches)), keys, how
    )
    return df.filter(~hot_keys.matches).join(lookup_df, keys, how).union(hot_df)


def prefilter_by_keys(
    lookup_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large ``lookup_df`` to the keys of a small ``df``; otherwise return it unchanged.

    The broadcast semi join lets a small delivery join to a large table without shuffling that table.
    """
    keys_df = df.select(*keys)
    if fits_broadcast(lookup_df) or not fits_broadcast(keys_df):
        return lookup_df
    return lookup_df.join(broadcast(keys_df.distinct()), list(keys), "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``lookup_df``. Expects one row per key in ``df``."""
    return df.join(
        prefilter_by_keys(lookup_df.select(*keys), df, keys), list(keys), "left_anti"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two aggregates on their grouping columns, treating null keys as equal."""

    def pack_join_keys(df: DataFrame) -> DataFrame:
        return df.withColumn("_group", struct(*keys)).drop(*keys)

    return (
        pack_join_keys(left)
        .join(pack_join_keys(right), "_group", how)
        .select("_group.*", "*")
        .drop("_group")
    )
