"""Running aggregates and lagged values over groups of any size.

A window processes each group in a single task. Potentially large groups are instead
range-partitioned into slices of roughly equal size. Each slice evaluates the window independently,
and its last row carries over to the next slice. Only these carry-over values, one row per
partition, are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lead,
    least,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from bondmill.operators.sizing import partitions_for
from bondmill.operators.skew import find_hot_keys
from bondmill.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over the ordered rows of a group.

    ``merge`` combines the result within a slice with the result over all preceding slices.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    includes_current: bool = True

    def over(self, window: WindowSpec) -> Column:
        frame_end = Window.currentRow if self.includes_current else -1
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda current, prior: coalesce(current + prior, current, prior)
    )


def running_count() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within each group."""
    return running_sum(lit(1))


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def previous_row(*columns: str) -> RunningAggregate:
    """Return an aggregate for the previous row's ``columns`` as a struct; null on a group's first row."""
    return RunningAggregate(struct(*columns), last, coalesce, includes_current=False)


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``groups`` and sorted ascending by ``order``.

    ``order`` must be unique within a group. ``sliced=False`` uses a plain window, for groups that
    are known to be small.
    """

    groups: Sequence[str]
    order: Sequence[str]
    sliced: bool = True

    def add(self, df: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add a column to ``df`` for each running aggregate."""
        if not self.sliced:
            return self._within(df, self.groups, columns)
        num_partitions = partitions_for(df)
        sliced_df = (
            df.repartitionByRange(num_partitions, *self.groups, *self.order).withColumn(
                "_slice", spark_partition_id()
            )
            # The window's own hash partitioning would put several slices in one task.
            .repartitionById(num_partitions, "_slice")
        )
        # Range boundaries are sampled, so materialize to give both downstream plans the same slices.
        partial_df = materialize(
            self._within(sliced_df, ["_slice", *self.groups], columns)
        )
        partial_df = partial_df.withColumn("_group", struct(*self.groups))
        joined_df = partial_df.join(
            broadcast(self._handovers(partial_df, columns)),
            ["_slice", "_group"],
            "left",
        )
        merged_cols = {
            name: agg.merge(col(name), col("_before")[name])
            for name, agg in columns.items()
        }
        return joined_df.withColumns(merged_cols).drop("_slice", "_group", "_before")

    def _within(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        columns: dict[str, RunningAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return df.withColumns({name: agg.over(window) for name, agg in columns.items()})

    def _handovers(
        self, partial_df: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Return each slice's carry-over aggregates for the one group that may start in an earlier slice."""
        carry_cols = [
            (col(name) if agg.includes_current else agg.value).alias(name)
            for name, agg in columns.items()
        ]
        sort_key = struct(*self.groups, *self.order)
        last_rows_df = partial_df.groupBy("_slice").agg(
            max_by(struct("_group", *carry_cols), sort_key).alias("_end")
        )
        cumulative_window = Window.partitionBy("_end._group").orderBy("_slice")
        cumulative_cols = [
            agg.aggregate(col("_end")[name]).over(cumulative_window).alias(name)
            for name, agg in columns.items()
        ]
        return last_rows_df.select(
            lead("_slice").over(Window.orderBy("_slice")).alias("_slice"),
            "_end._group",
            struct(*cumulative_cols).alias("_before"),
        )


def split_by_group_size(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> list[tuple[DataFrame, Ordering]]:
    """Split ``df`` into regular and hot groups, pairing each part with the cheapest safe ordering.

    Groups stay intact, and only hot groups incur the cost of range partitioning.
    """
    hot_keys = find_hot_keys(df, group_cols)
    unsliced = Ordering(group_cols, order_by, sliced=False)
    sliced = Ordering(group_cols, order_by)
    if not hot_keys:
        return [(df, unsliced)]
    return [
        (df.filter(~hot_keys.matches), unsliced),
        (df.filter(hot_keys.matches), sliced),
    ]
