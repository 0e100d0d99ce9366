"""Deterministic sampling with replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bondmill.functions.draws import RowRandomGenerator
from bondmill.operators.joins import lookup_join
from bondmill.operators.ordering import Ordering, running_count


def sample_with_replacement(
    df: DataFrame, key: str, num_draws: int, seed: int | str
) -> DataFrame:
    """Sample exactly ``num_draws`` rows independently and uniformly, numbered by ``draw_no`` from 1.

    Rows are indexed consecutively by the unique column ``key``, and each draw selects an index, so
    the result does not depend on input partitioning or row order. An empty input returns an empty
    DataFrame.
    """
    indexed_df = Ordering([], [key]).add(df, _position=running_count())
    max_index = max(1, df.count())
    draws_df = df.sparkSession.range(1, num_draws + 1).select(
        col("id").alias("draw_no"),
        RowRandomGenerator(seed, "id").integer("pick", 1, max_index).alias("_position"),
    )
    sample_df = lookup_join(draws_df, indexed_df, ["_position"], how="inner")
    return sample_df.drop("_position")
