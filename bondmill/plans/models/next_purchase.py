"""Predict the bond type that a returning customer buys next.

The model is a frequency table keyed by purchase context: the previous bond type and each type's count
deficit relative to the customer's most purchased type so far. It predicts the most frequent type among
other purchases with the same context. There are fewer than 200 contexts, regardless of input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    struct,
    upper,
)

from bondmill.model import BOND_TYPES
from bondmill.operators.dedup import last_per_key
from bondmill.operators.frames import union_all
from bondmill.operators.ordering import (
    previous_row,
    running_count,
    running_sum,
    split_by_group_size,
)
from bondmill.sources.scratch import materialize

_TYPES = [name.upper() for name in BOND_TYPES]
# Cap on purchase count deficits; larger values add no signal.
_MAX_DEFICIT = 2


def predict_last_purchases(contracts: DataFrame) -> DataFrame:
    """Hold out each returning customer's last contract and predict its type from the remaining purchases."""
    purchases = materialize(_get_repeat_purchases(contracts))
    holdout_df = last_per_key(purchases, ["cliente_id"], ["earlier_contracts"])
    # Count all purchases and subtract the holdout set to avoid an anti-join.
    votes = union_all(
        [purchases.withColumn("vote", lit(1)), holdout_df.withColumn("vote", lit(-1))]
    )
    is_same_type = col("bought") == col("previous_type")
    mode_by_context = (
        votes.groupBy("previous_type", "deficits", "bought")
        .agg(F.sum("vote").alias("votes"))
        .filter(col("votes") > 0)
        .groupBy("previous_type", "deficits")
        .agg(
            max_by("bought", struct("votes", is_same_type, "bought")).alias(
                "usual_type"
            )
        )
    )
    return holdout_df.join(
        broadcast(mode_by_context), ["previous_type", "deficits"], "left"
    ).select(
        "cliente_id",
        "earlier_contracts",
        "previous_type",
        col("bought").alias("actual_type"),
        coalesce("usual_type", "previous_type").alias("predicted_type"),
    )


def _get_repeat_purchases(contracts: DataFrame) -> DataFrame:
    """Return every purchase after a customer's first, with its context features."""

    def type_indicator(bond_type: str) -> Column:
        return (col("bought") == bond_type).cast("int")

    purchases = (
        contracts.select(
            "cliente_id", "data_inicio", "id", upper("tipo_titulo").alias("bought")
        )
        .dropna()
        .filter(col("bought").isin(_TYPES))
    )
    running_counts = {
        bond_type: running_sum(type_indicator(bond_type)) for bond_type in _TYPES
    }
    purchase_history = union_all(
        ordering.add(
            split_df,
            position=running_count(),
            previous=previous_row("bought"),
            **running_counts,
        )
        for split_df, ordering in split_by_group_size(
            purchases, ["cliente_id"], ["data_inicio", "id"]
        )
    )
    prior_counts = [col(bond_type) - type_indicator(bond_type) for bond_type in _TYPES]
    deficits = [
        least(greatest(*prior_counts) - count, lit(_MAX_DEFICIT))
        for count in prior_counts
    ]
    return purchase_history.filter(col("position") > 1).select(
        "cliente_id",
        (col("position") - 1).alias("earlier_contracts"),
        col("previous.bought").alias("previous_type"),
        array(*deficits).alias("deficits"),
        "bought",
    )
