"""Approximate distinct counts, quantiles and heavy hitters with bounded error."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    year,
)

from bondmill.functions.categories import upper_cased
from bondmill.functions.dates import month_label, month_start
from bondmill.functions.money import safe_divide
from bondmill.model import Entity
from bondmill.operators.frames import union_all
from bondmill.plans.relations import union_payouts

# 2^14 HyperLogLog buckets: a standard error of 0.8% in at most 16 kB.
HLL_BITS = 14
# Rank error of at most 0.05%.
QUANTILE_ACCURACY = 2_000
# Count error of at most 3.5 / FREQUENT_ITEM_COUNTERS of the total row count.
FREQUENT_ITEM_COUNTERS = 10_000


def buyer_sketches(contracts: DataFrame) -> DataFrame:
    """Count contracts and build an HLL sketch of customer ids per bond type and start month."""
    return (
        contracts.dropna(subset=["cliente_id", "data_inicio"])
        .groupBy(upper_cased("tipo_titulo"), month_start("data_inicio").alias("mes"))
        .agg(
            count("*").alias("contratos"),
            hll_sketch_agg("cliente_id", HLL_BITS).alias("sketch"),
        )
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate distinct buyers per month, per year and overall."""
    periods = array(month_label("mes"), date_format("mes", "yyyy"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("tipo_titulo", "period")
        .agg(
            F.sum("contratos").alias("contratos"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )


def estimate_payout_quantiles(
    prizes: DataFrame,
    redemptions: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of the amount per payout type and year."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        union_payouts(prizes, redemptions)
        .dropna(subset=["valor"])
        .groupBy("entity", year("ref_date").alias("ano"))
        .agg(
            count("*").alias("payments"),
            lit(list(percentiles)).alias("pct"),
            percentile_approx("valor", probabilities, QUANTILE_ACCURACY).alias(
                "amount"
            ),
        )
        .select("entity", "ano", "payments", inline(arrays_zip("pct", "amount")))
        .select("entity", "ano", "pct", "payments", "amount")
    )


def find_frequent_parent_ids(
    facts: Mapping[Entity, DataFrame], min_share: float = 0.005
) -> DataFrame:
    """Return the parent ids found in at least ``min_share`` of a fact table's rows, with estimated counts.

    The threshold is lowered by the sketch's error bound to avoid false negatives, so ids just below
    ``min_share`` may also be returned.
    """
    threshold = min_share - 3.5 / FREQUENT_ITEM_COUNTERS
    if threshold * FREQUENT_ITEM_COUNTERS < 1:
        raise ValueError(f"A share of {min_share} is within the sketch's error")
    top_k = expr(
        f"approx_top_k(parent_id, {math.ceil(1 / threshold)}, {FREQUENT_ITEM_COUNTERS})"
    )
    return union_all(
        df.select(entity.parent_id)
        .dropna()
        .agg(top_k.alias("top"), count("*").alias("total_rows"))
        .select(
            entity.label, inline("top").alias("parent_id", "row_estimate"), "total_rows"
        )
        .filter(col("row_estimate") >= col("total_rows") * threshold)
        for entity, df in facts.items()
    )


def estimate_cumulative_redemption_rate(
    contracts: DataFrame, redemptions: DataFrame
) -> DataFrame:
    """Return cumulative counts of started and (estimated) redeemed contracts per month, and their ratio.

    The window only has to merge one sketch per month.
    """
    monthly_starts = contracts.groupBy(month_start("data_inicio").alias("mes")).count()
    redemption_sketches = redemptions.groupBy(
        month_start("data_resgate").alias("mes")
    ).agg(hll_sketch_agg("contrato_id", HLL_BITS).alias("sketch"))
    cumulative_window = Window.orderBy("mes")
    return (
        monthly_starts.join(redemption_sketches, "mes", "full")
        .dropna(subset=["mes"])
        .select(
            "mes",
            F.sum("count").over(cumulative_window).alias("contratos"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "redeemed"
            ),
        )
        .fillna(0)
        .withColumn(
            "taxa_resgate",
            coalesce(safe_divide(col("redeemed"), col("contratos")), lit(0.0)),
        )
    )
