"""Audits of business rules that the warehouse's keys cannot enforce."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    inline,
    least,
    lit,
    log,
    struct,
    when,
)

from bondmill.functions.categories import age_band, has_status
from bondmill.functions.money import safe_divide, sum_amount
from bondmill.model import CANCELLED, PRIZES, REDEEMED
from bondmill.operators.frames import union_all
from bondmill.operators.ordering import previous_row, split_by_group_size
from bondmill.plans.relations import union_payouts, with_contract, with_first_redemption
from bondmill.sources.scratch import materialize


def validate_age_bands(customers: DataFrame) -> DataFrame:
    """Derive each customer's age band from their age and compare it with the declared band."""
    declared = col("faixa_etaria")
    derived = col("derived_band")
    check_result = (
        when(derived.isNull(), "no_age")
        .when(declared.isNull(), "no_band")
        .when(declared == derived, "ok")
        .otherwise("differs")
    )
    with_age_band = customers.withColumn("derived_band", age_band(col("idade")))
    return with_age_band.select("id", "idade", derived, check_result.alias("verdict"))


def find_status_mismatches(contracts: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Find contracts marked as redeemed that have no redemption record, and vice versa."""
    redemption_totals = redemptions.groupBy("contrato_id").agg(
        count("*").alias("redemptions"), sum_amount("valor").alias("redeemed_total")
    )
    has_redeemed_status = has_status(REDEEMED)
    return (
        contracts.withColumnRenamed("id", "contrato_id")
        .join(redemption_totals, "contrato_id", "left")
        .filter(has_redeemed_status != col("redemptions").isNotNull())
        .select(
            "contrato_id",
            "status",
            when(has_redeemed_status, "no_redemption")
            .otherwise("not_marked")
            .alias("problem"),
            coalesce("redemptions", lit(0)).alias("redemptions"),
            "redeemed_total",
        )
    )


def find_payout_timeline_violations(
    contracts: DataFrame, prizes: DataFrame, redemptions: DataFrame
) -> DataFrame:
    """Find payouts dated before their contract's start and prizes dated after its first redemption."""
    payout_date = col("ref_date")
    start_date = col("data_inicio")
    end_date = col("first_redemption")

    def build_check(
        violation_type: str, limit_date: Column, days_past_limit: Column
    ) -> Column:
        return struct(
            lit(violation_type).alias("problem"),
            limit_date.alias("limit_date"),
            days_past_limit.alias("days_off"),
        )

    checks = array(
        build_check("before_start", start_date, datediff(start_date, payout_date)),
        build_check(
            "after_redemption",
            end_date,
            when(col("entity") == PRIZES.name, datediff(payout_date, end_date)),
        ),
    )
    # Materialize because the lookup join scans this table twice when keys are skewed.
    contract_periods = materialize(
        with_first_redemption(contracts.select("id", start_date), redemptions)
    )
    return (
        with_contract(
            union_payouts(prizes, redemptions), contract_periods, start_date, end_date
        )
        .select("entity", "id", "contrato_id", payout_date, inline(checks))
        .filter(col("days_off") > 0)
        .select(
            "entity",
            "id",
            "problem",
            "contrato_id",
            "ref_date",
            "limit_date",
            "days_off",
        )
    )


def find_duplicate_payouts(
    prizes: DataFrame, redemptions: DataFrame, max_gap_days: int = 3
) -> DataFrame:
    """Find payouts within ``max_gap_days`` of the previous one with the same type, contract and amount."""
    payouts = union_payouts(prizes, redemptions).dropna()
    splits = split_by_group_size(
        payouts, ["contrato_id", "valor", "entity"], ["ref_date", "id"]
    )
    with_previous = union_all(
        ordering.add(split_df, previous=previous_row("id", "ref_date"))
        for split_df, ordering in splits
    )
    return with_previous.select(
        "entity",
        "id",
        "contrato_id",
        "valor",
        col("previous.id").alias("previous_id"),
        datediff("ref_date", "previous.ref_date").alias("gap_days"),
    ).filter(col("gap_days") <= max_gap_days)


def find_prize_outliers(
    contracts: DataFrame,
    prizes: DataFrame,
    redemptions: DataFrame,
    as_of: date,
    significance_level: float = 0.01,
) -> DataFrame:
    """Find contracts with significantly more prizes by ``as_of`` than expected under fair draws.

    Under fair draws, a contract's expected prize count is proportional to its exposure: the days from
    its start to its first redemption. A closed contract with an unknown end date is treated as active
    through ``as_of``, but is excluded from the prize rate estimate to avoid biasing it downward.

    ``surprise`` is the negative log of the Chernoff bound on the probability of at least that many
    prizes. The threshold is Bonferroni-corrected for the number of contracts, so the probability of
    any false positive in a fair portfolio is at most ``significance_level``.
    """
    prize_counts = (
        prizes.filter(col("data_premio") <= as_of)
        .groupBy("contrato_id")
        .agg(count("*").alias("prizes"))
    )
    end_date = when(
        col("first_redemption") >= col("data_inicio"), col("first_redemption")
    )
    exposures = materialize(
        with_first_redemption(
            contracts.filter(col("data_inicio") <= as_of), redemptions
        )
        .select(
            col("id").alias("contrato_id"),
            (datediff(least(end_date, lit(as_of)), "data_inicio") + 1).alias("days"),
            (end_date.isNotNull() | ~has_status(REDEEMED, CANCELLED)).alias("is_timed"),
        )
        .join(prize_counts, "contrato_id", "left")
    )
    known_exposure_sums = (
        F.sum(when(col("is_timed"), col(name))) for name in ("prizes", "days")
    )
    contract_count, daily_prize_rate = exposures.agg(
        count("*"), safe_divide(*known_exposure_sums)
    ).first()
    observed = col("prizes")
    expected = col("days") * (daily_prize_rate or 0.0)
    outlier_score = (
        observed * log(safe_divide(observed, expected)) - observed + expected
    )
    return exposures.filter(
        (observed > expected)
        & (outlier_score > math.log(max(contract_count, 1) / significance_level))
    ).select(
        "contrato_id",
        observed,
        expected.alias("expected_prizes"),
        outlier_score.alias("surprise"),
    )
