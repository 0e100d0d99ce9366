"""Customer-level portfolio analyses: holdings, prize winners and repurchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    quarter,
    row_number,
    struct,
    unix_date,
    when,
    year,
)

from bondmill.functions.categories import has_status, upper_cased
from bondmill.functions.money import amount_or_zero, safe_divide, sum_amount
from bondmill.model import ACTIVE, CANCELLED, MONEY_TOTAL, REDEEMED
from bondmill.operators.frames import union_all
from bondmill.operators.joins import null_safe_join, lookup_join
from bondmill.operators.ordering import Ordering, running_count, running_sum
from bondmill.operators.quantiles import exact_quantiles
from bondmill.plans.relations import with_contract
from bondmill.sources.scratch import materialize


def build_status_matrix(contracts: DataFrame, customers: DataFrame) -> DataFrame:
    """Count contracts (pivoted by status) and distinct customers per state and start quarter."""
    statuses = (ACTIVE, REDEEMED, CANCELLED)
    status_conditions = {status.lower(): has_status(status) for status in statuses}
    status_conditions["other_status"] = ~has_status(*statuses)
    # Pre-aggregate to one row per customer and quarter to avoid join skew and a distinct count.
    quarterly_counts = contracts.groupBy(
        "cliente_id",
        year("data_inicio").alias("ano"),
        quarter("data_inicio").alias("trimestre"),
    ).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in status_conditions.items()
        )
    )
    customer_states = customers.select(
        col("id").alias("cliente_id"), upper_cased("estado")
    )
    return (
        quarterly_counts.join(customer_states, "cliente_id", "left")
        .groupBy("estado", "ano", "trimestre")
        .agg(
            *(F.sum(name).alias(name) for name in status_conditions),
            count("cliente_id").alias("customers"),
        )
    )


def rank_top_winners(
    prizes: DataFrame, contracts: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` customers by total prize amount for each state and year.

    Spark applies the rank limit within each task before the shuffle, so even for a large state
    only each task's top rows reach the window.
    """
    prize_totals = (
        prizes.dropna(subset=["data_premio", "valor"])
        .groupBy(col("contrato_id").alias("id"), year("data_premio").alias("ano"))
        .agg(count("*").alias("prizes"), F.sum("valor").alias("valor"))
        .join(contracts, "id")
        .groupBy("cliente_id", "ano")
        .agg(F.sum("prizes").alias("prizes"), sum_amount("valor").alias("prize_total"))
    )
    customer_details = customers.select(
        col("id").alias("cliente_id"), upper_cased("estado"), "nome"
    )
    rank_window = Window.partitionBy("estado", "ano").orderBy(
        desc("prize_total"), "cliente_id"
    )
    return (
        prize_totals.join(customer_details, "cliente_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("estado", "ano", "place", "cliente_id", "nome", "prizes", "prize_total")
    )


def sum_active_contributions(contracts: DataFrame) -> DataFrame:
    """Sum the positive contributions of active contracts per ``cliente_id`` as ``active_total``."""
    return (
        contracts.filter(has_status(ACTIVE) & (col("valor_mensal") > 0))
        .dropna(subset=["cliente_id"])
        .groupBy("cliente_id")
        .agg(sum_amount("valor_mensal").alias("active_total"))
    )


def compute_concentration(contracts: DataFrame) -> DataFrame:
    """Rank customers by active contributions, descending, with their cumulative share of the total."""
    totals = sum_active_contributions(contracts).withColumn(
        "descending", -col("active_total")
    )
    ranked = Ordering([], ["descending", "cliente_id"]).add(
        totals, place=running_count(), running_total=running_sum(col("active_total"))
    )
    grand_total = ranked.agg(F.sum("active_total")).scalar()
    return ranked.select(
        "cliente_id",
        "active_total",
        "place",
        col("running_total").cast(MONEY_TOTAL),
        safe_divide(col("running_total"), grand_total).alias("running_share"),
    )


def compute_income_commitment(customers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Summarize the ratio of active contributions to income by state and declared age band."""
    group_cols = ["estado", "faixa_etaria"]
    contribution = col("active_total")
    income = col("renda_mensal")
    commitments = materialize(
        customers.filter(income > 0)
        .join(sum_active_contributions(contracts), col("id") == col("cliente_id"))
        .select(
            upper_cased("estado"),
            "faixa_etaria",
            safe_divide(contribution, income).alias("commitment"),
            (contribution > income).alias("is_over"),
        )
    )
    counts = commitments.groupBy(*group_cols).agg(
        count("*").alias("customers"), count_if("is_over").alias("over_income")
    )
    quantiles = {"median_commitment": 0.5, "p90_commitment": 0.9}
    return null_safe_join(
        counts,
        exact_quantiles(commitments, group_cols, "commitment", quantiles),
        group_cols,
    )


def compute_repurchases(
    contracts: DataFrame, redemptions: DataFrame, within_days: int = 90
) -> DataFrame:
    """Summarize the customer's other contracts starting up to ``within_days`` after each dated redemption.

    Joining redemptions to contracts by customer would be quadratic for customers with many contracts.
    Instead, aggregate subsequent purchases once per customer and day, then subtract the redeemed contract.
    """
    customer_contracts = contracts.dropna(subset=["cliente_id"]).withColumn(
        "start", unix_date("data_inicio")
    )
    dated_redemptions = redemptions.select(
        "id", "contrato_id", unix_date("data_resgate").alias("day")
    ).dropna()
    redeemed = materialize(
        with_contract(
            dated_redemptions, customer_contracts, "cliente_id", "start", "valor_mensal"
        )
    )
    subsequent_purchases = _aggregate_subsequent_purchases(
        customer_contracts, redeemed, within_days
    )

    is_self_match = coalesce(
        (col("start") - col("day")).between(1, within_days), lit(False)
    )
    skip_first_day = (
        is_self_match & (col("first.day") == col("start")) & (col("first.bought") == 1)
    )
    days_to_next = when(skip_first_day, col("first.next_day")).otherwise(
        col("first.day")
    ) - col("day")
    self_match_amount = amount_or_zero(when(is_self_match, col("valor_mensal")))
    return lookup_join(redeemed, subsequent_purchases, ["cliente_id", "day"]).select(
        col("id").alias("resgate_id"),
        "cliente_id",
        (coalesce("bought", lit(0)) - is_self_match.cast("int")).alias("new_contracts"),
        (amount_or_zero("value") - self_match_amount)
        .cast(MONEY_TOTAL)
        .alias("new_total"),
        when(days_to_next <= within_days, days_to_next).alias("days_to_next"),
    )


def _aggregate_subsequent_purchases(
    contracts: DataFrame, redemptions: DataFrame, within_days: int
) -> DataFrame:
    """Aggregate subsequent purchases per customer and redemption day, windowing over daily totals."""
    purchases = contracts.select(
        "cliente_id", col("start").alias("day"), "id", "valor_mensal"
    )
    redemption_days = redemptions.select(
        "cliente_id", "day", lit(True).alias("is_asked")
    )
    daily_totals = (
        union_all([purchases.dropna(subset=["day"]), redemption_days])
        .groupBy("cliente_id", "day")
        .agg(
            count("id").alias("bought"),
            F.sum("valor_mensal").alias("value"),
            F.max("is_asked").alias("is_asked"),
        )
    )
    customer_window = Window.partitionBy("cliente_id")
    has_purchase = col("bought") > 0
    later_days_window = customer_window.orderBy(desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    lookahead_window = customer_window.orderBy("day").rangeBetween(1, within_days)
    return (
        daily_totals.withColumn(
            "next_day", F.min(when(has_purchase, col("day"))).over(later_days_window)
        )
        .select(
            "cliente_id",
            "day",
            "is_asked",
            F.sum("bought").over(lookahead_window).alias("bought"),
            F.sum("value").over(lookahead_window).alias("value"),
            F.min(when(has_purchase, struct("day", "bought", "next_day")))
            .over(lookahead_window)
            .alias("first"),
        )
        .filter(col("is_asked") & (col("bought") > 0))
    )
