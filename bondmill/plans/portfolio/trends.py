"""Time-series analyses of the portfolio.

Each analysis first aggregates the fact tables to one row per group and day or month, so window
partition sizes are bounded by the date range rather than by the size of the tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    product,
    row_number,
    sequence,
    unix_date,
    when,
    year,
)

from bondmill.functions.categories import has_status, upper_cased
from bondmill.functions.dates import month_start, calendar_months_between, month_range
from bondmill.functions.money import amount_or_zero, safe_divide, sum_amount_or_zero
from bondmill.model import CANCELLED, MONEY_TOTAL, PRIZES
from bondmill.operators.frames import union_all
from bondmill.operators.spans import months_since
from bondmill.plans.relations import union_payouts, with_customer, with_first_redemption
from bondmill.sources.scratch import materialize


def compute_cash_flow(
    contracts: DataFrame, prizes: DataFrame, redemptions: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly cash flow through ``as_of``: contributions from in-force contracts minus all payouts.

    A contract is in force from its start month up to, but excluding, the month of its first
    redemption. Cancelled contracts have no end date, so their contributions are excluded.
    """
    payouts = union_payouts(prizes, redemptions)
    is_prize = col("entity") == PRIZES.name
    monthly_payouts = payouts.groupBy(month_start("ref_date").alias("mes")).agg(
        F.sum(when(is_prize, col("valor"))).alias("prize_total"),
        F.sum(when(~is_prize, col("valor"))).alias("redeemed_total"),
    )
    months = months_since(
        [contracts.select("data_inicio"), payouts.select("ref_date")], as_of
    )
    running_window = Window.orderBy("mes")
    net_flow = col("contributions") - col("prize_total") - col("redeemed_total")
    return (
        months.join(
            _net_contract_changes_by_month(contracts, redemptions), "mes", "left"
        )
        .join(monthly_payouts, "mes", "left")
        .select(
            "mes",
            coalesce(F.sum("count_change").over(running_window), lit(0)).alias(
                "in_force"
            ),
            amount_or_zero(F.sum("value_change").over(running_window)).alias(
                "contributions"
            ),
            amount_or_zero("prize_total").alias("prize_total"),
            amount_or_zero("redeemed_total").alias("redeemed_total"),
        )
        .withColumn("net_flow", net_flow.cast(MONEY_TOTAL))
        .withColumn(
            "running_net", F.sum("net_flow").over(running_window).cast(MONEY_TOTAL)
        )
    )


def _net_contract_changes_by_month(
    contracts: DataFrame, redemptions: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum contract start (+1) and end (-1) events per month, avoiding a row per contract and month."""
    start_month = month_start("data_inicio")
    end_month = month_start("first_redemption")
    sign = col("sign")
    return (
        with_first_redemption(contracts.filter(~has_status(CANCELLED)), redemptions)
        .filter(end_month.isNull() | (end_month > start_month))
        .withColumn("sign", explode(lit([1, -1])))
        .withColumn("mes", when(sign > 0, start_month).otherwise(end_month))
        .dropna(subset=["mes", *group_cols])
        .groupBy(*group_cols, "mes")
        .agg(
            F.sum(sign).alias("count_change"),
            F.sum(sign * col("valor_mensal")).alias("value_change"),
        )
    )


def compute_customer_movement(
    contracts: DataFrame, redemptions: DataFrame, as_of: date
) -> DataFrame:
    """Count new, reactivated, churned and active customers per month through ``as_of``.

    A customer is active while any of their contracts is in force, as defined in ``compute_cash_flow``.
    """
    window = Window.partitionBy("cliente_id").orderBy("mes")
    in_force_count = col("held")
    count_change = col("count_change")
    is_first = col("is_first")
    monthly_movement = (
        _net_contract_changes_by_month(contracts, redemptions, "cliente_id")
        .filter(count_change != 0)
        .withColumns(
            {
                "held": F.sum(count_change).over(window),
                "is_first": row_number().over(window) == 1,
            }
        )
        .groupBy("mes")
        .agg(
            count_if(is_first).alias("won"),
            count_if(~is_first & (in_force_count == count_change)).alias("won_back"),
            count_if(in_force_count == 0).alias("lost"),
        )
    )
    net_change = col("won") + col("won_back") - col("lost")
    return (
        months_since([contracts.select("data_inicio")], as_of)
        .join(monthly_movement, "mes", "left")
        .fillna(0)
        .withColumn("active", F.sum(net_change).over(Window.orderBy("mes")))
    )


def compute_growth_by_bond_type(contracts: DataFrame) -> DataFrame:
    """Compute the monthly contribution KPI per bond type, with YTD totals and MoM and YoY ratios."""
    totals = materialize(
        contracts.dropna(subset=["data_inicio"])
        .groupBy(upper_cased("tipo_titulo"), month_start("data_inicio").alias("mes"))
        .agg(F.sum("valor_mensal").alias("total_mensal"))
    )
    months = totals.agg(month_range(F.min("mes"), F.max("mes"))).scalar()
    bond_types = totals.select("tipo_titulo").distinct().withColumn("span", months)
    month_spine = bond_types.select("tipo_titulo", explode("span").alias("mes"))
    amount = col("total_mensal")
    bond_type_window = Window.partitionBy("tipo_titulo").orderBy("mes")
    ytd_window = Window.partitionBy("tipo_titulo", year("mes")).orderBy("mes")
    return (
        union_all([totals, month_spine])
        .groupBy("tipo_titulo", "mes")
        .agg(sum_amount_or_zero(amount).alias("total_mensal"))
        .select(
            "*",
            F.sum(amount).over(ytd_window).cast(MONEY_TOTAL).alias("year_to_date"),
            safe_divide(amount, lag(amount, 1).over(bond_type_window)).alias(
                "month_ratio"
            ),
            safe_divide(amount, lag(amount, 12).over(bond_type_window)).alias(
                "year_ratio"
            ),
        )
    )


def compute_rolling_payouts(
    customers: DataFrame,
    contracts: DataFrame,
    prizes: DataFrame,
    redemptions: DataFrame,
    window_days: int = 30,
) -> DataFrame:
    """Compute daily payouts per state, with rolling totals and distinct contract counts.

    Each payout date opens an interval that ends at the contract's next payout date or after
    ``window_days``, whichever comes first. A contract's intervals never overlap, so a running sum
    of start (+1) and end (-1) events gives the exact distinct count.
    """
    ref_date = col("ref_date")
    next_payout_date = lead(ref_date).over(
        Window.partitionBy("contrato_id").orderBy(ref_date)
    )
    states = with_customer(
        contracts.select("id", "cliente_id"), customers, upper_cased("estado")
    )
    daily_by_contract = (
        union_payouts(prizes, redemptions)
        .dropna(subset=["ref_date"])
        .groupBy("contrato_id", ref_date)
        .agg(count("*").alias("payments"), F.sum("valor").alias("valor"))
        .withColumn(
            "span_end", least(next_payout_date, date_add(ref_date, window_days))
        )
        .join(
            states.select(col("id").alias("contrato_id"), "estado"),
            "contrato_id",
            "left",
        )
    )
    is_start = col("step") > 0
    daily_by_state = (
        daily_by_contract.withColumn("step", explode(lit([1, -1])))
        .groupBy(
            "estado",
            when(is_start, ref_date).otherwise(col("span_end")).alias("ref_date"),
        )
        .agg(
            F.sum(when(is_start, col("payments"))).alias("payments"),
            sum_amount_or_zero(when(is_start, col("valor"))).alias("day_total"),
            F.sum(when(col("contrato_id").isNull(), 0).otherwise(col("step"))).alias(
                "step"
            ),
        )
    )
    running_window = Window.partitionBy("estado").orderBy(unix_date(ref_date))
    trailing_total = F.sum("day_total").over(
        running_window.rangeBetween(1 - window_days, 0)
    )
    return (
        daily_by_state.withColumn(
            f"total_{window_days}d", trailing_total.cast(MONEY_TOTAL)
        )
        .withColumn(f"contracts_{window_days}d", F.sum("step").over(running_window))
        .dropna(subset=["payments"])
        .drop("step")
    )


def compute_cohort_curves(
    contracts: DataFrame, redemptions: DataFrame, as_of: date
) -> DataFrame:
    """Compute the cumulative redemption rate per start-month cohort and age in months."""
    end_date = col("first_redemption")
    age = when(
        end_date.isNotNull(),
        greatest(calendar_months_between("data_inicio", end_date), lit(0)),
    )
    redemption_counts = (
        with_first_redemption(contracts, redemptions)
        .groupBy(month_start("data_inicio").alias("cohort"), age.alias("age_months"))
        .agg(count("*").alias("redeemed"))
    )
    cohort_age_spine = (
        contracts.groupBy(month_start("data_inicio").alias("cohort"))
        .agg(count("*").alias("contratos"))
        .filter(col("cohort") <= as_of)
        .withColumn(
            "age_months",
            explode(sequence(lit(0), calendar_months_between("cohort", lit(as_of)))),
        )
    )
    running_window = Window.partitionBy("cohort").orderBy("age_months")
    return (
        cohort_age_spine.join(redemption_counts, ["cohort", "age_months"], "left")
        .fillna(0, subset=["redeemed"])
        .withColumn("redeemed_so_far", F.sum("redeemed").over(running_window))
        .withColumn(
            "taxa_resgate", safe_divide(col("redeemed_so_far"), col("contratos"))
        )
    )


def compute_survival_curves(
    contracts: DataFrame, redemptions: DataFrame, as_of: date
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of contract survival per bond type.

    Contracts not redeemed by ``as_of`` are right-censored at that date. Cancelled contracts are excluded.
    """
    start_date = col("data_inicio")
    redemption_date = col("data_resgate")
    eligible = contracts.filter((start_date <= as_of) & ~has_status(CANCELLED))
    events = (
        redemptions.filter(redemption_date <= as_of)
        .select("contrato_id", redemption_date)
        .distinct()
    )
    lifetimes = (
        eligible.join(
            events,
            (col("id") == col("contrato_id")) & (redemption_date >= start_date),
            "left",
        )
        .groupBy("id", start_date, "tipo_titulo")
        .agg(F.min(redemption_date).alias("ended"))
    )
    duration = datediff(coalesce("ended", lit(as_of)), start_date)
    duration_counts = lifetimes.groupBy(
        upper_cased("tipo_titulo"), duration.alias("duration_days")
    ).agg(count("*").alias("leaving"), count("ended").alias("redeemed"))
    bond_type_window = Window.partitionBy("tipo_titulo")
    at_risk = F.sum("leaving").over(bond_type_window.orderBy(desc("duration_days")))
    conditional_survival = 1 - safe_divide(col("redeemed"), col("at_risk"))
    return (
        duration_counts.select(
            "tipo_titulo", "duration_days", at_risk.alias("at_risk"), "redeemed"
        )
        .filter(col("redeemed") > 0)
        .withColumn(
            "survival",
            product(conditional_survival).over(
                bond_type_window.orderBy("duration_days")
            ),
        )
    )
