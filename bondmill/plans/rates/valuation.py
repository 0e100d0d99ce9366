"""Contributions compounded with interest or adjusted for inflation.

Compounding is done once per calendar month, never per contract, so the window functions here
process one row per month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, product

from bondmill.functions.categories import has_status
from bondmill.functions.dates import month_start, calendar_months_between
from bondmill.functions.interest import growth_factor, monthly_factor
from bondmill.model import ACTIVE, MONEY_TOTAL
from bondmill.operators.spans import months_since
from bondmill.plans.rates.series import get_monthly_rates
from bondmill.plans.warehouse.kpi import compute_monthly_totals
from bondmill.sources.rate_answers import CDI, IPCA


def adjust_contributions_for_inflation(
    contracts: DataFrame, ipca: DataFrame, as_of: date
) -> DataFrame:
    """Return the monthly KPI through the month of ``as_of``, adjusted to that month's prices.

    A month without a published rate is treated as having zero inflation.
    """
    totals = compute_monthly_totals(contracts).withColumn("has_contracts", lit(True))
    later_months = Window.orderBy(desc("mes")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_inflation = product(growth_factor(col(IPCA.column))).over(later_months)
    return (
        totals.join(get_monthly_rates(ipca, IPCA), "mes", "full")
        .filter(col("mes") <= as_of)
        .withColumn("price_factor", coalesce(cumulative_inflation, lit(1.0)))
        .filter("has_contracts")
        .select("mes", "total_mensal", "price_factor")
        .withColumn("total_real", col("total_mensal") * col("price_factor"))
    )


def compute_accrued_balances(
    contracts: DataFrame, cdi: DataFrame, as_of: date
) -> DataFrame:
    """Compute each active contract's total paid and accrued balance through the month of ``as_of``.

    Contributions are paid at the start of every month, and the balance accrues that month's CDI.
    No interest accrues in a month without a rate.
    """
    active_contracts = contracts.filter(
        has_status(ACTIVE)
        & col("valor_mensal").isNotNull()
        & (col("data_inicio") <= as_of)
    )
    months = months_since([contracts.select("data_inicio")], as_of)
    latest_first = Window.orderBy(desc("mes"))
    factor = coalesce(monthly_factor(col(CDI.column)), lit(1.0))
    # growth is the future value of 1 paid in a month; unit_balance, of 1 paid monthly from then on.
    unit_balances = (
        months.join(get_monthly_rates(cdi, CDI), "mes", "left")
        .withColumn("growth", product(factor).over(latest_first))
        .select(
            "mes",
            (calendar_months_between("mes", lit(as_of)) + 1).alias("months_paid"),
            F.sum("growth").over(latest_first).alias("unit_balance"),
        )
    )
    return (
        active_contracts.withColumn("mes", month_start("data_inicio"))
        .join(broadcast(unit_balances), "mes")
        .select(
            "id",
            "months_paid",
            (col("valor_mensal") * col("months_paid"))
            .cast(MONEY_TOTAL)
            .alias("paid_total"),
            (col("valor_mensal") * col("unit_balance")).alias("balance"),
        )
    )
