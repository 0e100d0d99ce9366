"""Join the interbank rate (CDI) to contracts. Rates are broadcast to avoid shuffling contracts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    when,
)

from bondmill.functions.dates import date_range, month_start
from bondmill.functions.interest import annual_yield, monthly_rate
from bondmill.model import CONTRACTS, YIELD
from bondmill.plans.rates.series import (
    get_daily_rates,
    get_monthly_rates,
    filter_plausible_rates,
)
from bondmill.plans.warehouse.schema import YIELD_COLUMN, upgrade_tables
from bondmill.sources.rate_answers import CDI
from bondmill.sources.store import TableStore

log = logging.getLogger(__name__)


def with_start_month_rate(contracts: DataFrame, cdi: DataFrame) -> DataFrame:
    """Add the start month ``competencia`` and its rates ``cdi_aa`` and ``cdi_am``, null if missing."""
    rates = get_monthly_rates(cdi, CDI).select(
        col("mes").alias("competencia"),
        CDI.column,
        monthly_rate(col(CDI.column)).alias("cdi_am"),
    )
    with_month = contracts.withColumn("competencia", month_start("data_inicio"))
    return with_month.join(broadcast(rates), "competencia", "left")


def with_estimated_yield(contracts: DataFrame, cdi: DataFrame) -> DataFrame:
    """Add the estimated yield: the start month's CDI, annualized.

    The yield is 0 if the start date or that month's rate is missing. It is null if the series has
    no valid rates at all, so that an outage can be distinguished from a gap and backfilled later.
    """
    has_rates = not filter_plausible_rates(cdi, CDI).isEmpty()
    if not has_rates:
        log.warning("No CDI rate was found; yields stay null until a backfill")
    default_yield = lit(0 if has_rates else None).cast(YIELD)
    estimate = coalesce(annual_yield(col(CDI.column)), default_yield)
    return with_start_month_rate(contracts, cdi).select(
        *contracts.columns, estimate.alias(YIELD_COLUMN)
    )


def compute_yield_by_start_month(contracts: DataFrame, cdi: DataFrame) -> DataFrame:
    """Return the contract count and estimated yield for each start month ``mes``."""
    monthly_counts = contracts.groupBy(
        month_start("data_inicio").alias("data_inicio")
    ).agg(count("*").alias("contratos"))
    return with_estimated_yield(monthly_counts, cdi).withColumnRenamed(
        "data_inicio", "mes"
    )


def backfill_yields(warehouse: TableStore, cdi: DataFrame) -> DataFrame:
    """Backfill null yields on stored contracts, leaving all other values unchanged."""
    with warehouse.change() as release:
        upgrade_tables(release, [CONTRACTS])
        stored = release.read(CONTRACTS.table)
        estimated = with_estimated_yield(
            stored.withColumnRenamed(YIELD_COLUMN, "known_yield"), cdi
        )
        backfilled = estimated.withColumn(
            YIELD_COLUMN, coalesce("known_yield", YIELD_COLUMN)
        )
        return release.replace(CONTRACTS.table, backfilled.select(*stored.columns))


def with_asof_rate(contracts: DataFrame, cdi: DataFrame) -> DataFrame:
    """Add the latest rate on or before the start date: ``rate_date``, ``cdi_aa`` and ``age_days``.

    Each rate is forward-filled until the next one, which turns the as-of join into an
    equi-join on a table with at most one row per calendar day.
    """
    day = col("data")
    start_date = col("data_inicio")
    valid_until = coalesce(date_sub(lead(day).over(Window.orderBy(day)), 1), day)
    effective_rates = (
        get_daily_rates(cdi, CDI)
        .withColumn("until", valid_until)
        .select(
            explode(date_range(day, col("until"))).alias("lookup_day"),
            day.alias("rate_date"),
            CDI.column,
        )
    )
    last_rate_date = filter_plausible_rates(cdi, CDI).agg(F.max(day)).scalar()
    lookup_day = when(start_date.isNotNull(), least(start_date, last_rate_date))
    return (
        contracts.withColumn("lookup_day", lookup_day)
        .join(broadcast(effective_rates), "lookup_day", "left")
        .select(*contracts.columns, "rate_date", CDI.column)
        .withColumn("age_days", datediff(start_date, "rate_date"))
    )
