"""Rate queries on the tables in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bondmill.model import CONTRACTS
from bondmill.plans.periods import CLOSING_DAY
from bondmill.plans.rates.series import (
    get_latest_values,
    pivot_series,
    parse_observations,
    build_rate_table,
)
from bondmill.plans.rates.valuation import (
    compute_accrued_balances,
    adjust_contributions_for_inflation,
)
from bondmill.plans.rates.yields import (
    backfill_yields,
    with_asof_rate,
    with_start_month_rate,
)
from bondmill.plans.warehouse.schema import YIELD_COLUMN, trial_warehouse
from bondmill.sources.dataset import Dataset
from bondmill.sources.rate_answers import CDI, IPCA


def rate_series_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all ingested rate service responses into valid, typed observations."""
    return parse_observations(Dataset(spark, data_dir).rate_answers)


def rate_series_range(
    spark: SparkSession,
    data_dir: str,
    first: date | None = date(2023, 1, 1),
    last: date | None = date(2025, 7, 1),
) -> DataFrame:
    """Return CDI and IPCA by date over an inclusive range. Either bound may be ``None`` (unbounded)."""
    return pivot_series(Dataset(spark, data_dir).rate_answers, first, last).orderBy(
        "data"
    )


def rate_latest_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest values of each series as a freshness check."""
    return get_latest_values(Dataset(spark, data_dir).rate_answers)


def monthly_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly interest, inflation, real interest and compounded indexes from the snapshots."""
    dataset = Dataset(spark, data_dir)
    return build_rate_table(dataset.rate_snapshot(CDI), dataset.rate_snapshot(IPCA))


def contract_yield_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing yields in a copy of the contracts and return each yield with its source rate."""
    dataset = Dataset(spark, data_dir)
    cdi = dataset.rate_snapshot(CDI)
    backfilled = backfill_yields(trial_warehouse(dataset, [CONTRACTS]), cdi)
    return with_start_month_rate(backfilled, cdi).select(
        "id", "competencia", "cdi_am", YIELD_COLUMN
    )


def contract_rate_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CDI rate as of each contract's start date, with the rate's age in days."""
    dataset = Dataset(spark, data_dir)
    contracts_with_rate = with_asof_rate(dataset.contracts, dataset.rate_snapshot(CDI))
    return contracts_with_rate.select("id", "rate_date", CDI.column, "age_days")


def real_contributions(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Adjust the monthly contribution KPI for inflation, using the ``as_of`` month as the base."""
    dataset = Dataset(spark, data_dir)
    return adjust_contributions_for_inflation(
        dataset.contracts, dataset.rate_snapshot(IPCA), as_of
    )


def accrued_contribution_balance(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Compound each active contract's contributions through ``as_of`` at the monthly CDI rate."""
    dataset = Dataset(spark, data_dir)
    return compute_accrued_balances(
        dataset.contracts, dataset.rate_snapshot(CDI), as_of
    )
