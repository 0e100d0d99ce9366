"""Portfolio analyses of the stored tables in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bondmill.plans.periods import CLOSING_DAY
from bondmill.plans.portfolio.contracts import (
    compute_internal_returns,
    build_ledger,
    find_redemption_outliers,
    compare_returns_to_cdi,
)
from bondmill.plans.portfolio.customers import (
    compute_income_commitment,
    compute_concentration,
    compute_repurchases,
    build_status_matrix,
    rank_top_winners,
)
from bondmill.plans.portfolio.trends import (
    compute_cash_flow,
    compute_cohort_curves,
    compute_customer_movement,
    compute_growth_by_bond_type,
    compute_survival_curves,
    compute_rolling_payouts,
)
from bondmill.sources.dataset import Dataset
from bondmill.sources.rate_answers import CDI


def contract_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per contract with its aggregated prizes and redemptions."""
    dataset = Dataset(spark, data_dir)
    return build_ledger(dataset.contracts, dataset.prizes, dataset.redemptions)


def contract_internal_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each redeemed contract's internal rate of return as a monthly factor, including prizes."""
    dataset = Dataset(spark, data_dir)
    returns = compute_internal_returns(
        dataset.contracts, dataset.prizes, dataset.redemptions
    )
    return returns.select("contrato_id", "months_paid", "received", "monthly_factor")


def realized_return_vs_cdi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the realized returns of redeemed contracts with the CDI used to estimate their yield."""
    dataset = Dataset(spark, data_dir)
    return compare_returns_to_cdi(
        dataset.contracts,
        dataset.prizes,
        dataset.redemptions,
        dataset.rate_snapshot(CDI),
    )


def redemption_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redemptions that are unusually large relative to the contract's total contributions."""
    dataset = Dataset(spark, data_dir)
    return find_redemption_outliers(dataset.contracts, dataset.redemptions)


def state_status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contracts per state and start quarter, with one column per status."""
    dataset = Dataset(spark, data_dir)
    return build_status_matrix(dataset.contracts, dataset.customers)


def top_winners_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total prize amount for each state and year."""
    dataset = Dataset(spark, data_dir)
    return rank_top_winners(dataset.prizes, dataset.contracts, dataset.customers)


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by active contributions, with their cumulative share of the total."""
    return compute_concentration(Dataset(spark, data_dir).contracts)


def income_commitment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ratio of active contributions to customer income by state and age band."""
    dataset = Dataset(spark, data_dir)
    return compute_income_commitment(dataset.customers, dataset.contracts)


def repurchase_after_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the customer's repurchases in the 90 days after each redemption."""
    dataset = Dataset(spark, data_dir)
    return compute_repurchases(dataset.contracts, dataset.redemptions)


def monthly_cash_flow(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Compute monthly cash flow: contributions from in-force contracts minus prizes and redemptions."""
    dataset = Dataset(spark, data_dir)
    return compute_cash_flow(
        dataset.contracts, dataset.prizes, dataset.redemptions, as_of
    )


def monthly_customer_movement(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Count new, reactivated, churned and active customers per month."""
    dataset = Dataset(spark, data_dir)
    return compute_customer_movement(dataset.contracts, dataset.redemptions, as_of)


def contribution_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year contribution ratios per bond type."""
    return compute_growth_by_bond_type(Dataset(spark, data_dir).contracts)


def rolling_daily_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily payouts per state, with rolling 30-day totals and exact distinct contract counts."""
    dataset = Dataset(spark, data_dir)
    return compute_rolling_payouts(
        dataset.customers, dataset.contracts, dataset.prizes, dataset.redemptions
    )


def cohort_redemption_curve(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Compute the cumulative redemption rate per start-month cohort and age in months."""
    dataset = Dataset(spark, data_dir)
    return compute_cohort_curves(dataset.contracts, dataset.redemptions, as_of)


def redemption_survival(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Estimate contract survival per bond type, treating unredeemed contracts as right-censored."""
    dataset = Dataset(spark, data_dir)
    return compute_survival_curves(dataset.contracts, dataset.redemptions, as_of)
