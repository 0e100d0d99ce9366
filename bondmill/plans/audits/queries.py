"""Entry points that run the audits on the tables in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bondmill.model import CONTRACTS, CUSTOMERS
from bondmill.plans.audits.comparisons import (
    find_ignored_changes,
    find_missing_parents,
    reconcile_layers,
)
from bondmill.plans.audits.delivered import (
    profile_columns,
    find_domain_violations,
    find_key_violations,
)
from bondmill.plans.audits.stored import (
    validate_age_bands,
    find_duplicate_payouts,
    find_prize_outliers,
    find_payout_timeline_violations,
    find_status_mismatches,
)
from bondmill.plans.periods import CLOSING_DAY
from bondmill.sources.dataset import Dataset


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate ids in the delivery, distinguishing exact from conflicting duplicates."""
    return find_key_violations(Dataset(spark, data_dir).delivery())


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing customers and contracts referenced by stored or delivered rows."""
    dataset = Dataset(spark, data_dir)
    return find_missing_parents(dataset.stored_tables(), dataset.delivery())


def column_domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered values that would overflow their warehouse column or silently become null."""
    return find_domain_violations(Dataset(spark, data_dir).delivery())


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values, padding and length of every delivered column."""
    return profile_columns(Dataset(spark, data_dir).delivery())


def ignored_changes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and contract changes that the insert-only load discards."""
    dataset = Dataset(spark, data_dir)
    entities = (CUSTOMERS, CONTRACTS)
    return find_ignored_changes(
        dataset.stored_tables(entities), dataset.delivery(entities)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile totals between the append-only warehouse and the fully refreshed BI layer."""
    dataset = Dataset(spark, data_dir)
    return reconcile_layers(dataset.stored_tables(), dataset.delivery())


def age_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each customer's declared age band against their age."""
    return validate_age_bands(Dataset(spark, data_dir).customers)


def status_redemption_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose status is inconsistent with their redemption records."""
    dataset = Dataset(spark, data_dir)
    return find_status_mismatches(dataset.contracts, dataset.redemptions)


def payout_timeline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payouts dated before their contract started, and prizes dated after it was redeemed."""
    dataset = Dataset(spark, data_dir)
    return find_payout_timeline_violations(
        dataset.contracts, dataset.prizes, dataset.redemptions
    )


def duplicate_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate payouts recorded under different ids."""
    dataset = Dataset(spark, data_dir)
    return find_duplicate_payouts(dataset.prizes, dataset.redemptions)


def prize_fairness_audit(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Find contracts that won significantly more prizes than expected under fair draws."""
    dataset = Dataset(spark, data_dir)
    return find_prize_outliers(
        dataset.contracts, dataset.prizes, dataset.redemptions, as_of
    )
