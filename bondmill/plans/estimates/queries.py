"""Approximate queries over the stored tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondmill.model import FACTS
from bondmill.plans.estimates.sketches import (
    buyer_sketches,
    estimate_buyers_by_period,
    estimate_cumulative_redemption_rate,
    find_frequent_parent_ids,
    estimate_payout_quantiles,
)
from bondmill.sources.dataset import Dataset
from bondmill.sources.store import TableStore


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store HLL sketches per bond type and month, then merge them to estimate distinct buyers per period."""
    with TableStore.scratch(spark).change() as release:
        sketches = release.replace(
            "buyer_sketches", buyer_sketches(Dataset(spark, data_dir).contracts)
        )
    return estimate_buyers_by_period(sketches)


def approx_payout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of prize and redemption amounts per year."""
    dataset = Dataset(spark, data_dir)
    return estimate_payout_quantiles(dataset.prizes, dataset.redemptions)


def approx_heavy_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers and contracts referenced by at least 0.5% of a fact table's rows."""
    return find_frequent_parent_ids(Dataset(spark, data_dir).stored_tables(FACTS))


def approx_redemption_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the portfolio's cumulative redemption rate at each month end."""
    dataset = Dataset(spark, data_dir)
    return estimate_cumulative_redemption_rate(dataset.contracts, dataset.redemptions)
