"""Queries that train and apply models on the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondmill.model import CUSTOMERS
from bondmill.plans.models.forecast import forecast_by_state
from bondmill.plans.models.identity import resolve_identity_clusters
from bondmill.plans.models.income import estimate_incomes
from bondmill.plans.models.next_purchase import predict_last_purchases
from bondmill.plans.models.propensity import predict_redemption_probabilities
from bondmill.plans.models.segments import segment_customers
from bondmill.plans.periods import CLOSING_DAY
from bondmill.sources.dataset import Dataset
from bondmill.sources.scratch import new_scratch_path


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw customer ids by person to avoid double counting."""
    return resolve_identity_clusters(Dataset(spark, data_dir).raw(CUSTOMERS))


def redemption_propensity(
    spark: SparkSession, data_dir: str, test_year: int = CLOSING_DAY.year - 1
) -> DataFrame:
    """Train, save and reload a model to predict each dated contract's one-year redemption probability."""
    dataset = Dataset(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    return predict_redemption_probabilities(
        dataset.contracts, dataset.redemptions, dataset.customers, test_year, model_path
    )


def income_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every customer's income from age, state and contracts."""
    dataset = Dataset(spark, data_dir)
    return estimate_incomes(dataset.customers, dataset.contracts)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by age, income and contract count."""
    dataset = Dataset(spark, data_dir)
    return segment_customers(dataset.customers, dataset.contracts)


def contribution_forecast(
    spark: SparkSession, data_dir: str, year: int = CLOSING_DAY.year
) -> DataFrame:
    """Forecast the monthly contribution KPI per state for ``year`` from earlier years, alongside actuals."""
    dataset = Dataset(spark, data_dir)
    return forecast_by_state(dataset.contracts, dataset.customers, year)


def next_bond_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual bond type of each returning customer's latest contract."""
    return predict_last_purchases(Dataset(spark, data_dir).contracts)
