"""Sampling and synthetic data queries over the stored tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bondmill.model import CONTRACTS, PAYOUTS, PRIZES, REDEMPTIONS, Entity
from bondmill.operators.sampling import sample_with_replacement
from bondmill.plans.periods import CLOSING_DAY, DELIVERY_DAY
from bondmill.plans.relations import union_payouts
from bondmill.plans.synthetic.generator import (
    DEMO_SEED,
    SyntheticDataGenerator,
    filter_eligible_contracts,
    scale_row_count,
)
from bondmill.sources.dataset import Dataset


def _sample_contracts(
    contracts: DataFrame, payout: Entity, column: str, seed: int
) -> DataFrame:
    eligible = filter_eligible_contracts(contracts, payout).select(
        col("id").alias("contrato_id"), column
    )
    sample_size = scale_row_count(payout, contracts.count())
    return sample_with_replacement(eligible, "contrato_id", sample_size, seed)


def prize_draw_sample(
    spark: SparkSession, data_dir: str, seed: int = DEMO_SEED
) -> DataFrame:
    """Sample prize-winning contracts deterministically, with replacement: 249 per 600 contracts."""
    return _sample_contracts(
        Dataset(spark, data_dir).contracts, PRIZES, "cliente_id", seed
    )


def redeemed_contract_sample(
    spark: SparkSession, data_dir: str, seed: int = DEMO_SEED
) -> DataFrame:
    """Sample redeemed contracts deterministically, with replacement: 199 per 600 contracts."""
    return _sample_contracts(
        Dataset(spark, data_dir).contracts, REDEMPTIONS, "valor_mensal", seed
    )


def stand_in_customers(
    spark: SparkSession, data_dir: str, seed: int = DEMO_SEED
) -> DataFrame:
    """Generate a synthetic customer per stored id, so fact tables can be joined without exposing PII."""
    return SyntheticDataGenerator(CLOSING_DAY, seed).customers(
        Dataset(spark, data_dir).customers
    )


def rehearsal_contracts(
    spark: SparkSession, data_dir: str, seed: int = DEMO_SEED
) -> DataFrame:
    """Generate as many new contracts as are stored, linked to existing customers, to test a load."""
    data = Dataset(spark, data_dir)
    generator = SyntheticDataGenerator(DELIVERY_DAY, seed)
    keys = generator.child_keys(CONTRACTS, data.customers, data.contracts.count())
    return generator.contracts(_offset_ids(keys, data.contracts))


def rehearsal_payouts(
    spark: SparkSession, data_dir: str, seed: int = DEMO_SEED
) -> DataFrame:
    """Generate as many new prizes and redemptions as are stored, to test a load."""
    data = Dataset(spark, data_dir)
    generator = SyntheticDataGenerator(DELIVERY_DAY, seed)

    def generate_payouts(entity: Entity) -> DataFrame:
        eligible = filter_eligible_contracts(data.contracts, entity)
        keys = generator.child_keys(entity, eligible, data.stored(entity).count())
        return generator.payouts(entity, _offset_ids(keys, data.stored(entity)))

    return union_payouts(*(generate_payouts(entity) for entity in PAYOUTS))


def _offset_ids(keys: DataFrame, stored: DataFrame) -> DataFrame:
    max_id = stored.agg(F.max("id")).first()[0] or 0
    return keys.withColumn("id", col("id") + max_id)
