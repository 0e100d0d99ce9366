"""Foreign key joins between the warehouse's payments, contracts and customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bondmill.model import PRIZES, REDEMPTIONS
from bondmill.operators.frames import union_all
from bondmill.operators.joins import lookup_join


def with_customer(
    contracts: DataFrame, customers: DataFrame, *columns: Column | str
) -> DataFrame:
    """Left-join the given customer columns, keeping one row per contract; null if unmatched."""
    customer_lookup = customers.select(col("id").alias("cliente_id"), *columns)
    return lookup_join(contracts, customer_lookup, ["cliente_id"])


def with_contract(
    payments: DataFrame, contracts: DataFrame, *columns: Column | str
) -> DataFrame:
    """Inner-join the given contract columns to payments, dropping unmatched payments."""
    contract_lookup = contracts.select(col("id").alias("contrato_id"), *columns)
    return lookup_join(payments, contract_lookup, ["contrato_id"], how="inner")


def union_payouts(prizes: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Union both payout types as ``entity``, ``id``, ``contrato_id``, ``ref_date`` and ``valor``."""
    return union_all(
        df.select(
            entity.label,
            "id",
            "contrato_id",
            col(entity.date).alias("ref_date"),
            "valor",
        )
        for entity, df in ((PRIZES, prizes), (REDEMPTIONS, redemptions))
    )


def with_first_redemption(contracts: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Add ``first_redemption``, the contract's earliest redemption date, or null if there is none."""
    first_redemptions = redemptions.groupBy(col("contrato_id").alias("id")).agg(
        F.min("data_resgate").alias("first_redemption")
    )
    return contracts.join(first_redemptions, "id", "left")
