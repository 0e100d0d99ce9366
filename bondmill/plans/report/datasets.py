"""Datasets for the management report. Strings are compared as stored, without normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from bondmill.concurrency import run_concurrently_on_frames
from bondmill.functions.money import (
    format_brazilian,
    mean_half_even,
    sum_amount_or_zero,
)
from bondmill.model import ACTIVE, CONTRACTS, CUSTOMERS, MONEY_TOTAL
from bondmill.plans.warehouse.kpi import KPI_TABLE, compute_monthly_totals
from bondmill.sources.store import Release, TableStore


def count_contracts_by_age_band(
    customers: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Count contracts (not customers) by the customer's declared age band."""
    contract_counts = contracts.groupBy(col("cliente_id").alias("id")).count()
    return (
        contract_counts.join(customers.dropna(subset=["faixa_etaria"]), "id")
        .groupBy("faixa_etaria")
        .agg(F.sum("count").alias("contratos"))
    )


def average_contribution_by_bond_type(contracts: DataFrame) -> DataFrame:
    """Return the mean monthly contribution per bond type."""
    return (
        contracts.dropna(subset=["tipo_titulo"])
        .groupBy("tipo_titulo")
        .agg(mean_half_even("valor_mensal").alias("valor_medio"))
    )


def indicators(customers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the four headline indicators, each as a number and as a Brazilian-formatted string."""
    metrics = contracts.agg(
        count("*").alias("contracts"),
        count_if(col("status") == ACTIVE).alias("active"),
        sum_amount_or_zero("valor_mensal").alias("contributed"),
    ).withColumn("customers", customers.agg(count("*")).scalar())
    # (label, metric column, decimal places) for each indicator, in report order.
    indicator_specs = [
        ("Clientes Cadastrados", "customers", 0),
        ("Contratos Totais", "contracts", 0),
        ("Contratos Ativos", "active", 0),
        ("Total Contribuído (R$)", "contributed", 2),
    ]
    structs = [
        struct(
            lit(ordinal).alias("ordinal"),
            lit(label).alias("indicador"),
            col(metric).cast(MONEY_TOTAL).alias("figure"),
            format_brazilian(metric, decimals).alias("formatted"),
        )
        for ordinal, (label, metric, decimals) in enumerate(indicator_specs, start=1)
    ]
    return metrics.select(inline(array(*structs)))


def compute_warehouse_indicators(warehouse: Release) -> DataFrame:
    return indicators(warehouse.read(CUSTOMERS.table), warehouse.read(CONTRACTS.table))


def publish_report(warehouse: Release, report_to: TableStore) -> dict[str, DataFrame]:
    """Overwrite the report's four tables, each sorted by its first column, and return them."""
    customers = warehouse.read(CUSTOMERS.table)
    contracts = warehouse.read(CONTRACTS.table)
    has_kpi = KPI_TABLE in warehouse.tables
    datasets = {
        "monthly": (
            warehouse.read(KPI_TABLE) if has_kpi else compute_monthly_totals(contracts)
        ),
        "age_band": count_contracts_by_age_band(customers, contracts),
        "bond_type": average_contribution_by_bond_type(contracts),
        "indicators": indicators(customers, contracts),
    }
    with report_to.change() as report:
        return run_concurrently_on_frames(
            datasets,
            lambda name, df: report.replace(
                name, df.orderBy(asc_nulls_last(df.columns[0]))
            ),
        )
