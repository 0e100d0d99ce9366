"""Tests for portfolio sampling and synthetic data generation."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest

from bondmill.model import CONTRACTS, CUSTOMERS, PAYOUTS, PRIZES, REDEMPTIONS
from bondmill.operators.frames import conform_to_schema
from bondmill.plans.audits.stored import validate_age_bands
from bondmill.plans.synthetic import generator, queries
from bondmill.plans.synthetic.generator import DEMO_SIZES, SyntheticDataGenerator
from bondmill.plans.warehouse.load import load_delivery
from bondmill.plans.warehouse.quarantine import QUARANTINE
from bondmill.plans.warehouse.schema import trial_warehouse
from bondmill.sources.dataset import Dataset
from tests.compare import collect_rows

AS_OF = date(2025, 8, 31)


def column(df, name: str) -> list:
    return [value for (value,) in collect_rows(df.select(name))]


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
@pytest.mark.parametrize(
    "query, per_600, eligible",
    [
        (queries.prize_draw_sample, 249, "true"),
        (queries.redeemed_contract_sample, 199, "status = 'RESGATADO'"),
    ],
)
def test_samples_are_uniform_with_replacement(
    spark, request, tables, query, per_600, eligible
):
    folder = request.getfixturevalue(tables)
    contracts_df = Dataset(spark, folder).contracts
    sample_df = query(spark, folder)
    population = dict(
        collect_rows(contracts_df.where(eligible).select("id", sample_df.columns[2]))
    )
    rows = collect_rows(sample_df)
    sample_size = math.ceil(per_600 * contracts_df.count() / 600)
    population_size = len(population)
    assert sorted(row[0] for row in rows) == list(range(1, sample_size + 1))
    assert all(population[contract_id] == value for _, contract_id, value in rows)

    sampled_ids = sorted(row[1] for row in rows)
    cumulative_counts = np.searchsorted(sampled_ids, sorted(population), side="right")
    assert np.abs(
        cumulative_counts
        - sample_size * np.arange(1, population_size + 1) / population_size
    ).max() <= 3 * math.sqrt(sample_size)
    assert len(set(sampled_ids)) == pytest.approx(
        population_size * (1 - (1 - 1 / population_size) ** sample_size),
        abs=3 * math.sqrt(sample_size),
    )


def test_generated_portfolio_matches_demo_distributions(spark):
    sizes = {entity: 20 * size for entity, size in DEMO_SIZES.items()}
    delivery = SyntheticDataGenerator(AS_OF).delivery(spark, sizes)
    tables = {entity: df.toArrow().to_pandas() for entity, df in delivery.items()}
    customers = tables[CUSTOMERS]
    contracts = tables[CONTRACTS]
    assert {entity: pdf.id.nunique() for entity, pdf in tables.items()} == sizes

    assert set(customers.idade) == set(range(18, 76)) and set(customers.estado) == set(
        generator.STATES
    )
    assert set(column(validate_age_bands(delivery[CUSTOMERS]), "verdict")) == {"ok"}
    jitters = [
        min(abs(income - base) for base in generator.INCOMES)
        for income in customers.renda_mensal
    ]
    assert max(jitters) <= 500
    assert contracts.id.min() == 1001 and set(contracts.cliente_id) <= set(customers.id)
    assert set(contracts.valor_mensal) == set(generator.CONTRIBUTIONS)
    status_shares = contracts.status.value_counts(normalize=True).to_dict()
    assert status_shares == pytest.approx(
        {"ATIVO": 0.65, "RESGATADO": 0.25, "CANCELADO": 0.10}, abs=0.015
    )

    assert set(tables[PRIZES].contrato_id) <= set(contracts.id)
    assert set(tables[REDEMPTIONS].contrato_id) <= set(
        contracts.id[contracts.status == "RESGATADO"]
    )
    assert tables[PRIZES].valor.between(1_000, 150_000).all()
    assert tables[REDEMPTIONS].valor.between(200, 8_000).all()
    redemption_dates = tables[REDEMPTIONS].data_resgate
    assert (redemption_dates.min(), redemption_dates.max()) == (
        date(2024, 12, 31),
        AS_OF,
    )


def test_generated_rows_are_determined_by_seed(spark):
    def generate_redemptions(seed):
        return sorted(
            collect_rows(
                SyntheticDataGenerator(AS_OF, seed).delivery(spark)[REDEMPTIONS]
            )
        )

    assert generate_redemptions(1) == generate_redemptions(1) != generate_redemptions(2)


def test_generates_no_payouts_without_contracts(spark):
    delivery = SyntheticDataGenerator(AS_OF).delivery(
        spark, {**DEMO_SIZES, CONTRACTS: 0}
    )
    assert all(delivery[entity].isEmpty() for entity in PAYOUTS)


def test_masked_customers_preserve_only_ids(spark, awkward_tables):
    original_df = Dataset(spark, awkward_tables).customers
    masked_df = queries.stand_in_customers(spark, awkward_tables)
    assert sorted(column(masked_df.dropna(), "id")) == sorted(column(original_df, "id"))
    assert not set(column(masked_df, "nome")) & set(column(original_df, "nome"))


def test_synthetic_rows_have_new_ids_and_valid_foreign_keys(spark, awkward_tables):
    dataset = Dataset(spark, awkward_tables)
    payouts_df = queries.rehearsal_payouts(spark, awkward_tables)
    synthetic_dfs = {
        entity: payouts_df.where(payouts_df.entity == entity.name) for entity in PAYOUTS
    }
    synthetic_dfs[CONTRACTS] = queries.rehearsal_contracts(spark, awkward_tables)
    for entity, df in synthetic_dfs.items():
        parents_df = dataset.stored(entity.parent)
        new_ids = set(column(df, "id")) - set(column(dataset.stored(entity), "id"))
        assert len(new_ids) == dataset.stored(entity).count()
        eligible_df = (
            parents_df.where("status = 'RESGATADO'")
            if entity is REDEMPTIONS
            else parents_df
        )
        assert set(column(df, entity.parent_key)) <= set(column(eligible_df, "id"))


def test_synthetic_load_doubles_fact_row_counts_and_quarantines_nothing(
    spark, small_tables
):
    dataset = Dataset(spark, small_tables)
    payouts_df = queries.rehearsal_payouts(spark, small_tables)
    synthetic_dfs = {CONTRACTS: queries.rehearsal_contracts(spark, small_tables)}
    for entity in PAYOUTS:
        synthetic_dfs[entity] = payouts_df.where(
            payouts_df.entity == entity.name
        ).withColumnRenamed("ref_date", entity.date)
    warehouse = trial_warehouse(dataset)
    load_delivery(
        warehouse,
        {
            e: conform_to_schema(df.withColumn("linha", df.id), e.raw_layout)
            for e, df in synthetic_dfs.items()
        },
    )
    assert warehouse.read(QUARANTINE).isEmpty()
    assert all(
        warehouse.read(entity.table).count() == 2 * dataset.stored(entity).count()
        for entity in synthetic_dfs
    )
