"""Generate synthetic customers, contracts and payouts at any scale, deterministically from a seed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, concat_ws, lit

from bondmill.functions.categories import age_band
from bondmill.functions.draws import RowRandomGenerator
from bondmill.model import (
    ACTIVE,
    BOND_TYPES,
    CANCELLED,
    CONTRACTS,
    CUSTOMERS,
    MONEY,
    PRIZES,
    REDEEMED,
    REDEMPTIONS,
    Entity,
)
from bondmill.operators.sampling import sample_with_replacement

# Demo portfolio settings: the seed, row counts and the values that columns are sampled from.
DEMO_SEED = 42
DEMO_SIZES = {CUSTOMERS: 250, CONTRACTS: 600, PRIZES: 249, REDEMPTIONS: 199}
FIRST_CONTRACT_ID = 1001
STATES = ("RJ", "SP", "MG", "RS", "BA", "PR", "PE", "SC", "DF", "GO")
AGES = (18, 75)
INCOMES = (2000, 3000, 4000, 5000, 7000, 10000, 15000, 20000)
INCOME_JITTER = 500
CONTRIBUTIONS = (50, 90, 120, 150, 200, 300, 400, 500, 800, 1000)
STATUS_PERCENTS = {ACTIVE: 65, REDEEMED: 25, CANCELLED: 10}
PAYOUT_AMOUNTS = {PRIZES: (1000, 150000), REDEMPTIONS: (200, 8000)}
MONTHS_BACK = {CUSTOMERS: 24, CONTRACTS: 18, PRIZES: 12, REDEMPTIONS: 8}

# Common Brazilian given names and surnames.
GIVEN_NAMES = (
    "Alice Ana Antônio Beatriz Bruno Camila Carlos Davi Eduarda Felipe Fernanda Gabriel Helena "
    "Isabela João José Júlia Larissa Lucas Luíza Marcos Maria Miguel Patrícia Paulo Rafael Sofia "
    "Thiago Vitória Yasmin"
).split()
SURNAMES = (
    "Almeida Alves Araújo Barbosa Cardoso Carvalho Costa Dias Fernandes Ferreira Gomes Gonçalves "
    "Lima Martins Melo Moreira Nascimento Oliveira Pereira Ribeiro Rocha Rodrigues Santos Silva "
    "Soares Souza Teixeira Vieira"
).split()


def scale_row_count(entity: Entity, parent_count: int) -> int:
    """Return an entity's row count for ``parent_count`` parents at the demo ratio, rounded up."""
    return -(-parent_count * DEMO_SIZES[entity] // DEMO_SIZES[entity.parent])


def filter_eligible_contracts(contracts: DataFrame, payout: Entity) -> DataFrame:
    """Return the contracts eligible for a payout: all for prizes, only redeemed ones for redemptions."""
    return (
        contracts.filter(col("status") == REDEEMED)
        if payout is REDEMPTIONS
        else contracts
    )


@dataclass(frozen=True)
class SyntheticDataGenerator:
    """Generates synthetic columns for the given keys. Dates fall in the months up to ``as_of``."""

    as_of: date
    seed: int = DEMO_SEED

    def delivery(
        self, spark: SparkSession, sizes: Mapping[Entity, int] = DEMO_SIZES
    ) -> dict[Entity, DataFrame]:
        """Generate a full portfolio with sequential ids and the columns of the delivery files."""

        def generate_keys(
            entity: Entity, first_id: int, first_parent_id: int
        ) -> DataFrame:
            last_parent_id = first_parent_id + sizes[entity.parent] - 1
            parent_id = self._draws(entity).integer(
                "parent", first_parent_id, last_parent_id
            )
            ids = spark.range(
                first_id, first_id + (sizes[entity] if sizes[entity.parent] else 0)
            )
            return ids.withColumn(entity.parent_key, parent_id)

        if sizes[CONTRACTS] and not sizes[CUSTOMERS]:
            raise ValueError("Contracts need at least one customer")
        contracts = self.contracts(generate_keys(CONTRACTS, FIRST_CONTRACT_ID, 1))
        redeemed = filter_eligible_contracts(contracts, REDEMPTIONS)
        return {
            CUSTOMERS: self.customers(spark.range(1, sizes[CUSTOMERS] + 1)),
            CONTRACTS: contracts,
            PRIZES: self.payouts(PRIZES, generate_keys(PRIZES, 1, FIRST_CONTRACT_ID)),
            REDEMPTIONS: self.payouts(
                REDEMPTIONS, self.child_keys(REDEMPTIONS, redeemed, sizes[REDEMPTIONS])
            ),
        }

    def child_keys(self, entity: Entity, parents: DataFrame, count: int) -> DataFrame:
        """Generate ids from 1, with foreign keys sampled from ``parents``, whose ids may have gaps."""
        parent_ids = parents.select(col("id").alias(entity.parent_key))
        sampled = sample_with_replacement(
            parent_ids, entity.parent_key, count, self._draws(entity).seed
        )
        return sampled.withColumnRenamed("draw_no", "id")

    def customers(self, keys: DataFrame) -> DataFrame:
        """Generate a customer for each ``id``."""
        rng = self._draws(CUSTOMERS)
        names = [rng.choice("given", GIVEN_NAMES)]
        names += [
            rng.choice(surname_type, SURNAMES)
            for surname_type in ("maternal", "paternal")
        ]
        age = rng.integer("age", *AGES).cast("int")
        income = rng.choice("income", INCOMES) + rng.integer(
            "jitter", -INCOME_JITTER, INCOME_JITTER
        )
        return keys.select(
            "id",
            concat_ws(" ", *names).alias("nome"),
            rng.choice("state", STATES).alias("estado"),
            age.alias("idade"),
            age_band(age).alias("faixa_etaria"),
            income.cast(MONEY).alias("renda_mensal"),
            self._recent_day(CUSTOMERS),
        )

    def contracts(self, keys: DataFrame) -> DataFrame:
        """Generate a contract for each ``id`` and ``cliente_id``."""
        rng = self._draws(CONTRACTS)
        return keys.select(
            "id",
            "cliente_id",
            rng.choice("contribution", CONTRIBUTIONS).cast(MONEY).alias("valor_mensal"),
            self._recent_day(CONTRACTS),
            rng.weighted_choice("status", STATUS_PERCENTS).alias("status"),
            rng.choice("type", BOND_TYPES).alias("tipo_titulo"),
        )

    def payouts(self, entity: Entity, keys: DataFrame) -> DataFrame:
        """Generate a prize or a redemption for each ``id`` and ``contrato_id``."""
        amount = self._draws(entity).amount("amount", *PAYOUT_AMOUNTS[entity])
        return keys.select(
            "id", "contrato_id", self._recent_day(entity), amount.alias("valor")
        )

    def _draws(self, entity: Entity) -> RowRandomGenerator:
        return RowRandomGenerator(f"{self.seed}:{entity.name}", "id")

    def _recent_day(self, entity: Entity) -> Column:
        end_date = lit(self.as_of)
        start_date = add_months(end_date, -MONTHS_BACK[entity])
        return self._draws(entity).day("day", start_date, end_date).alias(entity.date)
