"""The four business entities and their table and file schemas.

Customers (clientes) hold contracts (contratos) with a monthly contribution. A contract can win
prizes (premios) and be redeemed (resgates).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

Item = TypeVar("Item")

TableSchema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"
DELIVERED_MONEY = "decimal(14,2)"
YIELD = "decimal(10,6)"

# Contract statuses and bond types as they appear in the source data.
ACTIVE = "ATIVO"
REDEEMED = "RESGATADO"
CANCELLED = "CANCELADO"
BOND_TYPES = ("Mensal", "Trimestral", "Anual")


def to_ddl(schema: TableSchema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


@dataclass(frozen=True, eq=False, repr=False)
class Entity:
    """A record type with its source file schema, table schema and parent entity."""

    name: str
    table: str
    stored_layout: TableSchema
    file_layout: TableSchema
    date: str
    amount: str
    parent: Entity | None = None
    parent_key: str | None = None

    def __repr__(self) -> str:
        return self.name

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def raw_layout(self) -> TableSchema:
        """Schema of a raw record: its position in the file, the source columns and the sent timestamp."""
        return {"linha": "bigint", **self.file_layout, "enviado_em": "timestamp_ntz"}

    @property
    def label(self) -> Column:
        """The ``entity`` column for multi-entity results."""
        return lit(self.name).alias("entity")

    @property
    def parent_id(self) -> Column:
        """The ``parent_id`` column for multi-entity results; null for customers."""
        foreign_key = (
            col(self.parent_key) if self.parent_key else lit(None).cast("bigint")
        )
        return foreign_key.alias("parent_id")


Delivery = Mapping[Entity, DataFrame]
"""Incoming records by entity, with each DataFrame in that entity's raw schema."""

CUSTOMERS = Entity(
    name="clientes",
    table="dim_cliente",
    stored_layout={
        "id": "bigint",
        "nome": "string",
        "estado": "string",
        "data_inicio": "date",
        "idade": "int",
        "faixa_etaria": "string",
        "renda_mensal": MONEY,
    },
    file_layout={
        "id": "bigint",
        "nome": "string",
        "estado": "string",
        "idade": "int",
        "faixa_etaria": "string",
        "renda_mensal": DELIVERED_MONEY,
        "data_inicio": "string",
        "cpf_cnpj": "string",
    },
    date="data_inicio",
    amount="renda_mensal",
)

CONTRACTS = Entity(
    name="contratos",
    table="fact_contrato",
    stored_layout={
        "id": "bigint",
        "cliente_id": "bigint",
        "valor_mensal": MONEY,
        "data_inicio": "date",
        "status": "string",
        "tipo_titulo": "string",
    },
    file_layout={
        "id": "bigint",
        "cliente_id": "bigint",
        "valor_mensal": DELIVERED_MONEY,
        "data_inicio": "string",
        "status": "string",
        "tipo_titulo": "string",
    },
    date="data_inicio",
    amount="valor_mensal",
    parent=CUSTOMERS,
    parent_key="cliente_id",
)


def _make_payout_entity(name: str, table: str, date_column: str) -> Entity:
    key_columns = {"id": "bigint", "contrato_id": "bigint"}
    return Entity(
        name=name,
        table=table,
        stored_layout={**key_columns, date_column: "date", "valor": MONEY},
        file_layout={**key_columns, date_column: "string", "valor": DELIVERED_MONEY},
        date=date_column,
        amount="valor",
        parent=CONTRACTS,
        parent_key="contrato_id",
    )


PRIZES = _make_payout_entity("premios", "fact_premio", "data_premio")
REDEMPTIONS = _make_payout_entity("resgates", "fact_resgate", "data_resgate")

# Parents come before their children.
ENTITIES = (CUSTOMERS, CONTRACTS, PRIZES, REDEMPTIONS)
FACTS = (CONTRACTS, PRIZES, REDEMPTIONS)
PAYOUTS = (PRIZES, REDEMPTIONS)


def group_by_dependency_level(
    items: Mapping[Entity, Item],
) -> Iterator[dict[Entity, Item]]:
    """Yield items grouped by dependency level, parents first. Items within a level are independent."""
    for level in ((CUSTOMERS,), (CONTRACTS,), PAYOUTS):
        if level_items := {
            entity: items[entity] for entity in level if entity in items
        }:
            yield level_items
