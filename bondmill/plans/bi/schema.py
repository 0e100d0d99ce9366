"""Table schemas, column mappings and view definitions for the BI layer."""

from __future__ import annotations

from dataclasses import dataclass

from bondmill.model import (
    CONTRACTS,
    CUSTOMERS,
    MONEY,
    PRIZES,
    REDEMPTIONS,
    Entity,
    TableSchema,
)

CALENDAR_TABLE = "dim_calendario"
CALENDAR_SCHEMA = {
    "dt": "date",
    "ano": "int",
    "mes_num": "int",
    "dia": "int",
    "trimestre": "int",
    "semana_ano": "int",
    "eh_fim_de_semana": "boolean",
    "primeiro_dia_mes": "date",
    "ultimo_dia_mes": "date",
    "ano_mes": "string",
    "mes_abrev": "string",
}

# Source columns that are renamed in the BI tables.
BI_COLUMN_RENAMES = {
    CUSTOMERS: {},
    CONTRACTS: {"valor_mensal": "valor"},
    PRIZES: {"valor": "valor_premio"},
    REDEMPTIONS: {"data_resgate": "data_ref", "valor": "valor_resgate"},
}


def get_bi_column_name(entity: Entity, column: str) -> str:
    return BI_COLUMN_RENAMES[entity].get(column, column)


def get_bi_schema(entity: Entity) -> TableSchema:
    """Return the schema of the entity's BI table, which is named after the entity."""
    column_types = {**entity.file_layout, entity.date: "date", entity.amount: MONEY}
    return {
        get_bi_column_name(entity, column): dtype
        for column, dtype in column_types.items()
    }


@dataclass(frozen=True)
class View:
    """Definition of a BI view over a table, including the view's date and amount columns."""

    name: str
    table: str
    columns: str
    date: str
    amount: str | None

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"


CUSTOMER_VIEW = View(
    "dim_cliente",
    CUSTOMERS.name,
    "id AS cliente_id, nome, estado, idade, faixa_etaria, renda_mensal, data_inicio, cpf_cnpj",
    date="data_inicio",
    amount="renda_mensal",
)
CONTRACT_VIEW = View(
    "fact_contrato",
    CONTRACTS.name,
    "id AS contrato_id, cliente_id, data_inicio, valor, status, tipo_titulo",
    date="data_inicio",
    amount="valor",
)
PRIZE_VIEW = View(
    "fact_premio",
    PRIZES.name,
    "contrato_id, data_premio, valor_premio",
    date="data_premio",
    amount="valor_premio",
)
REDEMPTION_VIEW = View(
    "fact_resgate",
    REDEMPTIONS.name,
    "contrato_id, data_ref AS data_resgate, valor_resgate",
    date="data_resgate",
    amount="valor_resgate",
)
CALENDAR_VIEW = View(
    "dim_calendario",
    CALENDAR_TABLE,
    ", ".join(["dt AS date", *CALENDAR_SCHEMA]),
    date="dt",
    amount=None,
)
VIEWS = (CUSTOMER_VIEW, CONTRACT_VIEW, PRIZE_VIEW, REDEMPTION_VIEW, CALENDAR_VIEW)
