"""The star schema used by dashboards: customers, contracts and payouts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from bondmill.model import CONTRACTS, CUSTOMERS, PRIZES, REDEMPTIONS, Entity
from bondmill.operators.frames import conform_to_schema
from bondmill.operators.joins import lookup_join
from bondmill.plans.bi.calendar import calendar_days
from bondmill.plans.bi.schema import (
    CONTRACT_VIEW,
    CUSTOMER_VIEW,
    PRIZE_VIEW,
    REDEMPTION_VIEW,
    BI_COLUMN_RENAMES,
    View,
    get_bi_schema,
)
from bondmill.plans.bi.views import select_view_columns

_VIEW_BY_ENTITY = {
    CUSTOMERS: CUSTOMER_VIEW,
    CONTRACTS: CONTRACT_VIEW,
    PRIZES: PRIZE_VIEW,
    REDEMPTIONS: REDEMPTION_VIEW,
}


@dataclass(frozen=True)
class Star:
    """DataFrames conforming to the BI view schemas. Only the views a computation uses are required."""

    views: Mapping[View, DataFrame]

    @classmethod
    def of_warehouse(cls, tables: Mapping[Entity, DataFrame]) -> Star:
        """Build a star schema by projecting warehouse tables onto the BI view schemas."""
        views = {}
        for entity, df in tables.items():
            bi_df = conform_to_schema(
                df.withColumnsRenamed(BI_COLUMN_RENAMES[entity]), get_bi_schema(entity)
            )
            views[_VIEW_BY_ENTITY[entity]] = select_view_columns(
                _VIEW_BY_ENTITY[entity], bi_df
            )
        return cls(views)

    @property
    def customers(self) -> DataFrame:
        return self.views[CUSTOMER_VIEW]

    @property
    def contracts(self) -> DataFrame:
        return self.views[CONTRACT_VIEW]

    @property
    def prizes(self) -> DataFrame:
        return self.views[PRIZE_VIEW]

    @property
    def redemptions(self) -> DataFrame:
        return self.views[REDEMPTION_VIEW]

    @property
    def fact_dates(self) -> list[DataFrame]:
        fact_views = (CONTRACT_VIEW, PRIZE_VIEW, REDEMPTION_VIEW)
        return [self.views[view].select(view.date) for view in fact_views]

    def contracts_with(self, *attributes: str) -> DataFrame:
        """Return one row per contract with the given customer attributes, null if no customer matches."""
        if not attributes:
            return self.contracts
        customers = self.customers.select("cliente_id", *attributes)
        joined = lookup_join(self.contracts, customers, ["cliente_id"])
        return joined.select(*self.contracts.columns, *attributes)


def denormalize_contracts(star: Star, run_date: date) -> DataFrame:
    """Add customer and start-date calendar attributes to contracts, for tools that cannot join.

    The calendar is broadcast because it has only one row per day, regardless of the contract count.
    """
    calendar = calendar_days([star.contracts.select("data_inicio")], run_date)
    date_attributes = calendar.select("dt", "ano_mes", "trimestre", "eh_fim_de_semana")
    return (
        star.contracts_with("nome", "estado", "faixa_etaria")
        .join(broadcast(date_attributes), col("data_inicio") == col("dt"), "left")
        .drop("dt")
    )
