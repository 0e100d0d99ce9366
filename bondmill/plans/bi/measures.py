"""The dashboard's eight measures, for any slice and grouping.

==================  =====================================================
contratos           number of contracts
titulos_ativos      number of active contracts
titulos_encerrados  number of cancelled or redeemed contracts
valor_total         sum of contributions
valor_total_ativo   sum of the active contracts' contributions
valor_medio         valor_total / contratos, so a null amount lowers it
premios_pagos       sum of the contracts' prizes
taxa_resgate        share of contracts with any redemption record
==================  =====================================================

Filters propagate from customers to contracts to payouts, so orphan payouts are always excluded.
The three status-specific measures override any status filter with their own. Payouts are
pre-aggregated to one row per contract, which avoids join fan-out and lets every measure be derived
from additive totals.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    grouping_id,
    lit,
    struct,
    upper,
    when,
)

from bondmill.functions.categories import has_status
from bondmill.functions.dates import month_label, month_start
from bondmill.functions.money import safe_divide
from bondmill.model import ACTIVE, CANCELLED, MONEY_TOTAL, REDEEMED
from bondmill.operators.frames import union_all
from bondmill.plans.bi.calendar import calendar_months, day_attributes
from bondmill.plans.bi.schema import CALENDAR_SCHEMA
from bondmill.plans.bi.star import Star

Slicers = Mapping[str, Collection]
"""Allowed values per attribute. String matching is case-insensitive, and null never matches."""

CUSTOMER_ATTRIBUTES = (
    "nome",
    "estado",
    "idade",
    "faixa_etaria",
    "renda_mensal",
    "cpf_cnpj",
)

_OWN_STATUS_TOTALS = ("titulos_ativos", "titulos_encerrados", "valor_total_ativo")
_TOTALS = (
    "contratos",
    "valor_total",
    "premios_pagos",
    "resgatados",
    *_OWN_STATUS_TOTALS,
)


def compute_measures(
    star: Star,
    by: Sequence[str] = (),
    slicers: Slicers | None = None,
    *,
    fold_case: bool = True,
) -> DataFrame:
    """Compute the measures grouped by the attributes in ``by``, or as a single row if it is empty.

    An attribute is a contract column, a customer column, or a calendar column for the contract's
    start date. String grouping keys are upper-cased unless ``fold_case`` is false.
    """
    slicers = dict(slicers or {})
    totals = _aggregate_totals(star, by, slicers, fold_case=fold_case)
    if "status" in by:
        all_statuses_window = Window.partitionBy(
            *(name for name in by if name != "status")
        )
        totals = totals.withColumns(
            {name: F.sum(name).over(all_statuses_window) for name in _OWN_STATUS_TOTALS}
        )
        totals = totals.filter(col("contratos") > 0)
    return totals.select(*by, *_measure_exprs())


def compute_measures_cube(star: Star, dimensions: Sequence[str]) -> DataFrame:
    """Compute the measures for every subset of ``dimensions``, which must not include ``status``.

    ``rolled_up`` is the grouping ID: one bit is set per rolled-up dimension, with the last dimension
    as the least significant bit.
    """
    if "status" in dimensions:
        raise ValueError(
            "Three measures override the status, so it cannot be rolled up"
        )
    return (
        _aggregate_totals(star, dimensions)
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *_sum_totals_exprs())
        .select("rolled_up", *dimensions, *_measure_exprs())
    )


def compute_measures_by_customer(star: Star) -> DataFrame:
    """Compute the measures, latest contract start date and most frequent bond type for every customer."""
    totals_by_type = _aggregate_totals(
        star, ["cliente_id", "tipo_titulo"], last_start=F.max("data_inicio")
    )
    frequency_sort_key = struct(-col("contratos"), "tipo_titulo")
    customer_totals = totals_by_type.groupBy("cliente_id").agg(
        *_sum_totals_exprs(),
        F.max("last_start").alias("last_start"),
        F.min(when(col("tipo_titulo").isNotNull(), frequency_sort_key))[
            "tipo_titulo"
        ].alias("main_type"),
    )
    all_customers = star.customers.select("cliente_id").join(
        customer_totals, "cliente_id", "left"
    )
    return all_customers.select(
        "cliente_id", *_measure_exprs(), "last_start", "main_type"
    )


def compute_measures_by_month(star: Star, run_date: date) -> DataFrame:
    """Compute the measures per calendar month, assigning each fact to the month of its own date.

    A month's redemptions may belong to older contracts, so ``taxa_resgate`` can exceed 1.
    """
    contract_totals = star.contracts.groupBy(
        month_start("data_inicio").alias("mes")
    ).agg(*_contract_agg_exprs(lit(True)))
    payout_totals = (
        _aggregate_payouts_by_contract(star, month_start("paid_on").alias("mes"))
        .join(star.contracts, "contrato_id", "left_semi")
        .groupBy("mes")
        .agg(*_payout_agg_exprs(lit(True)))
    )
    months = calendar_months(star.fact_dates, run_date)
    totals = months.join(contract_totals, "mes", "left").join(
        payout_totals, "mes", "left"
    )
    return totals.select(month_label("mes").alias("ano_mes"), *_measure_exprs())


def _aggregate_totals(
    star: Star,
    by: Sequence[str],
    slicers: Slicers | None = None,
    *,
    fold_case: bool = True,
    **extra_aggs: Column,
) -> DataFrame:
    slicers = slicers or {}
    contracts = _join_dimension_attributes(star, {*by, *slicers})
    string_columns = {name for name, dtype in contracts.dtypes if dtype == "string"}
    filters = {
        name: _slicer_condition(name, values, name in string_columns)
        for name, values in slicers.items()
    }
    status_filter = filters.pop("status", lit(True))
    group_keys = [
        upper(name).alias(name) if fold_case and name in string_columns else name
        for name in by
    ]
    return (
        contracts.filter(reduce(and_, filters.values(), lit(True)))
        .join(_aggregate_payouts_by_contract(star), "contrato_id", "left")
        .groupBy(*group_keys)
        .agg(
            *_contract_agg_exprs(status_filter),
            *_payout_agg_exprs(status_filter),
            *(expr.alias(name) for name, expr in extra_aggs.items()),
        )
    )


def _join_dimension_attributes(star: Star, attributes: Collection[str]) -> DataFrame:
    contracts = star.contracts_with(
        *(name for name in CUSTOMER_ATTRIBUTES if name in attributes)
    )
    if any(name in CALENDAR_SCHEMA for name in attributes):
        return contracts.withColumns(day_attributes(col("data_inicio")))
    return contracts


def _slicer_condition(name: str, values: Collection, is_string: bool) -> Column:
    if is_string:
        return upper(name).isin([value.upper() for value in values])
    return col(name).isin(list(values))


def _aggregate_payouts_by_contract(star: Star, *extra_keys: Column) -> DataFrame:
    prizes = star.prizes.select(
        "contrato_id", col("data_premio").alias("paid_on"), "valor_premio"
    )
    redemptions = star.redemptions.select(
        "contrato_id",
        col("data_resgate").alias("paid_on"),
        lit(True).alias("is_redeemed"),
    )
    return (
        union_all([prizes, redemptions])
        .groupBy("contrato_id", *extra_keys)
        .agg(
            F.sum("valor_premio").alias("prize_total"),
            F.max("is_redeemed").alias("is_redeemed"),
        )
    )


def _contract_agg_exprs(status_filter: Column) -> list[Column]:
    is_active = has_status(ACTIVE)
    amount = col("valor")
    return [
        count_if(status_filter).alias("contratos"),
        F.sum(when(status_filter, amount)).alias("valor_total"),
        count_if(is_active).alias("titulos_ativos"),
        count_if(has_status(CANCELLED, REDEEMED)).alias("titulos_encerrados"),
        F.sum(when(is_active, amount)).alias("valor_total_ativo"),
    ]


def _payout_agg_exprs(status_filter: Column) -> list[Column]:
    return [
        F.sum(when(status_filter, col("prize_total"))).alias("premios_pagos"),
        count_if(status_filter & col("is_redeemed")).alias("resgatados"),
    ]


def _sum_totals_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in _TOTALS]


def _measure_exprs() -> list[Column]:
    """Build the measure expressions from a group's totals, which are null if the group has no facts."""

    def count_or_zero(name: str) -> Column:
        return coalesce(name, lit(0)).alias(name)

    def cast_amount(name: str) -> Column:
        return col(name).cast(MONEY_TOTAL).alias(name)

    contract_count = col("contratos")
    return [
        count_or_zero("contratos"),
        count_or_zero("titulos_ativos"),
        count_or_zero("titulos_encerrados"),
        cast_amount("valor_total"),
        cast_amount("valor_total_ativo"),
        safe_divide(col("valor_total"), contract_count).alias("valor_medio"),
        cast_amount("premios_pagos"),
        coalesce(safe_divide(col("resgatados"), contract_count), lit(0.0)).alias(
            "taxa_resgate"
        ),
    ]
