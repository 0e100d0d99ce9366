"""Tests for physical plan properties that determine whether queries scale to large tables."""

from __future__ import annotations

import re

import pytest

from bondmill.catalog import QUERIES

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan(spark, small_tables, capsys):
    def explain_query(name: str) -> str:
        QUERIES[name](spark, small_tables).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "name",
    [
        "accrued_contribution_balance",
        "contract_rate_asof",
        "contribution_growth",
        "headline_indicators",
        "monthly_cash_flow",
        "redemption_survival",
        "repurchase_after_redemption",
        "rolling_daily_payouts",
    ],
)
def test_range_and_aggregate_queries_avoid_cartesian_and_nested_loop_joins(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan(name))


@pytest.mark.parametrize("name", ["age_band_audit", "column_domain_audit"])
def test_row_level_audits_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


def test_rate_asof_join_does_not_shuffle_contracts(plan):
    shuffle_keys = re.findall(r"hashpartitioning\((\w+)", plan("contract_rate_asof"))
    assert set(shuffle_keys) == {"data"}


def test_top_winners_applies_window_group_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("top_winners_by_state"))


def test_measures_prune_unused_columns(plan):
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan("measures_overall"))
    columns = re.findall(r"(\w+):", " ".join(read_schemas))
    assert sorted(columns) == [
        "contrato_id",
        "contrato_id",
        "id",
        "status",
        "valor",
        "valor_mensal",
    ]


def test_series_and_status_filters_are_pushed_down(plan):
    (pushed_filters,) = re.findall("PushedFilters: .*", plan("rate_series_range"))
    assert (
        "In(serie" in pushed_filters
        and "GreaterThanOrEqual(http_status,200)" in pushed_filters
    )


def test_timeline_audit_does_not_recompute_contract_lifetimes(plan):
    assert "fact_contrato" not in plan("payout_timeline_audit")
