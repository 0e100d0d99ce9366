"""Tests that approximate queries match exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from bondmill.model import FACTS, PAYOUTS
from bondmill.plans.estimates import queries
from tests.compare import collect_rows, open_tables


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_customers(spark, tables):
    exact = open_tables(tables).sql("""
        SELECT upper(tipo_titulo), period, count(*), count(DISTINCT cliente_id)
        FROM (
            SELECT *, unnest([strftime(data_inicio, '%Y-%m'), strftime(data_inicio, '%Y'), 'all']) AS period
            FROM fact_contrato WHERE cliente_id IS NOT NULL AND data_inicio IS NOT NULL)
        GROUP BY ALL""").fetchall()
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(queries.approx_distinct_customers(spark, tables))
    }
    assert len(estimates) == len(exact)
    assert all(is_within_tolerance(estimates[row[:3]], row[3]) for row in exact)


def test_payout_quantiles(spark, tables):
    groups = {
        (entity.name, year): amounts
        for entity in PAYOUTS
        for year, amounts in open_tables(tables).sql(f"""
            SELECT year({entity.date}), list(valor ORDER BY valor) FROM {entity.table}
            WHERE valor IS NOT NULL GROUP BY ALL""").fetchall()
    }
    rows = collect_rows(queries.approx_payout_quantiles(spark, tables))
    assert len(rows) == 5 * len(groups)
    for entity, year, percentile, row_count, amount in rows:
        amounts = groups[entity, year]
        assert row_count == len(amounts) and amount in amounts
        assert bisect_right(amounts, amount) >= (percentile / 100 - 0.005) * row_count
        assert bisect_left(amounts, amount) <= (percentile / 100 + 0.005) * row_count


def test_heavy_hitters(spark, tables):
    rows = collect_rows(queries.approx_heavy_holders(spark, tables))
    assert rows
    for entity in FACTS:
        counts = dict(open_tables(tables).sql(f"""
            SELECT {entity.parent_key}, count(*) FROM {entity.table}
            WHERE {entity.parent_key} IS NOT NULL GROUP BY ALL""").fetchall())
        row_count = sum(counts.values())
        reported = {
            parent_id: metrics
            for name, parent_id, *metrics in rows
            if name == entity.name
        }
        assert reported.keys() >= {
            parent_id
            for parent_id, count in counts.items()
            if count >= 0.005 * row_count
        }
        for parent_id, (estimate, total) in reported.items():
            assert total == row_count and counts[parent_id] >= 0.004 * row_count
            assert abs(estimate - counts[parent_id]) <= 0.001 * row_count


def test_cumulative_redemption_rate(spark, tables):
    exact = open_tables(tables).sql("""
        SELECT mes, (SELECT count(*) FROM fact_contrato WHERE data_inicio <= last_day(mes)),
            (SELECT count(DISTINCT contrato_id) FROM fact_resgate WHERE data_resgate <= last_day(mes))
        FROM (
            SELECT date_trunc('month', data_inicio)::DATE AS mes FROM fact_contrato
            UNION SELECT date_trunc('month', data_resgate)::DATE FROM fact_resgate)
        WHERE mes IS NOT NULL ORDER BY mes""").fetchall()
    rows = sorted(collect_rows(queries.approx_redemption_rate(spark, tables)))
    assert [row[:2] for row in rows] == [row[:2] for row in exact]
    for (_, contracts, redeemed, rate), (_, _, exact_redeemed) in zip(rows, exact):
        assert is_within_tolerance(redeemed, exact_redeemed) and rate == (
            redeemed / contracts if contracts else 0
        )
