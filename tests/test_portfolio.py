"""Test portfolio analyses against hand-computed results, and the fairness audit on simulated draws."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest

from bondmill.model import CONTRACTS, PRIZES, REDEMPTIONS
from bondmill.plans.audits.stored import find_prize_outliers
from bondmill.plans.portfolio.contracts import compare_returns_to_cdi
from bondmill.plans.portfolio.trends import compute_customer_movement
from bondmill.sources.rate_answers import CDI
from tests.compare import collect_rows
from tests.tables import make_df, stored


def day(month: int) -> date:
    return date(2024, month, 1)


def test_customer_movement_counts_acquisition_churn_and_reactivation(spark):
    """Customer 1 churns in February and reactivates in April; customer 2 always has an active contract."""
    purchases = [(1, 1, 1), (2, 1, 4), (3, 2, 1), (4, 2, 2)]
    contracts = [
        {"id": n, "cliente_id": customer_id, "data_inicio": day(month)}
        for n, customer_id, month in purchases
    ]
    redemptions = [
        {"id": n, "contrato_id": n, "data_resgate": day(month)}
        for n, month in [(1, 2), (3, 3)]
    ]
    movement_df = compute_customer_movement(
        stored(spark, CONTRACTS, *contracts),
        stored(spark, REDEMPTIONS, *redemptions),
        day(4),
    )
    assert sorted(
        collect_rows(movement_df.select("mes", "won", "won_back", "lost", "active"))
    ) == [
        (day(1), 2, 0, 0, 2),
        (day(2), 0, 0, 1, 1),
        (day(3), 0, 0, 0, 1),
        (day(4), 0, 1, 0, 2),
    ]


def test_compares_realized_returns_to_cdi(spark):
    """Paying 100 a month returns 90 after one month (-10%), 231 after two (10%), or 150 with a prize (50%)."""
    terms = {
        "valor_mensal": Decimal(100),
        "data_inicio": day(1),
        "tipo_titulo": "Mensal",
    }
    payouts = [(1, 1, 90), (2, 2, 231), (3, 1, 100)]
    redemptions = [
        {
            "id": n,
            "contrato_id": n,
            "data_resgate": day(month),
            "valor": Decimal(amount),
        }
        for n, month, amount in payouts
    ]
    (row,) = compare_returns_to_cdi(
        stored(spark, CONTRACTS, *({"id": n, **terms} for n in (1, 2, 3, 4))),
        stored(
            spark,
            PRIZES,
            {"id": 1, "contrato_id": 3, "data_premio": day(1), "valor": Decimal(50)},
        ),
        stored(spark, REDEMPTIONS, *redemptions),
        make_df(
            spark, CDI.layout, [{"data": day(1), CDI.column: 100 * (1.01**12 - 1)}]
        ),
    ).collect()
    assert (row.tipo_titulo, row.ano, row.contratos, row.beat_cdi) == (
        "MENSAL",
        2024,
        3,
        2,
    )
    assert (row.mean_cdi_am, row.median_return) == pytest.approx((0.01, 0.10))


@pytest.mark.parametrize("planted_prizes, flagged", [(0, []), (80, [(3,)])])
def test_fairness_audit_flags_only_injected_outlier(spark, planted_prizes, flagged):
    """Simulate daily draws among active contracts, 90% of which are redeemed or cancelled in February."""
    rng = Random(1)
    statuses = ["ATIVO"] * 50 + ["RESGATADO", "CANCELADO"] * 225
    contracts = [
        {"id": n, "status": status, "data_inicio": day(1)}
        for n, status in enumerate(statuses)
    ]
    redemptions = [
        {"id": n, "contrato_id": n, "data_resgate": day(2)} for n in range(50, 500, 2)
    ]
    draw_dates = [day(1) + timedelta(days=n) for n in range(336)]
    wins = [
        (n, draw_date)
        for draw_date in draw_dates
        for n in range(500 if draw_date <= day(2) else 50)
        if rng.random() < 0.1
    ]
    wins += [(3, day(6))] * planted_prizes
    prizes_df = stored(
        spark,
        PRIZES,
        *(
            {"id": n, "contrato_id": contract_id, "data_premio": draw_date}
            for n, (contract_id, draw_date) in enumerate(wins)
        ),
    )
    outliers_df = find_prize_outliers(
        stored(spark, CONTRACTS, *contracts),
        prizes_df,
        stored(spark, REDEMPTIONS, *redemptions),
        day(12),
    )
    assert collect_rows(outliers_df.select("contrato_id")) == flagged
