"""Tests for audits on tables that are too large to broadcast. All rows are synthetic."""

from __future__ import annotations

from decimal import Decimal

from bondmill.plans.audits.queries import foreign_key_audit
from bondmill.session import temporary_settings
from tests.compare import assert_same_rows, collect_rows
from tests.tables import write_tables


def test_foreign_key_audit_aggregates_only_orphans_without_sorting(
    spark, tmp_path, capsys
):
    raw_only_id = -1
    unknown_id = -2
    valid_ids = range(20_000)
    parent_ids = [*valid_ids, raw_only_id, unknown_id, unknown_id, None]
    prizes = [
        {"id": n, "contrato_id": parent_id, "valor": Decimal(2)}
        for n, parent_id in enumerate(parent_ids)
    ]
    tables_dir = write_tables(
        tmp_path,
        fact_contrato=[{"id": n} for n in valid_ids],
        raw_contratos=[
            {"id": raw_only_id},
            {"id": raw_only_id},
            {"id": 5},
            {"id": -3},
            {"id": None},
        ],
        fact_premio=prizes,
        raw_premios=[*prizes, {"contrato_id": -3}],
        raw_resgates=[{"contrato_id": -4}],
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        audit_df = foreign_key_audit(spark, tables_dir)
        audit_df.explain()
        actual = collect_rows(audit_df)
    expected = [
        ("stored", "premios", raw_only_id, 1, Decimal("2.00")),
        ("stored", "premios", unknown_id, 2, Decimal("4.00")),
        ("raw", "premios", unknown_id, 2, Decimal("4.00")),
        ("raw", "resgates", -4, 1, None),
    ]
    assert_same_rows(actual, expected)
    plan = capsys.readouterr().out
    assert "Sort" not in plan
    assert plan.rindex("partial_sum") < plan.rindex("BroadcastHashJoin")
