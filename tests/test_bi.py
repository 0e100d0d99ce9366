"""Tests for the BI job, its views and exports, the report, and the measure definitions."""

from __future__ import annotations

import csv
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from bondmill.model import CONTRACTS, CUSTOMERS, ENTITIES, PRIZES, REDEMPTIONS
from bondmill.plans.bi.calendar import calendar_days, extend_calendar
from bondmill.plans.bi.exports import export_csv
from bondmill.plans.bi.measures import compute_measures, compute_measures_cube
from bondmill.plans.bi.refresh import ROWS_LOADED, refresh_tables, run_bi_job
from bondmill.plans.bi.schema import CALENDAR_TABLE, CALENDAR_VIEW, CUSTOMER_VIEW, VIEWS
from bondmill.plans.bi.star import Star
from bondmill.plans.report.datasets import publish_report
from bondmill.plans.warehouse.quarantine import QUARANTINE
from bondmill.plans.warehouse.schema import trial_warehouse
from bondmill.sources.csv_files import CsvFolder
from bondmill.sources.dataset import Dataset
from bondmill.sources.delivery import write_delivery
from tests.compare import assert_same_rows, collect_rows
from tests.tables import make_delivery, records, stored

RUN_DATE = date(2025, 12, 31)


def days(spark, *values):
    return [spark.createDataFrame([(value,) for value in values], "day date")]


def test_refresh_overwrites_tables_but_never_shrinks_calendar(spark, store, tmp_path):
    def refresh(name, run_date, **rows):
        write_delivery(make_delivery(spark, **rows), str(tmp_path / name))
        return run_bi_job(store, str(tmp_path / name), run_date, database="analytics")

    payout = {"contrato_id": 7, "data_resgate": "2025-12-01", "valor": Decimal(5)}
    overflow_row = {"id": 3, "valor": Decimal(10**10)}
    redemptions = [
        {"id": 1, **payout},
        {"id": 2, **payout},
        {"id": 2},
        {"id": None},
        overflow_row,
    ]
    refresh("first", RUN_DATE, resgates=redemptions)
    other_session = spark.newSession()
    view = other_session.table("analytics.fact_resgate")
    assert view.columns == ["contrato_id", "data_resgate", "valor_resgate"]
    assert collect_rows(view) == [(7, date(2025, 12, 1), 5)] * 2
    assert "data_ref" in store.read(REDEMPTIONS.name).columns
    loaded_counts = dict(collect_rows(store.read(ROWS_LOADED)))
    assert loaded_counts == {"clientes": 0, "contratos": 0, "premios": 0, "resgates": 2}
    reasons = dict(collect_rows(store.read(QUARANTINE).select("linha", "reason")))
    assert reasons == {3: "repeated_id", 4: "null_id", 5: "overflow"}

    views = refresh(
        "second", date(2025, 6, 30), premios=[{"id": 1, "data_premio": "2026-01-01"}]
    )
    assert (
        list(views) == list(VIEWS)
        and other_session.table("analytics.fact_resgate").isEmpty()
    )
    calendar_range_df = views[CALENDAR_VIEW].selectExpr(
        "min(date)", "max(dt)", "count(*)"
    )
    assert collect_rows(calendar_range_df) == [
        (date(2025, 12, 1), date(2026, 12, 31), 396)
    ]


def test_calendar_is_backfilled_for_earlier_fact_date(spark, store):
    snapshot = store.latest()
    extend_calendar(snapshot, days(spark, date(2021, 1, 5)), date(2021, 1, 1))
    added_df = extend_calendar(
        snapshot, days(spark, date(2021, 1, 3), None), date(2021, 1, 1)
    )
    assert sorted(
        collect_rows(added_df.select("dt", "ano", "semana_ano", "eh_fim_de_semana"))
    ) == [
        (date(2021, 1, 3), 2021, 53, True),
        (date(2021, 1, 4), 2021, 1, False),
    ]
    assert snapshot.read(CALENDAR_TABLE).count() == 364


def test_calendar_is_empty_when_all_facts_are_after_end_date(spark):
    assert calendar_days(days(spark, date(2030, 1, 1)), RUN_DATE).isEmpty()


def test_input_files_accept_column_aliases(spark, store, tmp_path, caplog):
    def load_views(folder, contract_cols, prize_cols, redemption_cols):
        contents = [
            "id,obs\n1,x",
            f"id,{contract_cols}\n1,10",
            f"id,{prize_cols}\n1,20",
            f"id,{redemption_cols}\n1,2025-01-02,30",
        ]
        (tmp_path / folder).mkdir()
        for entity, content in zip(ENTITIES, contents):
            (tmp_path / folder / entity.file_name).write_text(content)
        return [
            sorted(collect_rows(df))
            for df in run_bi_job(store, str(tmp_path / folder), RUN_DATE).values()
        ]

    baseline = load_views("delivered", "valor_mensal", "valor", "data_resgate,valor")
    assert (
        load_views("renamed", "valor", "valor_premio", "data_ref,valor_resgate")
        == baseline
    )
    assert (
        baseline[3] == [(None, date(2025, 1, 2), 30)]
        and "['obs'] are not read" in caplog.text
    )


def test_deduplication_does_not_shuffle_on_linha(
    spark, store, as_if_large, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    refresh_tables(
        store, {PRIZES: records(spark, PRIZES, {"id": 1}, {"id": 1}, {"id": 2})}
    )
    assert set(re.findall(r"hashpartitioning\((\w+)", "".join(plans))) == {"id"}


def test_export_overwrites_previous_output_with_standard_csv(spark, tmp_path):
    for name in ("First", ' Ana "A",\\\nB '):
        df = spark.createDataFrame(
            [(name, date(2024, 2, 9))], "nome string, data_inicio date"
        )
        export_csv(
            CsvFolder(spark, str(tmp_path / "exports")), CUSTOMER_VIEW, df.coalesce(1)
        )
    (file,) = (tmp_path / "exports").rglob("part-*")
    assert file.parent == tmp_path / "exports" / "dim_cliente.csv"
    with file.open(newline="", encoding="utf-8") as lines:
        assert list(csv.reader(lines)) == [
            ["nome", "data_inicio"],
            [name, "2024-02-09"],
        ]


def test_report_tables_are_written_in_label_order(spark, store, small_tables):
    tables = publish_report(
        trial_warehouse(Dataset(spark, small_tables)).latest(), store
    )
    assert set(store.latest().tables) == {
        "monthly",
        "age_band",
        "bond_type",
        "indicators",
    }
    for df in tables.values():
        labels = [
            row[0]
            for file in sorted(df.inputFiles())
            for row in collect_rows(spark.read.parquet(file))
        ]
        assert labels == sorted(labels, key=lambda label: (label is None, label))


@pytest.fixture
def star(spark) -> Star:
    """Contract 1 has two prizes and three redemptions; one payout of each type is an orphan."""
    prizes = [
        {"id": n, "contrato_id": k, "valor": Decimal(7)}
        for n, k in enumerate([1, 1, 9])
    ]
    redemptions = [{"id": n, "contrato_id": k} for n, k in enumerate([1, 1, 1, None])]
    return Star.of_warehouse(
        {
            CUSTOMERS: stored(
                spark, CUSTOMERS, {"id": 1, "estado": "sp"}, {"id": 2, "estado": "RJ"}
            ),
            CONTRACTS: stored(
                spark,
                CONTRACTS,
                {
                    "id": 1,
                    "cliente_id": 1,
                    "valor_mensal": Decimal(100),
                    "status": "Ativo",
                },
                {
                    "id": 2,
                    "cliente_id": 1,
                    "valor_mensal": Decimal(50),
                    "status": "RESGATADO",
                },
                {
                    "id": 3,
                    "cliente_id": 2,
                    "status": "ATIVO",
                    "data_inicio": date(2024, 5, 1),
                },
            ),
            PRIZES: stored(spark, PRIZES, *prizes),
            REDEMPTIONS: stored(spark, REDEMPTIONS, *redemptions),
        }
    )


def test_contract_with_multiple_payouts_is_counted_once(star):
    assert collect_rows(compute_measures(star)) == [
        (3, 2, 1, 150, 100, 50.0, 14, 1 / 3)
    ]


def test_status_specific_measures_ignore_status_slicer(star):
    assert sorted(
        collect_rows(compute_measures(star, ["estado"], {"status": ["resgatado"]}))
    ) == [
        ("RJ", 0, 1, 0, None, None, None, None, 0.0),
        ("SP", 1, 1, 1, 50, 100, 50.0, None, 0.0),
    ]
    by_status = compute_measures(
        star, ["status"], {"status": ["RESGATADO"], "estado": ["SP"]}
    )
    assert collect_rows(by_status) == [("RESGATADO", 1, 1, 1, 50, 100, 50.0, None, 0.0)]


def test_calendar_attributes_filter_and_group_by_start_date(star):
    result = compute_measures(star, ["ano_mes"], {"trimestre": [2]})
    assert_same_rows(
        collect_rows(result.select("ano_mes", "contratos")), [("2024-05", 1)]
    )


def test_status_cannot_be_a_cube_dimension(star):
    with pytest.raises(ValueError):
        compute_measures_cube(star, ["estado", "status"])
