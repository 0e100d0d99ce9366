"""Tests for the state persisted by warehouse loads, including reruns and failures."""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal
from unittest.mock import Mock

import pytest

from bondmill.model import CONTRACTS, CUSTOMERS, ENTITIES, PRIZES, REDEMPTIONS
from bondmill.plans.warehouse import job, load, merge
from bondmill.plans.warehouse.job import DeliveryRejected, run_warehouse_job
from bondmill.plans.warehouse.kpi import KPI_TABLE, compute_monthly_totals
from bondmill.plans.warehouse.load import (
    VIOLATIONS,
    insert_contract_feed,
    load_atomically,
    load_delivery,
    load_in_batches,
)
from bondmill.plans.warehouse.merge import merge_contracts
from bondmill.plans.warehouse.outlets import export_tables, publish_tables
from bondmill.plans.warehouse.quarantine import QUARANTINE
from bondmill.plans.warehouse.schema import (
    get_current_schema,
    import_tables,
    pending_table_name,
    upgrade_tables,
)
from bondmill.sources.csv_files import CsvFolder
from bondmill.sources.delivery import write_delivery
from bondmill.sources.store import TableStore
from tests.compare import assert_same_rows, collect_rows
from tests.tables import SENT_AT, make_delivery, records, stored

TABLES = [*(entity.table for entity in ENTITIES), KPI_TABLE]


def make_contract(
    contract_id, customer=1, value="10", start="2025-01-15", **overrides
) -> dict:
    terms = {"valor_mensal": Decimal(value), "data_inicio": start}
    return {"id": contract_id, "cliente_id": customer, **terms, **overrides}


def collect_tables(store: TableStore, tables=(*TABLES, QUARANTINE)) -> dict:
    release = store.latest()
    return {name: sorted(collect_rows(release.read(name)), key=repr) for name in tables}


def ids(store: TableStore, table: str) -> list[int]:
    return sorted(row_id for (row_id,) in collect_rows(store.read(table).select("id")))


def assert_kpi_matches_contracts(store: TableStore) -> None:
    assert_same_rows(
        collect_rows(store.read(KPI_TABLE)),
        collect_rows(compute_monthly_totals(store.read(CONTRACTS.table))),
    )


def fail(*_):
    raise OSError("made-up failure")


@pytest.fixture
def warehouse(spark, store) -> TableStore:
    """Return a store seeded with customer 1 and their contract 10, starting in December 2024."""
    existing_contract = make_contract(10, start=date(2024, 12, 5), status="ATIVO")
    tables = {
        CUSTOMERS: stored(spark, CUSTOMERS, {"id": 1}),
        CONTRACTS: stored(spark, CONTRACTS, existing_contract),
    }
    import_tables(store, tables)
    return store


@pytest.fixture
def dirty(spark):
    return make_delivery(
        spark,
        clientes=[
            {"id": 1, "nome": "Ignored"},
            {"id": 2, "estado": " SP\t"},
            {"id": 3, "estado": "SP/BR"},
        ],
        contratos=[
            make_contract(10, customer=99),
            make_contract(11, value="10000000000"),
            make_contract(11, customer=2, value="20"),
            make_contract(11, value="30"),
            make_contract(12, customer=3),
            make_contract(13, customer=None, start="2025-02-30"),
        ],
        premios=[{"id": 1, "contrato_id": 11}, {"id": 2, "contrato_id": 12}],
        resgates=[{"id": None, "contrato_id": 10}],
    )


def test_rejections_cascade_to_child_records_and_load_is_idempotent(warehouse, dirty):
    load_delivery(warehouse, dirty)
    assert [ids(warehouse, entity.table) for entity in ENTITIES] == [
        [1, 2],
        [10, 11, 13],
        [1],
        [],
    ]
    quarantined = {
        (row.entity, row.linha): row for row in warehouse.read(QUARANTINE).collect()
    }
    assert {key: row.reason for key, row in quarantined.items()} == {
        ("clientes", 3): "too_long",
        ("contratos", 1): "unknown_parent",
        ("contratos", 2): "overflow",
        ("contratos", 5): "unknown_parent",
        ("premios", 2): "unknown_parent",
        ("resgates", 1): "null_id",
    }
    assert json.loads(quarantined["clientes", 3].record)["estado"] == "SP/BR"
    assert dict(collect_rows(warehouse.read(KPI_TABLE))) == {
        date(2024, 12, 1): 10,
        date(2025, 1, 1): 20,
        None: 10,
    }
    after_first_load = collect_tables(warehouse)
    load_delivery(warehouse, dirty)
    assert collect_tables(warehouse) == after_first_load


def test_later_delivery_can_reuse_quarantined_line_number(spark, warehouse):
    for name in ("First", "Second"):
        load_delivery(
            warehouse,
            {CUSTOMERS: records(spark, CUSTOMERS, {"id": None, "nome": name})},
        )
    assert warehouse.read(QUARANTINE).count() == 2


def test_load_rolls_back_when_last_step_fails(warehouse, dirty, monkeypatch):
    before = collect_tables(warehouse)
    monkeypatch.setattr(load, "rebuild_kpi", fail)
    with pytest.raises(OSError):
        load_delivery(warehouse, dirty, truncate=True)
    assert collect_tables(warehouse) == before


def test_missing_file_fails_job_before_truncation(warehouse, dirty, tmp_path):
    write_delivery(
        {entity: dirty[entity] for entity in (CUSTOMERS, CONTRACTS, PRIZES)},
        str(tmp_path),
    )
    with pytest.raises(FileNotFoundError, match=REDEMPTIONS.file_name):
        run_warehouse_job(warehouse, str(tmp_path), truncate=True)
    assert ids(warehouse, CONTRACTS.table) == [10]


def test_atomic_load_reports_violation_and_leaves_warehouse_unchanged(
    spark, warehouse, tmp_path
):
    before = collect_tables(warehouse)
    delivery = make_delivery(
        spark, clientes=[{"id": 2}], resgates=[{"id": 1, "contrato_id": 99}]
    )
    write_delivery(delivery, str(tmp_path))
    with pytest.raises(DeliveryRejected):
        run_warehouse_job(warehouse, str(tmp_path), truncate=True, all_or_nothing=True)
    assert collect_tables(warehouse) == before
    assert collect_rows(warehouse.read(VIOLATIONS).select("entity", "reason")) == [
        ("resgates", "unknown_parent")
    ]


def test_atomic_load_skips_foreign_key_check_for_existing_ids(spark, warehouse):
    delivery = make_delivery(
        spark, contratos=[make_contract(10, customer=99), make_contract(11)]
    )
    result = load_atomically(warehouse, delivery)
    assert result.committed and ids(warehouse, CONTRACTS.table) == [10, 11]
    assert_kpi_matches_contracts(warehouse)


def test_interrupted_load_is_consistent_and_resumes_from_persisted_state(
    spark, warehouse
):
    delivery = make_delivery(
        spark,
        contratos=[
            make_contract(None),
            *(make_contract(contract_id) for contract_id in range(11, 41)),
        ],
        premios=[{"id": 1, "contrato_id": 40}],
    )
    next(
        step
        for step in load_in_batches(warehouse, delivery, 2)
        if step == (CONTRACTS, 1)
    )
    assert (
        1 < len(ids(warehouse, CONTRACTS.table)) < 31
        and ids(warehouse, PRIZES.table) == []
    )
    assert_kpi_matches_contracts(warehouse)

    reopened = TableStore(spark, warehouse.root)
    load_delivery(reopened, delivery)
    assert ids(reopened, CONTRACTS.table) == list(range(10, 41)) and ids(
        reopened, PRIZES.table
    ) == [1]
    assert reopened.read(QUARANTINE).count() == 1
    assert_kpi_matches_contracts(reopened)


def test_report_failure_is_logged_without_failing_job(
    spark, warehouse, dirty, tmp_path, monkeypatch, caplog
):
    write_delivery(dirty, str(tmp_path))
    monkeypatch.setattr(job, "publish_report", fail)
    run_warehouse_job(
        warehouse, str(tmp_path), report_to=TableStore(spark, str(tmp_path / "report"))
    )
    assert "report failed" in caplog.text and ids(warehouse, CONTRACTS.table) == [
        10,
        11,
        13,
    ]


def test_pending_records_load_when_parent_arrives(spark, warehouse):
    first_delivery = make_delivery(
        spark,
        clientes=[{"id": 2, "estado": "SP/BR"}],
        contratos=[
            make_contract(11, value="10000000000"),
            make_contract(11, customer=2),
        ],
        premios=[{"id": 1, "contrato_id": 11}],
    )
    load_delivery(warehouse, first_delivery, hold_orphans=True)
    assert [
        ids(warehouse, pending_table_name(entity)) for entity in (CONTRACTS, PRIZES)
    ] == [[11], [1]]
    assert ids(warehouse, CONTRACTS.table) == [10]

    load_delivery(
        warehouse, make_delivery(spark, clientes=[{"id": 2}]), hold_orphans=True
    )
    assert [
        ids(warehouse, pending_table_name(entity)) for entity in (CONTRACTS, PRIZES)
    ] == [[], []]
    assert [ids(warehouse, entity.table) for entity in (CONTRACTS, PRIZES)] == [
        [10, 11],
        [1],
    ]
    reasons = dict(collect_rows(warehouse.read(QUARANTINE).select("id", "reason")))
    assert reasons == {2: "too_long", 11: "overflow"}


def test_corrected_record_supersedes_pending_record_and_load_is_idempotent(
    spark, warehouse
):
    load_delivery(
        warehouse,
        make_delivery(spark, contratos=[make_contract(11, customer=99)]),
        hold_orphans=True,
    )
    second_delivery = make_delivery(
        spark,
        contratos=[
            make_contract(11),
            make_contract(12, customer=99),
            make_contract(None),
        ],
    )
    snapshots = []
    for _ in range(2):
        load_delivery(warehouse, second_delivery, hold_orphans=True)
        snapshots.append(collect_tables(warehouse, warehouse.latest().tables))
    assert snapshots[0] == snapshots[1] and len(snapshots[0][QUARANTINE]) == 1
    assert (
        ids(warehouse, CONTRACTS.table),
        ids(warehouse, pending_table_name(CONTRACTS)),
    ) == ([10, 11], [12])


def test_truncate_clears_pending_records(spark, warehouse):
    load_delivery(
        warehouse,
        make_delivery(spark, contratos=[make_contract(11, customer=2)]),
        hold_orphans=True,
    )
    load_delivery(
        warehouse,
        make_delivery(spark, clientes=[{"id": 2}]),
        hold_orphans=True,
        truncate=True,
    )
    assert (
        ids(warehouse, CONTRACTS.table)
        == ids(warehouse, pending_table_name(CONTRACTS))
        == []
    )


def test_batched_load_rebuilds_kpi_once_and_logs_rejections(
    warehouse, dirty, monkeypatch, caplog
):
    monkeypatch.setattr(load, "rebuild_kpi", Mock(wraps=load.rebuild_kpi))
    with caplog.at_level("INFO", "bondmill"):
        assert len(list(load_in_batches(warehouse, dirty, 3, truncate=True))) == 12
    assert (
        load.rebuild_kpi.call_count == 1
        and "2 records of contratos: unknown_parent" in caplog.text
    )
    assert_kpi_matches_contracts(warehouse)


def test_published_tables_are_queryable_by_name_from_another_session(
    spark, warehouse, dirty, tmp_path
):
    write_delivery(dirty, str(tmp_path))
    run_warehouse_job(warehouse, str(tmp_path), database="bonds")
    other_session = spark.newSession()
    for table in TABLES:
        assert_same_rows(
            collect_rows(other_session.sql(f"SELECT * FROM bonds.{table}")),
            collect_rows(warehouse.read(table)),
        )
    with warehouse.change() as release:
        release.ensure(CUSTOMERS.table, {"added": "date"})
        release.truncate(PRIZES.table)
    publish_tables(release, "bonds")
    assert sorted(
        collect_rows(other_session.sql("SELECT id, added FROM bonds.dim_cliente"))
    ) == [(1, None), (2, None)]
    assert other_session.table("bonds.fact_premio").isEmpty()


def test_csv_export_can_be_reloaded_as_delivery(spark, warehouse, tmp_path):
    folder = CsvFolder(spark, str(tmp_path / "dump"))
    store_copy = TableStore(spark, str(tmp_path / "copy"))
    export_tables(warehouse.latest(), folder)
    (header_only_file,) = (tmp_path / "dump" / PRIZES.file_name).glob("part-*")
    assert header_only_file.read_text() == "id,contrato_id,data_premio,valor\n"
    run_warehouse_job(store_copy, folder.root)
    for entity in ENTITIES:
        assert_same_rows(
            *(
                collect_rows(s.read(entity.table).select(*entity.stored_layout))
                for s in (store_copy, warehouse)
            )
        )


def test_contract_feed_rewrites_only_affected_kpi_partitions(spark, warehouse):
    def apply_feed(*rows) -> set[str]:
        with warehouse.change() as release:
            insert_contract_feed(release, records(spark, CONTRACTS, *rows))
        assert_kpi_matches_contracts(warehouse)
        return set(release.tables[KPI_TABLE].folders)

    initial_folders = set(warehouse.latest().tables[KPI_TABLE].folders)
    first_feed_folders = apply_feed(make_contract(11), make_contract(12, start="?"))
    assert initial_folders < first_feed_folders
    late_feed_folders = apply_feed(
        make_contract(13, start="2024-12-31"), make_contract(11, start="2020-01-01")
    )
    assert len(first_feed_folders) == len(late_feed_folders) == 3
    assert [
        folder.rsplit("=")[-1] for folder in late_feed_folders - first_feed_folders
    ] == ["2024-12-01"]
    assert apply_feed(make_contract(13, start="2024-12-31")) == late_feed_folders


def test_merge_upserts_latest_record_atomically_and_idempotently(
    spark, warehouse, monkeypatch
):
    latest_record = make_contract(
        10, value="99", enviado_em=SENT_AT + timedelta(days=1)
    )
    updates_df = records(
        spark, CONTRACTS, latest_record, make_contract(10, value="5"), make_contract(11)
    )
    before = collect_tables(warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(merge, "rebuild_kpi", fail)
        merge_contracts(warehouse, updates_df)
    assert collect_tables(warehouse) == before

    outcomes_df = merge_contracts(warehouse, updates_df).select("id", "outcome")
    assert dict(collect_rows(outcomes_df)) == {10: "updated", 11: "inserted"}
    after_merge = collect_tables(warehouse)
    assert after_merge[KPI_TABLE] == [(date(2025, 1, 1), 109)]
    assert (
        merge_contracts(warehouse, updates_df).isEmpty()
        and collect_tables(warehouse) == after_merge
    )


def test_schema_upgrade_is_idempotent_and_does_not_rewrite_data(spark, store):
    release = store.latest()
    legacy_df = stored(spark, CUSTOMERS, {"id": 1}).select(
        "id", "nome", "estado", "data_inicio"
    )
    release.replace(CUSTOMERS.table, legacy_df)
    folders = list(release.tables[CUSTOMERS.table].folders)
    for _ in range(2):
        upgrade_tables(release)
        assert release.read(CUSTOMERS.table).dtypes == list(
            get_current_schema(CUSTOMERS).items()
        )
    assert release.tables[CUSTOMERS.table].folders == folders
    assert collect_rows(release.read(CUSTOMERS.table)) == [(1, *[None] * 6)]
