"""Tests for the disk and shuffle footprint of a load. All records are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from bondmill.model import CONTRACTS, CUSTOMERS, PAYOUTS, PRIZES, REDEMPTIONS
from bondmill.operators.frames import conform_to_schema
from bondmill.plans.warehouse import validation
from bondmill.plans.warehouse.schema import import_tables
from bondmill.session import temporary_settings
from bondmill.sources import csv_records, replay
from bondmill.sources.delivery import read_delivery, write_delivery
from bondmill.sources.files import FileSystem
from bondmill.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.tables import make_delivery, stored


def size(spark, path: Path | str) -> int:
    return FileSystem(spark, str(path)).size(str(path))


@pytest.fixture
def customers(spark):
    df = spark.range(20_000).selectExpr(
        "id AS linha",
        "id",
        "concat('Cliente, \\n', id) AS nome",
        "string(date_add(DATE '2020-01-01', int(id % 999))) AS data_inicio",
        "timestamp_seconds(1735689600 + 61 * id) AS enviado_em",
    )
    return conform_to_schema(df, CUSTOMERS.raw_layout)


def test_replayed_files_are_compressed_and_round_trip(spark, customers, tmp_path):
    write_delivery({CUSTOMERS: customers}, str(tmp_path))
    with replay.delivered_files(spark, {CUSTOMERS: customers}) as replay_dir:
        with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
            replayed_df = read_delivery(spark, replay_dir, [CUSTOMERS])[CUSTOMERS]
        assert_same_rows(collect_rows(replayed_df), collect_rows(customers))
        assert size(spark, replay_dir) < size(spark, tmp_path) / 3


def test_replay_avoids_shuffle_for_a_few_megabytes_per_core(spark, monkeypatch, capsys):
    monkeypatch.setattr(
        replay, "write_delivery", lambda delivery, *_, **__: delivery[PRIZES].explain()
    )
    df = spark.range(500_000 * spark.sparkContext.defaultParallelism)
    with replay.delivered_files(spark, {PRIZES: df}):
        plan = capsys.readouterr().out
    assert "Range" in plan and "Exchange" not in plan


def test_csv_reader_intermediate_files_are_smaller_than_default(
    spark, customers, tmp_path, monkeypatch
):
    def measure_materialized_bytes() -> int:
        df = csv_records.read_records(spark, str(tmp_path / CUSTOMERS.file_name)).rows
        return sum(size(spark, file) for file in df.inputFiles())

    write_delivery({CUSTOMERS: customers}, str(tmp_path))
    compressed_bytes = measure_materialized_bytes()
    monkeypatch.setattr(csv_records, "materialize", materialize)
    assert compressed_bytes < 0.6 * measure_materialized_bytes()


def test_prize_and_redemption_validation_scans_contracts_once(
    spark, store, monkeypatch
):
    contract_scans = []

    def materialize_spy(df):
        contract_scans.append(
            any(f"/{CONTRACTS.table}/" in file for file in df.inputFiles())
        )
        return materialize(df)

    import_tables(store, {CONTRACTS: stored(spark, CONTRACTS, {"id": 10})})
    delivery = make_delivery(
        spark,
        contratos=[{"id": 11}],
        premios=[{"id": n, "contrato_id": n} for n in (10, 12, 13)],
        resgates=[{"id": n, "contrato_id": n} for n in (11, 13, 14)],
    )
    monkeypatch.setattr(validation, "materialize", materialize_spy)
    results = validation.check_delivery(store.latest(), delivery)
    accepted = {
        entity: collect_rows(results[entity].accepted.select("id"))
        for entity in PAYOUTS
    }
    rejected = {
        entity: sorted(collect_rows(results[entity].rejected.select("id")))
        for entity in PAYOUTS
    }
    assert accepted == {PRIZES: [(10,)], REDEMPTIONS: [(11,)]}
    assert rejected == {PRIZES: [(12,), (13,)], REDEMPTIONS: [(13,), (14,)]}
    assert sum(contract_scans) == 1
