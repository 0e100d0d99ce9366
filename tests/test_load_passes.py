"""Tests for load scan counts and edge-case row handling. All records are synthetic."""

from __future__ import annotations

import re
from collections.abc import Callable
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from bondmill.model import CONTRACTS, CUSTOMERS, ENTITIES, FACTS, PRIZES, REDEMPTIONS
from bondmill.plans.warehouse.load import load_delivery
from bondmill.plans.warehouse.quarantine import QUARANTINE
from bondmill.plans.warehouse.queries import held_records_load
from bondmill.plans.warehouse.schema import (
    SOURCE_LINE,
    import_tables,
    pending_table_name,
    trial_warehouse,
)
from bondmill.session import temporary_settings
from bondmill.sources import csv_records
from bondmill.sources.dataset import Dataset
from bondmill.sources.delivery import read_delivery
from bondmill.sources.scratch import materialize
from bondmill.sources.sql_names import publish_view
from tests.compare import assert_same_rows, collect_rows
from tests.tables import make_delivery, records, stored


@pytest.fixture
def passes_over(monkeypatch) -> Callable[[DataFrame], int]:
    """Return a function that counts the Parquet writes so far that scanned a DataFrame's input files."""
    inputs_per_write = []
    original_write = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        inputs_per_write.append(set(writer._df.inputFiles()))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return lambda df: sum(
        not files.isdisjoint(df.inputFiles()) for files in inputs_per_write
    )


def test_load_with_hold_orphans_computes_existing_ids_and_rejects_once(
    spark, small_tables, passes_over
):
    dataset = Dataset(spark, small_tables)
    load_delivery(
        trial_warehouse(dataset), dataset.delivery(), hold_orphans=True, number=1
    )
    scan_counts = {entity: passes_over(dataset.stored(entity)) for entity in ENTITIES}
    # The second scan of the contracts table rebuilds the KPI.
    assert scan_counts == {CUSTOMERS: 1, CONTRACTS: 2, PRIZES: 1, REDEMPTIONS: 1}
    # One scan each for parent IDs, record IDs, rejected records and new rows.
    assert [passes_over(dataset.raw(entity)) for entity in FACTS] == [4, 4, 4]


def test_load_outcomes_are_read_from_written_output(spark, small_tables, capsys):
    outcomes_df = held_records_load(spark, small_tables)
    outcomes_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert not any(small_tables in file for file in outcomes_df.inputFiles())


def test_releases_differ_only_in_appended_or_compacted_directories(spark, store):
    with store.change() as initial:
        initial.replace("t", spark.range(2))
    with store.change() as appended:
        appended.append("t", spark.range(2, 3))
    with store.change() as compacted:
        compacted.compact("t")
    assert collect_rows(appended.read_unshared("t", initial)) == [(2,)]
    assert collect_rows(initial.read_unshared("t", appended)) == []
    assert sorted(collect_rows(compacted.read_unshared("t", initial))) == [
        (0,),
        (1,),
        (2,),
    ]
    assert sorted(collect_rows(initial.read_unshared("t", compacted))) == [(0,), (1,)]


@pytest.mark.parametrize("hold_orphans", [False, True])
def test_null_and_duplicate_ids_do_not_lose_or_duplicate_records(
    spark, store, as_if_large, hold_orphans
):
    existing_rows = [{"id": 1}, {"id": 1}, {"id": None}]
    import_tables(
        store,
        {
            entity: stored(spark, entity, *existing_rows)
            for entity in (CUSTOMERS, CONTRACTS)
        },
    )
    incoming_ids = [
        (1, 1),
        (1, 99),
        (2, 99),
        (2, 1),
        (2, 2),
        (3, 99),
        (3, 99),
        (4, None),
        (None, 99),
    ]
    delivery = make_delivery(
        spark,
        clientes=[{"id": 1}, {"id": 2}, {"id": 2}],
        contratos=[
            *(
                {"id": contract_id, "cliente_id": customer_id}
                for contract_id, customer_id in incoming_ids
            ),
            {"id": 5, "valor_mensal": Decimal("10000000000")},
        ],
        premios=[
            {"id": record_id, "contrato_id": record_id} for record_id in (1, 2, 3, 5)
        ],
    )
    load_delivery(store, delivery, hold_orphans=hold_orphans)

    def get_line_numbers(table: str, column: str) -> list[int]:
        return sorted(
            line for (line,) in collect_rows(store.read(table).select(column).dropna())
        )

    assert [get_line_numbers(entity.table, SOURCE_LINE) for entity in ENTITIES] == [
        [2],
        [4, 8],
        [1, 2],
        [],
    ]
    rejected = [("contratos", 9), ("contratos", 10)]
    if hold_orphans:
        assert [
            get_line_numbers(pending_table_name(entity), "linha") for entity in FACTS
        ] == [[6, 7], [3, 4], []]
    else:
        rejected += [
            *(("contratos", line) for line in (2, 3, 6, 7)),
            ("premios", 3),
            ("premios", 4),
        ]
    assert_same_rows(
        collect_rows(store.read(QUARANTINE).select("entity", "linha")), rejected
    )


def test_child_only_delivery_is_validated_against_stored_parents(spark, store):
    import_tables(store, {CONTRACTS: stored(spark, CONTRACTS, {"id": 1})})
    prizes = records(
        spark,
        PRIZES,
        *({"id": record_id, "contrato_id": record_id} for record_id in (1, 2)),
    )
    load_delivery(store, {PRIZES: prizes})
    assert collect_rows(store.read(PRIZES.table).select("id")) == [(1,)]
    assert collect_rows(store.read(QUARANTINE).select("id", "reason")) == [
        (2, "unknown_parent")
    ]


def read_parts(spark, directory, *parts: str) -> csv_records.CsvRecords:
    for index, content in enumerate(parts):
        (directory / str(index)).write_bytes(content.encode())
    return csv_records.read_records(spark, str(directory))


def test_skips_header_search_when_part_files_share_first_line(spark, tmp_path):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        parsed = read_parts(
            spark, tmp_path, "id,nome\n1,Ana\n", "id,nome\n", "id,nome\nid,nome\n"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    # One job reads the first line, one materializes all lines, and two aggregate the materialized data.
    assert len(sc.statusTracker().getJobIdsForGroup(tmp_path.name)) <= 4
    assert parsed.header == ["id", "nome"]
    assert sorted(collect_rows(parsed.rows)) == [(1, ["1", "Ana"]), (2, ["id", "nome"])]


@pytest.mark.parametrize(
    "opening", ["id,nome\r\n", '"id",nome\n', " \nid,nome\n", "\ufeffid,nome\n"]
)
def test_accepts_header_format_differences_between_part_files(spark, tmp_path, opening):
    parsed = read_parts(spark, tmp_path, "id,nome\n1,\n", "", f"{opening}2,Bia\n")
    assert parsed.header == ["id", "nome"]
    assert sorted(collect_rows(parsed.rows)) == [(1, ["1", ""]), (2, ["2", "Bia"])]


def test_drops_file_name_column_before_shuffle(spark, tmp_path, monkeypatch):
    materialized_columns = []

    def materialize_spy(df):
        materialized_columns.append(df.columns)
        return materialize(df)

    monkeypatch.setattr(csv_records, "materialize", materialize_spy)
    parsed = read_parts(spark, tmp_path, 'id,nome\n1,"A\nB"\n', 'id,nome\n\n2,"C\nD"\n')
    assert sorted(collect_rows(parsed.rows)) == [(1, ["1", "A\nB"]), (2, ["2", "C\nD"])]
    assert ["file" in columns for columns in materialized_columns] == [True, False]


@pytest.mark.parametrize("entity", [CUSTOMERS, CONTRACTS], ids=repr)
def test_type_casting_codegen_stays_within_jit_limit(
    spark, tmp_path, monkeypatch, capsys, entity
):
    def explain_codegen(df):
        df.explain("codegen")
        return df

    monkeypatch.setattr("bondmill.sources.delivery.materialize", explain_codegen)
    (tmp_path / entity.file_name).write_text(",".join(entity.raw_layout))
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        read_delivery(spark, str(tmp_path), [entity])
    # HotSpot does not JIT-compile methods larger than 8,000 bytes.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8_000
    )


def test_view_reads_multiple_loads_in_single_scan(spark, store, capsys):
    release = store.latest()
    release.ensure("t", {"id": "bigint"})
    for row_count in range(4):
        release.append("t", spark.range(row_count))
    view_df = spark.table(publish_view(release, "t", "passes", "loads"))
    view_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert sorted(collect_rows(view_df)) == [(0,), (0,), (0,), (1,), (1,), (2,)]


def test_view_handles_nulls_duplicates_and_schema_evolution(spark, store, tmp_path):
    spark.createDataFrame([(None,), (1,), (1,)], "id bigint").write.parquet(
        str(tmp_path / "adopted")
    )
    release = store.latest()
    release.adopt("t", str(tmp_path / "adopted"), {"id": "bigint"})
    release.append("t", spark.range(2, 3))
    release.ensure("t", {"o nome": "string"})
    for record_id in (3, 4):
        release.append(
            "t",
            spark.range(record_id, record_id + 1).selectExpr("id", "'Ana' AS `o nome`"),
        )
    view_df = spark.table(publish_view(release, "t", "passes", "grown"))
    assert view_df.dtypes == [("id", "bigint"), ("o nome", "string")]
    assert_same_rows(
        collect_rows(view_df),
        [(None, None), (1, None), (1, None), (2, None), (3, "Ana"), (4, "Ana")],
    )
    assert sorted(collect_rows(view_df.filter("`o nome` = 'Ana'").select("id"))) == [
        (3,),
        (4,),
    ]
