"""End-to-end tests for typical CLI workflows."""

from __future__ import annotations

import pytest

from bondmill.catalog import QUERIES
from bondmill.cli import main
from bondmill.model import CONTRACTS
from bondmill.plans.warehouse.schema import YIELD_COLUMN
from bondmill.sources.dataset import Dataset
from bondmill.sources.store import TableStore
from tests.compare import collect_rows


@pytest.fixture
def run(spark, tmp_path, small_tables, capsys):
    """Run a CLI command and return its stdout. ``@`` expands to ``tmp_path`` and ``%`` to ``small_tables``."""

    def run_command(command: str, exit_code: int = 0) -> str:
        argv = [
            arg.replace("@", str(tmp_path)).replace("%", small_tables)
            for arg in command.split()
        ]
        assert main(argv) == exit_code
        return capsys.readouterr().out

    return run_command


def test_warehouse_load_and_report_end_to_end(spark, run, tmp_path):
    run("generate --delivery @/in --as-of 2025-06-30")
    run("rates --answers %/serie_respostas.parquet --rates @/rates")
    run(
        "load --delivery @/in --warehouse @/wh --truncate --rates @/rates --report @/report --installments 2"
    )
    contracts = TableStore(spark, f"{tmp_path}/wh").read(CONTRACTS.table)
    assert (
        contracts.count() == 600
        and contracts.filter(f"{YIELD_COLUMN} > 0").count() > 300
    )
    assert "250|" in run("show --store @/report indicators")
    assert "600|" in run("report --warehouse @/wh --report @/report")
    assert "fact_contrato" in run("sql --warehouse @/wh --database later")
    assert (
        spark.table("warehouse.dim_cliente").count()
        == spark.table("later.dim_cliente").count()
        == 250
    )
    run("dump --warehouse @/wh --delivery @/dump")
    run("merge --delivery @/dump --warehouse @/wh --out @/changes")
    assert spark.read.parquet(f"{tmp_path}/changes").isEmpty()


def test_bi_refresh_measures_and_export_end_to_end(spark, run, tmp_path):
    run("generate --delivery @/in --clientes 5 --contratos 40 --as-of 2025-06-30")
    assert "40|" in run("refresh --delivery @/in --bi @/bi --run-date 2025-06-30")
    run(
        "measures --bi @/bi --by tipo_titulo --where ano=2023,2024,2025 --out @/measures"
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/measures").selectExpr("sum(contratos)")
    ) == [(40,)]
    assert len(run("export --bi @/bi --exports @/csv").splitlines()) == 5


def test_adopted_tables_support_streaming_load_and_backfill(
    spark, run, tmp_path, small_tables
):
    data = Dataset(spark, small_tables)
    data.raw(CONTRACTS).write.parquet(f"{tmp_path}/landing/contratos")
    run("adopt --tables % --warehouse @/wh")
    run("adopt --tables % --warehouse @/wh", exit_code=1)
    run("stream contract-load --landing @/landing --store @/wh")
    run("backfill --warehouse @/wh --rates @/rates --answers %/serie_respostas.parquet")
    contracts = TableStore(spark, f"{tmp_path}/wh").read(CONTRACTS.table)
    assert (
        contracts.dropna(subset=[YIELD_COLUMN]).count()
        == contracts.count()
        > data.contracts.count()
    )


def test_queries_are_listed_and_run_by_name(run):
    assert [line.split(":")[0] for line in run("list").splitlines()] == list(QUERIES)
    assert "total_mensal" in run("query monthly_contributions --tables %")


def test_missing_delivery_returns_nonzero_exit_code(run, caplog):
    run("load --delivery @/nowhere --warehouse @/wh", exit_code=1)
    assert "clientes.csv" in caplog.text
