"""Tests for the side outputs of branch file ingestion, such as reject tables. All files are synthetic."""

from __future__ import annotations

from datetime import date

from bondmill.model import FACTS, REDEMPTIONS
from bondmill.plans.bi.schema import get_bi_schema
from bondmill.plans.branch_files.ingest import (
    CUSTOMER_REJECTS,
    FACT_REJECTS,
    ingest_customer_files,
    ingest_fact_files,
)
from bondmill.sources.csv_text import FILE_SCHEMA
from tests.compare import assert_same_rows, collect_rows
from tests.tables import make_df


def files(spark, file_name: str, *contents: str):
    rows = [
        dict(zip(FILE_SCHEMA, (file_id, file_name, content)))
        for file_id, content in enumerate(contents)
    ]
    return make_df(spark, FILE_SCHEMA, rows)


def test_rejects_wrong_field_counts_and_unknown_headers(spark, store):
    files_df = files(
        spark,
        "clientes.csv",
        "nome,obs\nAna\nBia,x\n",
        "id;nome\n1;Ana\n2;Bia\n",
        "",
        "id\n",
    )
    loaded_df = ingest_customer_files(store, files_df)
    assert collect_rows(loaded_df.select("arquivo_id", "record_no", "id", "nome")) == [
        (0, 2, None, "Bia")
    ]
    assert_same_rows(
        collect_rows(store.read(CUSTOMER_REJECTS).drop("entity")),
        [
            (0, 1, "wrong_field_count", "Ana"),
            (1, None, "no_known_column", "id;nome"),
            (2, None, "no_known_column", ""),
        ],
    )


def test_facts_use_bi_schema_and_prefer_source_column_over_alias(spark, store):
    files_df = files(
        spark,
        "resgates.csv",
        "valor_resgate,data_ref,id,valor\n9,2025-01-02,1,\n",
        "valor\n5\n",
    )
    tables = ingest_fact_files(store, files_df)
    assert all(
        tables[entity].dtypes[2:] == list(get_bi_schema(entity).items())
        for entity in FACTS
    )
    assert collect_rows(tables[REDEMPTIONS]) == [
        (0, 1, 1, None, date(2025, 1, 2), None)
    ]
    assert collect_rows(store.read(FACT_REJECTS)) == [
        ("resgates", 1, None, "no_id_column", "valor")
    ]
