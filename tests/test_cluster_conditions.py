"""Tests for cluster conditions that do not arise in local mode: lost shuffle output and non-local file systems."""

from __future__ import annotations

import pytest

from bondmill.catalog import QUERIES
from bondmill.model import CONTRACTS
from bondmill.plans.warehouse.schema import register_existing_tables
from bondmill.sources.dataset import Dataset
from bondmill.sources.store import TableStore
from bondmill.streaming.contracts import load_contracts
from bondmill.streaming.replay import replay
from tests.compare import assert_matches_sql, get_expected_sql


@pytest.mark.parametrize(
    "name", ["warehouse_load", "contract_status_history", "customer_concentration"]
)
def test_recomputed_shuffles_give_the_same_result(
    spark, awkward_tables, as_if_large, lost_shuffles, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_tables), get_expected_sql(name), awkward_tables
    )
    assert lost_shuffles


def test_table_store_supports_non_local_hadoop_file_system(
    spark, small_tables, tmp_path
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shared.link./bonds", tmp_path.as_uri()
    )
    data = Dataset(spark, small_tables)
    warehouse = TableStore(spark, "viewfs://shared/bonds/my warehouse")
    register_existing_tables(warehouse, data, [CONTRACTS])
    replay(load_contracts, warehouse, data.raw(CONTRACTS), parts=2)
    inserted_df = (
        warehouse.read(CONTRACTS.table).dropna(subset=["source_linha"]).select("id")
    )
    assert_matches_sql(
        inserted_df,
        f"SELECT id FROM ({get_expected_sql('stream_contract_load')})",
        small_tables,
    )
