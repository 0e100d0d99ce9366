"""Tests for each catalog query against its reference SQL on realistic, edge-case and empty tables."""

from __future__ import annotations

import pytest

from bondmill.catalog import QUERIES
from bondmill.session import temporary_settings
from tests.compare import assert_matches_sql, get_expected_sql, collect_rows

EXACT_QUERIES = [name for name in QUERIES if get_expected_sql(name)]
INEXACT_QUERIES = [name for name in QUERIES if name not in EXACT_QUERIES]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_realistic_tables(spark, small_tables, name):
    result = QUERIES[name](spark, small_tables)
    assert assert_matches_sql(result, get_expected_sql(name), small_tables) > 0


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_edge_case_tables_in_non_utc_time_zone(
    spark, awkward_tables, as_if_large, name
):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        result = QUERIES[name](spark, awkward_tables)
        assert assert_matches_sql(result, get_expected_sql(name), awkward_tables) > 0


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_tables), get_expected_sql(name), empty_tables
    )


@pytest.mark.parametrize("name", INEXACT_QUERIES)
def test_inexact_queries_return_no_rows_on_empty_tables(spark, empty_tables, name):
    assert collect_rows(QUERIES[name](spark, empty_tables)) == []
