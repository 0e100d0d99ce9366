"""Tests for rate snapshots during outages and the yields derived from them."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest

from bondmill.model import CONTRACTS
from bondmill.plans.rates.series import pivot_series
from bondmill.plans.rates.snapshots import (
    get_cdi_with_fallback,
    read_snapshot,
    refresh_snapshots,
)
from bondmill.plans.rates.yields import backfill_yields, with_estimated_yield
from bondmill.plans.warehouse.schema import YIELD_COLUMN
from bondmill.sources.csv_files import CsvFolder
from bondmill.sources.rate_answers import RESPONSE_SCHEMA, CDI, IPCA
from tests.compare import collect_rows
from tests.tables import make_df, stored


def answers(spark, **series: dict[str, float]):
    series_codes = {"cdi": CDI.code, "ipca": IPCA.code}
    rows = [
        {
            "resposta_id": series_codes[name],
            "serie": series_codes[name],
            "http_status": 200,
            "corpo": json.dumps(
                [{"data": day, "valor": value} for day, value in observations.items()]
            ),
        }
        for name, observations in series.items()
    ]
    return make_df(spark, RESPONSE_SCHEMA, rows)


def cdi(spark, *rates: tuple[date, float]):
    return make_df(spark, CDI.layout, [dict(zip(CDI.layout, rate)) for rate in rates])


def collect_yields(contracts_df) -> dict:
    return dict(collect_rows(contracts_df.select("id", YIELD_COLUMN)))


@pytest.fixture
def contracts(spark):
    start_dates = [date(2024, 1, 20), date(2024, 2, 1), None]
    return stored(
        spark,
        CONTRACTS,
        *({"id": n, "data_inicio": start} for n, start in enumerate(start_dates)),
    )


def test_outage_preserves_existing_snapshots(spark, tmp_path):
    folder = CsvFolder(spark, str(tmp_path / "rates"))

    def collect_snapshots():
        return [
            sorted(collect_rows(read_snapshot(folder, series)))
            for series in (CDI, IPCA)
        ]

    responses_df = answers(
        spark, cdi={"03/01/2024": 13.0, "02/01/2024": 12.0}, ipca={"01/01/2024": 0.5}
    )
    assert refresh_snapshots(folder, responses_df) == [CDI, IPCA]
    assert (
        tmp_path / "rates/cdi.csv"
    ).read_text() == "data,cdi_aa\n2024-01-02,12.0\n2024-01-03,13.0\n"

    before = collect_snapshots()
    assert refresh_snapshots(folder, answers(spark, ipca={"01/02/2024": 0.9})) == []
    assert (
        collect_snapshots() == before
        and sorted(collect_rows(get_cdi_with_fallback(folder, answers(spark))))
        == before[0]
    )

    assert refresh_snapshots(folder, answers(spark, cdi={"04/01/2024": 14.0})) == [CDI]
    assert collect_snapshots() == [[(date(2024, 1, 4), 14.0)], before[1]]


def test_reads_externally_written_snapshot_and_treats_missing_as_empty(spark, tmp_path):
    folder = CsvFolder(spark, str(tmp_path))
    refresh_snapshots(folder, answers(spark, cdi={"04/01/2024": 14.0}))
    (tmp_path / "cdi.csv").write_bytes(
        b"\xef\xbb\xbfcdi_aa,data\r\n12.0,2024-01-02\r\n"
    )
    assert [path.name for path in tmp_path.iterdir()] == ["cdi.csv"]
    assert collect_rows(get_cdi_with_fallback(folder, None)) == [
        (date(2024, 1, 2), 12.0)
    ]
    assert collect_rows(read_snapshot(folder, IPCA)) == []


@pytest.mark.parametrize(
    "first, last, expected",
    [(None, None, [1, 2, 3]), (2, None, [2, 3]), (None, 2, [1, 2])],
)
def test_pivot_series_supports_open_ended_date_ranges(spark, first, last, expected):
    responses_df = answers(spark, cdi={f"0{day}/01/2024": 10.0 for day in (1, 2, 3)})
    date_range = [day and date(2024, 1, day) for day in (first, last)]
    assert (
        sorted(
            row[0].day for row in collect_rows(pivot_series(responses_df, *date_range))
        )
        == expected
    )


def test_yield_is_zero_for_rate_gaps_and_null_without_valid_rates(
    spark, contracts, caplog
):
    january_rates_df = cdi(
        spark,
        (date(2024, 1, 1), 1000.0),
        (date(2024, 1, 2), 12.0),
        (date(2024, 1, 3), 11.0),
    )
    assert collect_yields(with_estimated_yield(contracts, january_rates_df)) == {
        0: Decimal("0.12"),
        1: 0,
        2: 0,
    }
    invalid_rates_df = cdi(spark, (date(2024, 1, 1), -100.0))
    assert collect_yields(with_estimated_yield(contracts, invalid_rates_df)) == {
        0: None,
        1: None,
        2: None,
    }
    assert caplog.text.count("No CDI rate was found") == 1


def test_backfill_updates_only_missing_yields(spark, store, contracts):
    with store.change() as release:
        release.replace(CONTRACTS.table, contracts)
    assert set(collect_yields(backfill_yields(store, cdi(spark))).values()) == {None}
    for rate in (12.0, 99.0):
        backfilled_df = backfill_yields(store, cdi(spark, (date(2024, 1, 2), rate)))
        assert collect_yields(backfilled_df) == {0: Decimal("0.12"), 1: 0, 2: 0}
    assert sorted(
        collect_rows(store.read(CONTRACTS.table).drop(YIELD_COLUMN))
    ) == sorted(collect_rows(contracts))
