"""Tests for streaming jobs across micro-batch boundaries, crashes and lost checkpoints."""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from bondmill.catalog import QUERIES
from bondmill.model import CONTRACTS, REDEMPTIONS
from bondmill.operators.pruning import build_range_filter
from bondmill.plans.warehouse.quarantine import QUARANTINE
from bondmill.sources.rate_answers import RESPONSE_SCHEMA
from bondmill.sources.scratch import materialize
from bondmill.sources.store import TableStore
from bondmill.streaming import sink
from bondmill.streaming.confirmations import confirmation_status
from bondmill.streaming.contracts import MONTHLY_TOTALS, STATUS_TOTALS
from bondmill.streaming.jobs import RESPONSE_FEED, build_job_writer
from bondmill.streaming.rates import SERIES
from bondmill.streaming.sink import apply_batch
from tests.compare import assert_matches_sql, get_expected_sql, collect_rows
from tests.tables import SENT_AT, make_df, records


@pytest.fixture
def catch_up(store, tmp_path):
    """Return a helper that appends rows to the named feeds and runs a job on all available data."""

    def run_job(job: str, **feeds) -> None:
        for feed, df in feeds.items():
            df.write.mode("append").parquet(str(tmp_path / feed))
        build_job_writer(job, store, str(tmp_path)).trigger(
            availableNow=True
        ).start().awaitTermination()

    return run_job


def update(line_number, contract_id, value=10, hours=0.0, **overrides) -> dict:
    sent_at = SENT_AT + timedelta(hours=hours)
    defaults = {"valor_mensal": Decimal(value), "data_inicio": "2025-01-05"}
    return {
        "linha": line_number,
        "id": contract_id,
        "enviado_em": sent_at,
        **defaults,
        **overrides,
    }


@pytest.mark.parametrize(
    "is_published", [False, True], ids=["before publishing", "after publishing"]
)
@pytest.mark.parametrize("job", ["contract-load", "monthly-contributions"])
def test_batch_is_applied_exactly_once_after_crash(
    spark, store, catch_up, monkeypatch, job, is_published
):
    original_publish = TableStore.publish

    def crash_on_publish(store, release):
        if is_published:
            original_publish(store, release)
        raise OSError("made-up crash")

    catch_up(
        job, contratos=records(spark, CONTRACTS, update(2, 1, 99), update(1, 1, 1))
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(TableStore, "publish", crash_on_publish)
        catch_up(
            job,
            contratos=records(
                spark, CONTRACTS, update(3, 1, 99), update(4, 2, 2), update(5, None)
            ),
        )
    catch_up(
        job,
        contratos=records(
            spark, CONTRACTS, update(6, 2, 99), update(7, 3, 4, hours=-9_000)
        ),
    )

    if job == "contract-load":
        loaded_df = store.read(CONTRACTS.table).select("id", "valor_mensal")
        assert sorted(collect_rows(loaded_df)) == [(1, 1), (2, 2), (3, 4)]
        assert collect_rows(store.read(QUARANTINE).select("linha")) == [(5,)]
    else:
        assert collect_rows(store.read(MONTHLY_TOTALS)) == [(date(2025, 1, 1), 3, 7)]


def test_stale_checkpoint_is_rejected(spark, store):
    apply_batch(store, "job", lambda release, df: None, spark.range(1), 3)
    with pytest.raises(RuntimeError, match="checkpoint"):
        apply_batch(store, "job", lambda release, df: None, spark.range(1), 0)


def test_status_totals_apply_new_updates_and_ignore_stale_ones(spark, store, catch_up):
    def run_status_totals(*updates):
        catch_up("status-totals", contratos=records(spark, CONTRACTS, *updates))
        return sorted(collect_rows(store.read(STATUS_TOTALS).drop("tipo_titulo")))

    assert run_status_totals(update(1, 1, 10, status="ativo ")) == [("ATIVO", 1, 10)]
    assert run_status_totals(update(2, 1, 20, status="RESGATADO")) == [
        ("RESGATADO", 1, 20)
    ]
    assert run_status_totals(update(3, 1, 30, hours=-1, status="CANCELADO")) == [
        ("RESGATADO", 1, 20)
    ]


def test_confirmations_match_payments_regardless_of_arrival_order(
    spark, store, catch_up
):
    def run_confirmations(payments, *updates):
        redeemed_updates = [{**row, "status": "RESGATADO"} for row in updates]
        catch_up(
            "redemption-confirmation",
            resgates=records(spark, REDEMPTIONS, *payments),
            contratos=records(spark, CONTRACTS, *redeemed_updates),
        )
        return collect_rows(
            confirmation_status(store.latest()).select(
                "confirmations", "confirming_linha"
            )
        )

    assert (
        run_confirmations([], update(1, 7, hours=-168.001), update(2, 7, hours=-168))
        == []
    )
    assert run_confirmations(
        [{"id": None, "contrato_id": 7}], update(3, 7), update(4, 8)
    ) == [(2, 2)]
    assert run_confirmations(
        [], update(5, 7, hours=168), update(6, 7, hours=168.001)
    ) == [(3, 2)]


def test_rate_series_handles_out_of_order_and_duplicate_responses(
    spark, store, catch_up
):
    def run_rate_series(*response_ids):
        bodies = [
            (n, json.dumps([{"data": "02/01/2024", "valor": n}])) for n in response_ids
        ]
        responses = [
            {"resposta_id": n, "serie": 12, "http_status": 200, "corpo": body}
            for n, body in bodies
        ]
        error_response = {"resposta_id": 99, "serie": 12, "http_status": 500}
        catch_up(
            "rate-series",
            **{
                RESPONSE_FEED: make_df(
                    spark, RESPONSE_SCHEMA, [*responses, error_response]
                )
            },
        )
        return collect_rows(
            store.read(SERIES).select("valor", "resposta_id", "answers")
        )

    assert run_rate_series(5, 5) == [(5.0, 5, 1)]
    assert run_rate_series(3, 5) == [(5.0, 5, 2)]
    assert run_rate_series(3, 8) == [(8.0, 8, 3)]


def test_deduplication_state_uses_rocksdb_changelog_checkpointing(
    spark, catch_up, tmp_path
):
    catch_up("monthly-contributions", contratos=records(spark, CONTRACTS, update(1, 1)))
    assert list(tmp_path.rglob("*.changelog")) and not list(tmp_path.rglob("*.delta"))


def test_compaction_limits_folder_count_without_rewriting_large_folder(spark, store):
    release = store.latest()
    release.replace("t", spark.range(-100_000, 0))
    (large_folder,) = release.tables["t"].folders
    for batch_id in range(30):
        release.append("t", spark.range(batch_id, batch_id + 1, numPartitions=1))
        sink.compact_table(release, "t", "id")
        folders = release.tables["t"].folders
        assert len(folders) <= sink.MAX_FOLDERS and folders[0] == large_folder
    assert sorted(collect_rows(release.read("t").filter("id >= 0"))) == [
        (batch_id,) for batch_id in range(30)
    ]


@pytest.mark.parametrize(
    "name",
    ["stream_contract_load", "stream_status_totals", "stream_redemption_confirmation"],
)
def test_compaction_after_every_batch_preserves_results(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr(sink, "MAX_FOLDERS", 1)
    assert_matches_sql(
        QUERIES[name](spark, awkward_tables), get_expected_sql(name), awkward_tables
    )


def test_range_filter_is_pushed_down_and_not_widened_by_outlier_key(spark):
    batch_df = spark.createDataFrame([(5,), (None,), (9_000,), (9_010,)], "id long")
    filtered_df = materialize(spark.range(10_000)).filter(
        build_range_filter(batch_df, "id", radius=2)
    )
    assert sorted(row_id for (row_id,) in collect_rows(filtered_df)) == [
        *range(3, 8),
        *range(8_998, 9_013),
    ]
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(id,3)" in plan
