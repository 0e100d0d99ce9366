"""Registry of streaming jobs and the feeds they read from the landing folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from bondmill.model import CONTRACTS, ENTITIES, PRIZES, REDEMPTIONS
from bondmill.sources.rate_answers import RESPONSE_SCHEMA
from bondmill.sources.store import Release, TableStore
from bondmill.streaming.confirmations import confirmation_status, track_confirmations
from bondmill.streaming.contracts import (
    MONTHLY_TOTALS,
    STATUS_TOTALS,
    load_contracts,
    track_monthly_contributions,
    track_status_totals,
)
from bondmill.streaming.feeds import read_feed
from bondmill.streaming.monitor import FEED_HEALTH, monitor_feeds
from bondmill.streaming.prizes import PRIZE_TOTALS, track_prizes_by_state
from bondmill.streaming.rates import SERIES, track_rate_series

RESPONSE_FEED = "respostas"
FEED_SCHEMAS = {entity.name: entity.raw_layout for entity in ENTITIES} | {
    RESPONSE_FEED: RESPONSE_SCHEMA
}


@dataclass(frozen=True)
class Job:
    """A streaming job definition: its writer factory, input feeds and result reader."""

    writer: Callable[..., DataStreamWriter]
    feeds: Sequence[str]
    result: Callable[[Release], DataFrame]


def _make_table_reader(name: str) -> Callable[[Release], DataFrame]:
    return lambda release: release.read(name)


JOBS = {
    "contract-load": Job(
        load_contracts, [CONTRACTS.name], _make_table_reader(CONTRACTS.table)
    ),
    "monthly-contributions": Job(
        track_monthly_contributions,
        [CONTRACTS.name],
        _make_table_reader(MONTHLY_TOTALS),
    ),
    "status-totals": Job(
        track_status_totals, [CONTRACTS.name], _make_table_reader(STATUS_TOTALS)
    ),
    "prizes-by-state": Job(
        track_prizes_by_state, [PRIZES.name], _make_table_reader(PRIZE_TOTALS)
    ),
    "redemption-confirmation": Job(
        track_confirmations, [REDEMPTIONS.name, CONTRACTS.name], confirmation_status
    ),
    "rate-series": Job(track_rate_series, [RESPONSE_FEED], _make_table_reader(SERIES)),
    "delivery-monitor": Job(
        monitor_feeds,
        [entity.name for entity in ENTITIES],
        _make_table_reader(FEED_HEALTH),
    ),
}


def build_job_writer(
    name: str, store: TableStore, landing_dir: str, warehouse: TableStore | None = None
) -> DataStreamWriter:
    """Build the named job's writer, which reads ``<landing_dir>/<feed>`` and writes to ``store``.

    Prize lookups use ``warehouse``, which defaults to ``store``.
    """
    job = JOBS[name]
    streams = [
        read_feed(store.spark, f"{landing_dir}/{feed}", FEED_SCHEMAS[feed])
        for feed in job.feeds
    ]
    if job.writer is track_prizes_by_state:
        return job.writer(store, *streams, warehouse=warehouse or store)
    return job.writer(store, *streams)
