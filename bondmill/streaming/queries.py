"""Queries that replay the records in ``data_dir`` through the streaming jobs into scratch stores."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bondmill.model import CONTRACTS, CUSTOMERS, PRIZES, REDEMPTIONS
from bondmill.plans.warehouse.schema import SOURCE_LINE, trial_warehouse
from bondmill.sources.dataset import Dataset
from bondmill.sources.store import TableStore
from bondmill.streaming.confirmations import confirmation_status, track_confirmations
from bondmill.streaming.contracts import (
    MONTHLY_TOTALS,
    STATUS_TOTALS,
    load_contracts,
    track_monthly_contributions,
    track_status_totals,
)
from bondmill.streaming.monitor import FEED_HEALTH, monitor_feeds
from bondmill.streaming.prizes import PRIZE_TOTALS, track_prizes_by_state
from bondmill.streaming.rates import SERIES, track_rate_series
from bondmill.streaming.replay import replay


def stream_contract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream contract records into a copy of the stored table and return the inserted contracts."""
    dataset = Dataset(spark, data_dir)
    warehouse = replay(
        load_contracts, trial_warehouse(dataset, [CONTRACTS]), dataset.raw(CONTRACTS)
    )
    inserted = warehouse.read(CONTRACTS.table).dropna(subset=[SOURCE_LINE])
    return inserted.select(*CONTRACTS.stored_layout, col(SOURCE_LINE).alias("linha"))


def stream_monthly_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly contribution KPI incrementally from the contract stream."""
    records = Dataset(spark, data_dir).raw(CONTRACTS)
    return replay(track_monthly_contributions, TableStore.scratch(spark), records).read(
        MONTHLY_TOTALS
    )


def stream_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contracts by current status and type, adjusting the totals as updates arrive."""
    records = Dataset(spark, data_dir).raw(CONTRACTS)
    return replay(track_status_totals, TableStore.scratch(spark), records).read(
        STATUS_TOTALS
    )


def stream_prizes_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prize totals per state and month by joining streamed prizes to the warehouse."""
    dataset = Dataset(spark, data_dir)
    job = partial(
        track_prizes_by_state,
        warehouse=trial_warehouse(dataset, (CUSTOMERS, CONTRACTS)),
    )
    return replay(job, TableStore.scratch(spark), dataset.raw(PRIZES)).read(
        PRIZE_TOTALS
    )


def stream_redemption_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed redemption with the status changes that confirm it, if any."""
    feeds = Dataset(spark, data_dir).delivery((REDEMPTIONS, CONTRACTS)).values()
    return confirmation_status(
        replay(track_confirmations, TableStore.scratch(spark), *feeds).latest()
    )


def stream_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every rate series from streamed responses, applying revisions as they arrive."""
    responses = Dataset(spark, data_dir).rate_answers
    store = replay(
        track_rate_series, TableStore.scratch(spark), responses, position="resposta_id"
    )
    return store.read(SERIES)


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, null ids, invalid dates and late records in the four feeds over 7-day sliding windows."""
    feeds = Dataset(spark, data_dir).delivery().values()
    return replay(monitor_feeds, TableStore.scratch(spark), *feeds).read(FEED_HEALTH)
