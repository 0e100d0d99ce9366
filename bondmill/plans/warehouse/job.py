"""The main job: load a delivery folder into the warehouse, update the KPI and publish the report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from bondmill.plans.report.datasets import publish_report
from bondmill.plans.warehouse.load import (
    VIOLATIONS,
    load_atomically,
    load_delivery,
    load_in_batches,
)
from bondmill.plans.warehouse.outlets import publish_tables
from bondmill.sources.delivery import read_delivery
from bondmill.sources.scratch import scratch_scope
from bondmill.sources.store import TableStore

log = logging.getLogger(__name__)


class DeliveryRejected(Exception):
    """Raised when an all-or-nothing load finds violations and leaves the warehouse unchanged."""


def run_warehouse_job(
    warehouse: TableStore,
    delivery_folder: str,
    *,
    truncate: bool = False,
    cdi: DataFrame | None = None,
    report_to: TableStore | None = None,
    database: str | None = None,
    all_or_nothing: bool = False,
    installments: int | None = None,
    hold_orphans: bool = False,
) -> None:
    """Load the four CSV files in ``delivery_folder``.

    ``truncate`` empties the warehouse first, a ``cdi`` series adds an estimated yield to new
    contracts, ``report_to`` receives the report datasets after the load, and ``database`` is the
    catalog database to register the tables in. By default, invalid records are quarantined and the
    rest are published in one commit. The mutually exclusive options ``all_or_nothing``,
    ``installments`` and ``hold_orphans`` select a different load mode.
    """
    if all_or_nothing + (installments is not None) + hold_orphans > 1:
        raise ValueError(
            "Choose at most one of all_or_nothing, installments and hold_orphans"
        )
    with scratch_scope():
        delivery = read_delivery(warehouse.spark, delivery_folder)
        load_options = {"truncate": truncate, "cdi": cdi}
        if all_or_nothing:
            if not load_atomically(warehouse, delivery, **load_options).committed:
                raise DeliveryRejected(
                    f"Nothing was loaded; see the table '{VIOLATIONS}'"
                )
        elif installments is not None:
            for entity, batch_number in load_in_batches(
                warehouse, delivery, installments, **load_options
            ):
                log.info(
                    "Published installment %d of %d of %s",
                    batch_number,
                    installments,
                    entity.name,
                )
        else:
            load_delivery(
                warehouse, delivery, hold_orphans=hold_orphans, **load_options
            )
    if database is not None:
        publish_tables(warehouse.latest(), database)
    if report_to is not None:
        report_after_load(warehouse, report_to)


def report_after_load(warehouse: TableStore, report_to: TableStore) -> None:
    """Publish the report. The load is already committed, so a failure here is only logged."""
    try:
        publish_report(warehouse.latest(), report_to)
    except Exception:
        log.exception("The load is complete, but its report failed")
