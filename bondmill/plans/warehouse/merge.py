"""Upsert contracts so that status and value changes are applied to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from bondmill.model import CONTRACTS
from bondmill.operators.dedup import last_per_key
from bondmill.operators.joins import anti_join, prefilter_by_keys
from bondmill.plans.warehouse.kpi import KPI_TABLE, rebuild_kpi
from bondmill.plans.warehouse.schema import SOURCE_LINE, prepare_for_load
from bondmill.plans.warehouse.validation import clean_records, filter_storable
from bondmill.sources.store import TableStore

CHANGES = "contract_changes"


def contract_changes(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return each contract's latest record if it is new (``inserted``) or changed (``updated``)."""
    latest = last_per_key(
        filter_storable(records, CONTRACTS), ["id"], ["enviado_em", "linha"]
    )
    row_struct = struct(*CONTRACTS.stored_layout)
    existing = prefilter_by_keys(stored, records, ["id"]).select(
        "id", row_struct.alias("before")
    )
    outcome = when(col("before").isNull(), "inserted").otherwise("updated")
    return (
        clean_records(latest, CONTRACTS)
        .join(existing, "id", "left")
        .filter(~col("before").eqNullSafe(row_struct))
        .select(
            *CONTRACTS.stored_layout,
            col("linha").alias(SOURCE_LINE),
            outcome.alias("outcome"),
        )
    )


def merge_contracts(store: TableStore, records: DataFrame) -> DataFrame:
    """Upsert each contract's latest record, replacing the entire row, and return the changes.

    An updated row loses its estimated yield until the next backfill. The previous table version stays
    readable until the merged one is published, along with its changes and the KPI.
    """
    with store.change() as release:
        prepare_for_load(release)
        stored = release.read(CONTRACTS.table)
        changes = release.replace(CHANGES, contract_changes(stored, records))
        updates = changes.filter(col("outcome") == "updated")
        if not updates.isEmpty():
            release.replace(CONTRACTS.table, anti_join(stored, updates, ["id"]))
        release.append(CONTRACTS.table, changes)
        if KPI_TABLE in release.tables:
            rebuild_kpi(release)
    return changes
