"""Create, upgrade and truncate the warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from bondmill.concurrency import run_concurrently_on_frames
from bondmill.model import CONTRACTS, ENTITIES, YIELD, Entity, TableSchema
from bondmill.plans.warehouse.kpi import rebuild_kpi
from bondmill.plans.warehouse.quarantine import QUARANTINE, QUARANTINE_SCHEMA
from bondmill.sources.dataset import Dataset
from bondmill.sources.store import Release, TableStore

YIELD_COLUMN = "rentabilidade_estim"
# Lineage columns: the delivery number and file position of each row's source record.
SOURCE_DELIVERY = "source_delivery"
SOURCE_LINE = "source_linha"


def pending_table_name(entity: Entity) -> str:
    """Return the name of the table that holds the entity's orphan records until their parent arrives."""
    return f"pending_{entity.name}"


def get_current_schema(entity: Entity) -> TableSchema:
    derived_cols = {YIELD_COLUMN: YIELD} if entity is CONTRACTS else {}
    return {**entity.stored_layout, **derived_cols}


def upgrade_tables(release: Release, entities: Iterable[Entity] = ENTITIES) -> None:
    """Create missing tables and columns. This is idempotent and does not rewrite any rows."""
    for entity in entities:
        release.ensure(entity.table, get_current_schema(entity))


def prepare_for_load(release: Release, *, truncate: bool = False) -> None:
    """Upgrade the tables and ensure the lineage columns and quarantine table exist.

    ``truncate`` also empties the four entity tables and their pending tables, preserving their schemas.
    """
    upgrade_tables(release)
    release.ensure(QUARANTINE, QUARANTINE_SCHEMA)
    for entity in ENTITIES:
        release.ensure(entity.table, {SOURCE_LINE: "bigint", SOURCE_DELIVERY: "int"})
        if truncate:
            for table in release.tables.keys() & {
                entity.table,
                pending_table_name(entity),
            }:
                release.truncate(table)


def read_tables(release: Release) -> dict[Entity, DataFrame]:
    return {entity: release.read(entity.table) for entity in ENTITIES}


def register_existing_tables(
    store: TableStore, dataset: Dataset, entities: Iterable[Entity] = ENTITIES
) -> None:
    """Initialize a warehouse from existing tables. Their files are referenced in place and never modified."""
    with store.change() as release:
        _require_empty_warehouse(release)
        for entity in entities:
            release.adopt(
                entity.table, dataset.path(entity.table), entity.stored_layout
            )


def import_tables(store: TableStore, tables: Mapping[Entity, DataFrame]) -> None:
    """Initialize a warehouse by copying tables from an external source, such as a database."""
    with store.change() as release:
        _require_empty_warehouse(release)
        prepare_for_load(release)
        run_concurrently_on_frames(
            {entity.table: df for entity, df in tables.items()}, release.append
        )
        rebuild_kpi(release)


def trial_warehouse(
    dataset: Dataset, entities: Iterable[Entity] = ENTITIES
) -> TableStore:
    """Create a writable, zero-copy clone of the stored tables in a scratch store."""
    store = TableStore.scratch(dataset.spark)
    register_existing_tables(store, dataset, entities)
    return store


def _require_empty_warehouse(release: Release) -> None:
    if release.tables:
        raise FileExistsError(f"{release.store.root} already holds tables")
