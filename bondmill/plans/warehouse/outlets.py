"""Expose the warehouse to external tools as SQL views or CSV exports."""

from __future__ import annotations

from bondmill.concurrency import run_concurrently
from bondmill.model import ENTITIES
from bondmill.operators.frames import conform_to_schema
from bondmill.plans.warehouse.kpi import KPI_TABLE
from bondmill.plans.warehouse.schema import read_tables
from bondmill.sources.csv_files import CsvFolder
from bondmill.sources.sql_names import publish_view
from bondmill.sources.store import Release


def publish_tables(warehouse: Release, database: str) -> None:
    """Publish this release's four entity tables and KPI table as views in a catalog database.

    Use a separate database for the BI views, as they have the same names.
    """
    spark = warehouse.store.spark
    tables = warehouse.tables.keys() & {
        KPI_TABLE,
        *(entity.table for entity in ENTITIES),
    }
    run_concurrently(
        spark, tables, lambda table: publish_view(warehouse, table, database, table)
    )


def export_tables(warehouse: Release, folder: CsvFolder) -> None:
    """Export the four entity tables as CSV, using delivery file names so another warehouse can load them."""
    tables = read_tables(warehouse).items()
    folder.publish(
        {
            entity.file_name: conform_to_schema(df, entity.stored_layout)
            for entity, df in tables
        }
    )
