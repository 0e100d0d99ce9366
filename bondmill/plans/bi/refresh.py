"""The BI full-refresh job. Unlike the warehouse, the BI tables contain only the latest delivery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bondmill.concurrency import run_concurrently_on_frames
from bondmill.functions.text import empty_to_null
from bondmill.model import ENTITIES, FACTS, Delivery, Entity
from bondmill.operators.dedup import first_per_key
from bondmill.operators.frames import row_counts
from bondmill.operators.joins import lookup_join
from bondmill.operators.sizing import fits_broadcast
from bondmill.plans.bi.calendar import extend_calendar
from bondmill.plans.bi.schema import (
    BI_COLUMN_RENAMES,
    View,
    get_bi_schema,
    get_bi_column_name,
)
from bondmill.plans.bi.views import publish_views
from bondmill.plans.warehouse.quarantine import QUARANTINE, build_quarantine_rows
from bondmill.plans.warehouse.schema import SOURCE_LINE
from bondmill.plans.warehouse.validation import (
    clean_records,
    filter_storable,
    unstorable_reason,
)
from bondmill.sources.delivery import read_delivery
from bondmill.sources.scratch import materialize, scratch_scope
from bondmill.sources.store import Release, TableStore

DUPLICATE_ID = "repeated_id"
ROWS_LOADED = "rows_loaded"


def build_bi_table(records: DataFrame, entity: Entity) -> DataFrame:
    """Return the first storable record for each id, converted to the BI schema.

    Whitespace is not trimmed, and foreign keys are not validated.
    """
    deduplicated = first_per_key(
        filter_storable(records, entity).drop("enviado_em"), ["id"], ["linha"]
    )
    return _to_bi_schema(deduplicated, entity)


def _to_bi_schema(records: DataFrame, entity: Entity) -> DataFrame:
    cleaned = clean_records(records, entity, text=empty_to_null)
    return cleaned.withColumnsRenamed(
        {**BI_COLUMN_RENAMES[entity], "linha": SOURCE_LINE}
    )


def with_rejection_reason(records: DataFrame, entity: Entity) -> DataFrame:
    """Add a ``reason`` column stating why :func:`build_bi_table` drops a record; null if it is kept.

    Duplicates are detected using only ``id`` and ``linha``, so full records are shuffled at most once.
    """
    grouped_by_id = filter_storable(records, entity).groupBy("id")
    line_ranges = grouped_by_id.agg(
        F.min("linha").alias("first"), F.max("linha").alias("last")
    )
    duplicate_ids = materialize(
        line_ranges.filter(col("first") < col("last")).drop("last")
    )
    reason = unstorable_reason(entity).when(col("linha") > col("first"), DUPLICATE_ID)
    flagged = lookup_join(records, duplicate_ids, ["id"]).select(
        *records.columns, reason.alias("reason")
    )
    return flagged if fits_broadcast(duplicate_ids) else materialize(flagged)


def overwrite_tables(release: Release, delivery: Delivery) -> None:
    """Overwrite each delivered entity's table, and replace the quarantine with the rejected records.

    Changes are not visible to readers until all inputs are validated and the release is published.
    """

    def overwrite_table(entity: Entity, records: DataFrame) -> DataFrame:
        release.ensure(entity.name, {**get_bi_schema(entity), SOURCE_LINE: "bigint"})
        release.truncate(entity.name)
        flagged = with_rejection_reason(records, entity)
        release.append(
            entity.name, _to_bi_schema(flagged.filter(col("reason").isNull()), entity)
        )
        return flagged.dropna(subset=["reason"])

    release.replace(
        QUARANTINE,
        build_quarantine_rows(run_concurrently_on_frames(delivery, overwrite_table)),
    )


def refresh_tables(store: TableStore, delivery: Delivery) -> dict[View, DataFrame]:
    """Overwrite the delivered entities' tables, then publish and return their views."""
    with store.change() as release:
        overwrite_tables(release, delivery)
    return publish_views(release)


def run_bi_job(
    store: TableStore, delivery_dir: str, run_date: date, database: str | None = None
) -> dict[View, DataFrame]:
    """Refresh the four tables from CSV files, extend the calendar and publish the five views.

    Files may use either source or BI column names. The ``rows_loaded`` table records the row count
    of each refreshed table.
    """
    with scratch_scope(), store.change() as release:
        overwrite_tables(
            release,
            read_delivery(store.spark, delivery_dir, other_names=BI_COLUMN_RENAMES),
        )
        tables = {entity.name: release.read(entity.name) for entity in ENTITIES}
        fact_dates = [
            tables[entity.name].select(get_bi_column_name(entity, entity.date))
            for entity in FACTS
        ]
        extend_calendar(release, fact_dates, run_date)
        release.replace(ROWS_LOADED, row_counts(tables))
    return publish_views(release, database)
