"""Load a delivery into the warehouse.

Loads are insert-only and idempotent. Existing rows are never updated, and records that share a new
id are deduplicated by keeping the first accepted one.

All loaders take the same two options: ``truncate`` empties the warehouse first, and a ``cdi``
series adds an estimated yield to new contracts. They differ in how they handle invalid records and
in their commit granularity.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from bondmill.concurrency import run_concurrently, run_concurrently_on_frames
from bondmill.model import CONTRACTS, Delivery, Entity, group_by_dependency_level
from bondmill.operators.dedup import first_per_key
from bondmill.operators.joins import anti_join, lookup_join, prefilter_by_keys
from bondmill.operators.pruning import build_range_filter
from bondmill.plans.rates.yields import with_estimated_yield
from bondmill.plans.warehouse.deliveries import assign_delivery_number
from bondmill.plans.warehouse.kpi import KPI_TABLE, increment_kpi, rebuild_kpi
from bondmill.plans.warehouse.pending import check_holding_orphans
from bondmill.plans.warehouse.quarantine import (
    QUARANTINE,
    get_new_rejects,
    build_quarantine_rows,
    summarize_quarantine,
)
from bondmill.plans.warehouse.schema import (
    SOURCE_DELIVERY,
    SOURCE_LINE,
    prepare_for_load,
)
from bondmill.plans.warehouse.validation import (
    UNKNOWN_PARENT,
    ValidationResult,
    check_delivery,
    validate_storable,
    clean_records,
)
from bondmill.sources.scratch import materialize, scratch_scope
from bondmill.sources.store import Release, TableStore

log = logging.getLogger(__name__)

VIOLATIONS = "violations"


def load_delivery(
    store: TableStore,
    delivery: Delivery,
    *,
    truncate: bool = False,
    cdi: DataFrame | None = None,
    hold_orphans: bool = False,
    number: int | None = None,
) -> None:
    """Insert new valid records and quarantine invalid ones.

    With ``hold_orphans``, records with a missing parent stay pending for a later delivery instead.
    ``number`` is the sender's delivery number, if any. The tables, quarantine and KPI are
    published atomically, so a failed load changes nothing.
    """
    with scratch_scope(), store.change() as release:
        prepare_for_load(release, truncate=truncate)
        validate = check_holding_orphans if hold_orphans else check_delivery
        results = validate(release, assign_delivery_number(release, delivery, number))
        _append_validated_records(release, results, cdi)
        if truncate or CONTRACTS in results:
            rebuild_kpi(release)
    _log_rejections(release)


@dataclass(frozen=True)
class LoadAttempt:
    """The result of an atomic load. ``violations`` uses the quarantine schema."""

    committed: bool
    violations: DataFrame

    def without_violations(self, delivery: Delivery) -> Delivery:
        """Return the attempted delivery with the violating records removed."""
        return {
            entity: records.join(
                self.violations.filter(col("entity") == entity.name),
                "linha",
                "left_anti",
            )
            for entity, records in delivery.items()
        }


def load_atomically(
    store: TableStore,
    delivery: Delivery,
    *,
    truncate: bool = False,
    cdi: DataFrame | None = None,
) -> LoadAttempt:
    """Load a delivery as a single transaction: any violation leaves the warehouse unchanged.

    Violations from the latest attempt are written to a separate table.
    """
    with scratch_scope():
        release = store.latest()
        prepare_for_load(release, truncate=truncate)
        results = check_delivery(release, assign_delivery_number(release, delivery))
        violations_by_entity = {
            entity: _find_violations(release, entity, records, results[entity].rejected)
            for entity, records in delivery.items()
        }
        violations = release.replace(
            VIOLATIONS, build_quarantine_rows(violations_by_entity)
        )
        if not violations.isEmpty():
            with store.change() as violations_release:
                violations_release.tables[VIOLATIONS] = release.tables[VIOLATIONS]
            return LoadAttempt(False, violations)
        _append_validated_records(release, results, cdi)
        rebuild_kpi(release)
        store.publish(release)
    return LoadAttempt(True, violations)


def load_in_batches(
    store: TableStore,
    delivery: Delivery,
    installments: int,
    *,
    truncate: bool = False,
    cdi: DataFrame | None = None,
) -> Iterator[tuple[Entity, int]]:
    """Load a very large delivery in batches, yielding the entity and batch number after each commit.

    Parents load first, and each batch is published with a matching KPI, so a failed run keeps its
    progress and leaves the warehouse consistent. To resume, reload the same delivery without
    ``truncate``: rows already in the tables are skipped.
    """
    if installments < 1:
        raise ValueError("A load needs at least one installment")
    release = store.latest()
    prepare_for_load(release, truncate=truncate)
    results = check_delivery(release, assign_delivery_number(release, delivery))
    release.append(QUARANTINE, get_new_rejects(release.read(QUARANTINE), results))
    if truncate or KPI_TABLE not in release.tables:
        rebuild_kpi(release)
    batch_col = pmod(xxhash64("id"), lit(installments)) + 1
    for entity, result in results.items():
        new_rows = _prepare_new_rows(release.read(entity.table), entity, result, cdi)
        new_rows = materialize(
            new_rows.withColumn("installment", batch_col), by="installment"
        )
        for number in range(1, installments + 1):
            inserted = release.append(
                entity.table, new_rows.filter(col("installment") == number)
            )
            if entity is CONTRACTS:
                increment_kpi(release, inserted)
            store.publish(release)
            yield entity, number
    _log_rejections(release)


def insert_contract_feed(release: Release, records: DataFrame) -> DataFrame:
    """Insert and return new contracts from a feed that may arrive before the customer records.

    Records that cannot be stored are quarantined; customer ids are not validated. If the warehouse
    has a KPI table, only the months of the new contracts are updated. Reads of existing rows are
    pruned to the id and line number ranges of these records.
    """
    prepare_for_load(release)
    result = validate_storable(records, CONTRACTS)

    def append_new_rows(table: str) -> DataFrame:
        if table == QUARANTINE:
            quarantined = release.read(table).filter(
                build_range_filter(result.rejected, "linha")
            )
            return release.append(
                table, get_new_rejects(quarantined, {CONTRACTS: result})
            )
        stored = release.read(table).filter(build_range_filter(result.accepted, "id"))
        return release.append(table, _prepare_new_rows(stored, CONTRACTS, result))

    inserted = run_concurrently(
        records.sparkSession, (CONTRACTS.table, QUARANTINE), append_new_rows
    )[CONTRACTS.table]
    if KPI_TABLE in release.tables:
        increment_kpi(release, inserted)
    return inserted


def _append_validated_records(
    release: Release, results: Mapping[Entity, ValidationResult], cdi: DataFrame | None
) -> None:
    """Append new rows in dependency order, writing rejects concurrently with the first level."""
    quarantine_writes = {QUARANTINE: get_new_rejects(release.read(QUARANTINE), results)}
    for level in group_by_dependency_level(results):
        table_writes = {
            entity.table: _prepare_new_rows(
                release.read(entity.table), entity, result, cdi
            )
            for entity, result in level.items()
        }
        run_concurrently_on_frames(table_writes | quarantine_writes, release.append)
        quarantine_writes = {}


def _prepare_new_rows(
    stored: DataFrame,
    entity: Entity,
    result: ValidationResult,
    cdi: DataFrame | None = None,
) -> DataFrame:
    order_cols = [
        name for name in ("delivery", "linha") if name in result.accepted.columns
    ]
    deduplicated = first_per_key(result.accepted.drop("enviado_em"), ["id"], order_cols)
    existing = result.ids.resent if result.ids else stored
    rows = clean_records(anti_join(deduplicated, existing, ["id"]), entity)
    if entity is CONTRACTS and cdi is not None:
        rows = with_estimated_yield(rows, cdi)
    return rows.withColumnsRenamed({"linha": SOURCE_LINE, "delivery": SOURCE_DELIVERY})


def _log_rejections(release: Release) -> None:
    if log.isEnabledFor(logging.INFO):
        for entity, reason, count, *_ in sorted(
            summarize_quarantine(release).collect()
        ):
            log.info("Rejected %d records of %s: %s", count, entity, reason)


def _find_violations(
    release: Release, entity: Entity, records: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return rejects except orphans with an existing id, which a database skips before its foreign key check."""
    if entity.parent is None:
        return rejected
    stored = release.read(entity.table).select("id", lit(True).alias("is_stored"))
    is_existing_orphan = (col("reason") == UNKNOWN_PARENT) & col(
        "is_stored"
    ).isNotNull()
    return lookup_join(
        rejected, prefilter_by_keys(stored, records, ["id"]), ["id"]
    ).filter(~is_existing_orphan)
