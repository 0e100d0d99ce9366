"""Handle late-arriving parents by keeping orphan records pending until their parent is loaded."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from bondmill.concurrency import run_concurrently_on_frames
from bondmill.model import CONTRACTS, CUSTOMERS, FACTS, PAYOUTS, Delivery, Entity
from bondmill.operators.dedup import first_per_key
from bondmill.operators.joins import anti_join, lookup_join
from bondmill.plans.warehouse.deliveries import get_latest_delivery_number
from bondmill.plans.warehouse.schema import pending_table_name, upgrade_tables
from bondmill.plans.warehouse.validation import (
    UNKNOWN_PARENT,
    ValidationResult,
    check_delivery,
)
from bondmill.sources.scratch import materialize
from bondmill.sources.store import Release


def check_holding_orphans(
    release: Release, delivery: Delivery
) -> dict[Entity, ValidationResult]:
    """Validate a numbered delivery together with the pending records, and overwrite the pending tables.

    A valid record with an unknown parent is kept pending rather than rejected, unless its id already
    exists or belongs to a record that can load now. A corrected resend thus supersedes the pending record.
    """
    candidates = dict(delivery)
    # A resent delivery already contains its own pending records.
    is_resent = col("delivery").eqNullSafe(get_latest_delivery_number(release))
    for entity in FACTS:
        release.ensure(
            pending_table_name(entity), {**entity.raw_layout, "delivery": "int"}
        )
        pending = release.read(pending_table_name(entity)).filter(~is_resent)
        candidates[entity] = (
            delivery[entity].unionByName(pending) if entity in delivery else pending
        )
    results = check_delivery(release, candidates, holding=True)
    is_orphan = col("reason") == UNKNOWN_PARENT

    def overwrite_pending(entity: Entity, rejected: DataFrame) -> None:
        orphans = lookup_join(
            rejected.filter(is_orphan), results[entity].ids.unknown, ["id"], "left_semi"
        )
        release.truncate(pending_table_name(entity))
        release.append(pending_table_name(entity), orphans)

    run_concurrently_on_frames(
        {entity: results[entity].rejected for entity in FACTS}, overwrite_pending
    )
    return {
        entity: replace(result, rejected=result.rejected.filter(~is_orphan))
        for entity, result in results.items()
    }


def schedule_record_loads(release: Release, delivery: Delivery) -> Delivery:
    """Return the first record for each new id, with ``sent_day`` and ``load_day`` columns added.

    The load day is the later of the sent day and the parent's load day, so a prize also depends on
    its contract's customer. Records are not validated. Those with no load day overwrite the pending tables.
    """
    upgrade_tables(release)
    new_records = run_concurrently_on_frames(
        delivery, lambda entity, df: _get_new_records(release, entity, df)
    )
    scheduled = {
        CUSTOMERS: new_records[CUSTOMERS].withColumn("load_day", col("sent_day"))
    }

    def schedule_entity(entity: Entity, records: DataFrame) -> DataFrame:
        scheduled_records = materialize(
            _with_load_day(release, entity, records, scheduled[entity.parent])
        )
        pending = scheduled_records.filter(col("load_day").isNull())
        release.replace(pending_table_name(entity), pending.select(*entity.raw_layout))
        return scheduled_records

    scheduled[CONTRACTS] = schedule_entity(CONTRACTS, new_records[CONTRACTS])
    return scheduled | run_concurrently_on_frames(
        {entity: new_records[entity] for entity in PAYOUTS}, schedule_entity
    )


def _get_new_records(release: Release, entity: Entity, records: DataFrame) -> DataFrame:
    deduplicated = first_per_key(records.dropna(subset=["id"]), ["id"], ["linha"])
    new_records = anti_join(deduplicated, release.read(entity.table), ["id"])
    return materialize(
        new_records.withColumn("sent_day", col("enviado_em").cast("date"))
    )


def _with_load_day(
    release: Release, entity: Entity, records: DataFrame, new_parents: DataFrame
) -> DataFrame:
    join_key = col("id").alias(entity.parent_key)
    scheduled_parents = new_parents.dropna(subset=["load_day"]).select(
        join_key, col("load_day").alias("parent_day")
    )
    parents = scheduled_parents.unionByName(
        release.read(entity.parent.table).select(join_key), allowMissingColumns=True
    ).withColumn("parent_loads", lit(True))
    can_load = col(entity.parent_key).isNull() | col("parent_loads")
    return lookup_join(records, parents, [entity.parent_key]).select(
        *records.columns,
        when(can_load, greatest("sent_day", "parent_day")).alias("load_day"),
    )
