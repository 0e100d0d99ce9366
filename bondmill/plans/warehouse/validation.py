"""Clean delivered records and validate them against the warehouse's constraints."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from bondmill.concurrency import run_concurrently_on_frames
from bondmill.functions.dates import parse_iso_date
from bondmill.functions.money import exceeds_money_limit
from bondmill.functions.text import clean_text, trim_whitespace
from bondmill.model import CUSTOMERS, MONEY, Delivery, Entity, group_by_dependency_level
from bondmill.operators.frames import union_all
from bondmill.operators.joins import lookup_join, prefilter_by_keys
from bondmill.sources.scratch import materialize
from bondmill.sources.store import Release

STATE_LENGTH = 2

NULL_ID = "null_id"
STATE_TOO_LONG = "too_long"
AMOUNT_OVERFLOW = "overflow"
UNKNOWN_PARENT = "unknown_parent"


@dataclass(frozen=True)
class IdComparison:
    """IDs referenced by a delivery: ``resent`` IDs are both stored and accepted, ``unknown`` IDs are neither."""

    resent: DataFrame
    unknown: DataFrame


@dataclass(frozen=True)
class ValidationResult:
    """An entity's raw records, split into accepted and rejected. Rejected records have a ``reason`` column.

    If validation had to scan the entity's table, ``ids`` lets later steps avoid a second scan.
    """

    accepted: DataFrame
    rejected: DataFrame
    ids: IdComparison | None = None


def clean_records(
    df: DataFrame, entity: Entity, text: Callable[[str], Column] = clean_text
) -> DataFrame:
    """Cast records to the stored types, applying ``text`` to string columns. Invalid dates become null."""
    columns = {
        name: text(name)
        for name, data_type in entity.file_layout.items()
        if data_type == "string"
    }
    columns[entity.date] = parse_iso_date(entity.date)
    columns[entity.amount] = col(entity.amount).try_cast(MONEY)
    return df.withColumns(columns)


def state_too_long() -> Column:
    return length(trim_whitespace("estado")) > STATE_LENGTH


def unstorable_reason(entity: Entity) -> Column:
    """Return the reason no layer can store a record (null ID or amount overflow), or null if storable."""
    return when(col("id").isNull(), NULL_ID).when(
        exceeds_money_limit(entity.amount), AMOUNT_OVERFLOW
    )


def invalid_reason(entity: Entity) -> Column:
    """Return the first rule a record violates, or null. Foreign keys are not checked."""
    reason = when(col("id").isNull(), NULL_ID)
    if entity is CUSTOMERS:
        reason = reason.when(state_too_long(), STATE_TOO_LONG)
    return reason.when(exceeds_money_limit(entity.amount), AMOUNT_OVERFLOW)


def filter_storable(df: DataFrame, entity: Entity) -> DataFrame:
    return df.filter(unstorable_reason(entity).isNull())


def validate_storable(df: DataFrame, entity: Entity) -> ValidationResult:
    """Reject only the records that cannot be stored in any layer."""
    return ValidationResult(
        filter_storable(df, entity),
        _get_rejected_records(df, unstorable_reason(entity)),
    )


def check_delivery(
    release: Release, delivery: Delivery, *, holding: bool = False
) -> dict[Entity, ValidationResult]:
    """Validate a delivery's primary keys, column domains and foreign keys, parent entities first.

    A foreign key is valid if the parent is already stored or accepted in this delivery. If the load is
    ``holding`` orphan records, rejected child records are materialized and their own IDs are compared too.
    """
    results: dict[Entity, ValidationResult] = {}
    unknown_ids: dict[Entity, DataFrame] = {}

    def split_by_validity(entity: Entity, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        reason = invalid_reason(entity)
        valid_df = df.filter(reason.isNull())
        if entity.parent is None:
            return valid_df, _get_rejected_records(df, reason)
        join_keys = [entity.parent_key]
        unknown_df = unknown_ids[entity.parent].toDF(*join_keys)
        flagged_df = lookup_join(
            df, unknown_df.withColumn("is_orphan", lit(True)), join_keys
        )
        rejected_df = _get_rejected_records(
            flagged_df, reason.when(col("is_orphan"), UNKNOWN_PARENT)
        )
        return lookup_join(
            valid_df, unknown_df, join_keys, "left_anti"
        ), rejected_df.drop("is_orphan")

    def validate_entity(entity: Entity, df: DataFrame) -> ValidationResult:
        accepted_df, rejected_df = split_by_validity(entity, df)
        lookup_ids = _select_foreign_keys(entity, delivery)
        if holding and entity.parent:
            rejected_df = materialize(rejected_df)
            lookup_ids.append(rejected_df.select("id"))
        comparison = (
            _compare_ids(release, entity, lookup_ids, accepted_df)
            if lookup_ids
            else None
        )
        return ValidationResult(accepted_df, rejected_df, comparison)

    for level in group_by_dependency_level(delivery):
        for parent in {entity.parent for entity in level if entity.parent}:
            unknown_ids[parent] = _find_unknown_parent_ids(
                release, parent, level, results.get(parent)
            )
        results.update(run_concurrently_on_frames(level, validate_entity))
    return results


def _get_rejected_records(df: DataFrame, reason: Column) -> DataFrame:
    return df.withColumn("reason", reason).dropna(subset=["reason"])


def _select_foreign_keys(parent: Entity, delivery: Delivery) -> list[DataFrame]:
    return [
        df.select(col(child.parent_key).alias("id"))
        for child, df in delivery.items()
        if child.parent is parent
    ]


def _find_unknown_parent_ids(
    release: Release, parent: Entity, delivery: Delivery, sent: ValidationResult | None
) -> DataFrame:
    """Return unknown parent IDs referenced by any child entity, reusing the parent's result ``sent`` if given."""
    comparison = (
        sent.ids
        if sent
        else _compare_ids(release, parent, _select_foreign_keys(parent, delivery))
    )
    return comparison.unknown


def _compare_ids(
    release: Release,
    entity: Entity,
    wanted: list[DataFrame],
    accepted_df: DataFrame | None = None,
) -> IdComparison:
    """Look up the ``wanted`` IDs and the accepted records' IDs in a single scan of the entity's table.

    Only distinct IDs are shuffled here. Few are unknown, so the full records usually avoid a shuffle.
    The unknown IDs are materialized separately because the join strategy depends on their file size.
    """
    sent_ids = (
        []
        if accepted_df is None
        else [accepted_df.select("id", lit(True).alias("is_sent"))]
    )
    referenced_df = (
        union_all(
            [
                *sent_ids,
                *(
                    ids_df.dropna().withColumn("is_sent", lit(False))
                    for ids_df in wanted
                ),
            ]
        )
        .groupBy("id")
        .agg(F.max("is_sent").alias("is_sent"))
    )
    stored_df = prefilter_by_keys(
        release.read(entity.table).select("id"), referenced_df, ["id"]
    ).toDF("stored_id")
    is_sent = col("is_sent")
    is_stored = col("stored_id").isNotNull()
    joined_df = referenced_df.join(stored_df, col("id") == col("stored_id"), "left")
    resent_or_unknown_df = materialize(
        joined_df.filter(is_sent == is_stored).select("id", "is_sent")
    )
    return IdComparison(
        resent=resent_or_unknown_df.filter(is_sent).select("id"),
        unknown=materialize(resent_or_unknown_df.filter(~is_sent).select("id")),
    )
