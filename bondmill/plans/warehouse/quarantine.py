"""Quarantine rejected records in raw form with a rejection reason, so they can be fixed and resent."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json

from bondmill.model import Delivery, Entity
from bondmill.operators.frames import union_all
from bondmill.plans.warehouse.deliveries import get_latest_delivery_number
from bondmill.plans.warehouse.validation import ValidationResult
from bondmill.sources.store import Release

QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = {
    "delivery": "int",
    "entity": "string",
    "linha": "bigint",
    "id": "bigint",
    "reason": "string",
    "record": "string",
}


def build_quarantine_rows(rejects: Delivery) -> DataFrame:
    """Union the rejected records of all entities, keeping the ``reason`` and serializing each as JSON.

    ``delivery`` is null for records outside a numbered delivery, such as those from a feed.
    """
    return union_all(
        records.select(
            (
                "delivery"
                if "delivery" in records.columns
                else lit(None).cast("int").alias("delivery")
            ),
            entity.label,
            "linha",
            "id",
            "reason",
            to_json(struct(*entity.file_layout, "enviado_em")).alias("record"),
        )
        for entity, records in rejects.items()
    )


def get_new_rejects(
    quarantine: DataFrame, results: Mapping[Entity, ValidationResult]
) -> DataFrame:
    """Return quarantine rows for rejected records that are not already quarantined."""
    rejects = build_quarantine_rows(
        {entity: result.rejected for entity, result in results.items()}
    )
    join_conditions = [
        rejects[name].eqNullSafe(quarantine[name])
        for name in ("delivery", "entity", "linha", "record")
    ]
    return rejects.join(quarantine, join_conditions, "left_anti")


def summarize_quarantine(release: Release) -> DataFrame:
    """Return the latest delivery's reject count and source line range per entity and reason."""
    return (
        release.read(QUARANTINE)
        .filter(col("delivery") == get_latest_delivery_number(release))
        .groupBy("entity", "reason")
        .agg(
            count("*").alias("records"),
            F.min("linha").alias("first_linha"),
            F.max("linha").alias("last_linha"),
        )
    )
