"""Delivery numbering. ``linha`` restarts in each delivery, so a record's key includes both numbers."""

from __future__ import annotations

from pyspark.sql.functions import bit_xor, lit, xxhash64

from bondmill.model import Delivery
from bondmill.operators.frames import union_all
from bondmill.sources.store import Release

_NUMBER = "delivery"
_CHECKSUM = "delivery_checksum"


def get_latest_delivery_number(release: Release) -> int:
    """Return the 1-based number of the last loaded delivery, or 0 if none has been loaded."""
    return release.applied_batches.get(_NUMBER, 0)


def assign_delivery_number(
    release: Release, delivery: Delivery, number: int | None = None
) -> Delivery:
    """Add a ``delivery`` number to every record and save it in the release metadata.

    Defaults to the next number, or reuses the latest one if the checksum matches that delivery.
    """
    checksum = 0
    if number is None:
        checksum = _checksum(delivery)
        number = get_latest_delivery_number(release) + (
            checksum != release.applied_batches.get(_CHECKSUM)
        )
    release.applied_batches |= {_NUMBER: number, _CHECKSUM: checksum}
    return {
        entity: records.withColumn("delivery", lit(number))
        for entity, records in delivery.items()
    }


def _checksum(delivery: Delivery) -> int:
    hashes = union_all(
        records.select(xxhash64(lit(entity.name), *entity.raw_layout).alias("hash"))
        for entity, records in delivery.items()
    )
    return hashes.agg(bit_xor("hash")).first()[0] or 0
