"""Match redemption payments with the contract updates that confirm them.

A stream-stream join would need a watermark, which drops late records, and would emit every matching
pair for a high-volume contract. Instead, both sides are persisted in tables, and each micro-batch
appends only the matches in which at least one side is new.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, upper
from pyspark.sql.streaming import DataStreamWriter

from bondmill.functions.dates import epoch_micros_ntz
from bondmill.functions.text import trim_whitespace
from bondmill.model import REDEEMED
from bondmill.operators.frames import union_all
from bondmill.operators.joins import prefilter_by_keys
from bondmill.operators.proximity import count_nearby
from bondmill.operators.pruning import build_range_filter
from bondmill.sources.store import Release, TableStore
from bondmill.streaming.sink import compact_table, write_batches

TOLERANCE = timedelta(hours=168)

SIGNALS = "confirmation_signals"
MATCHES = "confirmation_matches"
_SIGNAL_SCHEMA = {
    "is_payment": "boolean",
    "linha": "bigint",
    "resgate_id": "bigint",
    "contrato_id": "bigint",
    "sent_micros": "bigint",
}
_MATCH_SCHEMA = {"linha": "bigint", "matches": "bigint", "first_match": "bigint"}


def track_confirmations(
    store: TableStore, redemptions: DataFrame, contracts: DataFrame
) -> DataStreamWriter:
    """Match each redemption record with its contract's redeemed-status records sent within ``TOLERANCE``."""
    sent_micros = epoch_micros_ntz(col("enviado_em")).alias("sent_micros")
    payments = redemptions.select(
        lit(True).alias("is_payment"),
        "linha",
        col("id").alias("resgate_id"),
        "contrato_id",
        sent_micros,
    )
    updates = contracts.filter(upper(trim_whitespace("status")) == REDEEMED).select(
        lit(False).alias("is_payment"),
        "linha",
        col("id").alias("contrato_id"),
        sent_micros,
    )
    return write_batches(union_all([payments, updates]), store, MATCHES, _match_batch)


def confirmation_status(release: Release) -> DataFrame:
    """Return every redemption record received so far with its confirmation count and first confirmation."""
    payments = (
        release.read(SIGNALS)
        .filter("is_payment")
        .select("linha", "resgate_id", "contrato_id")
    )
    confirmations = (
        release.read(MATCHES)
        .groupBy("linha")
        .agg(
            F.sum("matches").alias("confirmations"),
            F.min("first_match").alias("confirming_linha"),
        )
    )
    return payments.join(confirmations, "linha", "left").fillna(
        0, subset=["confirmations"]
    )


def _match_batch(release: Release, new_signals: DataFrame) -> None:
    release.ensure(SIGNALS, _SIGNAL_SCHEMA)
    release.ensure(MATCHES, _MATCH_SCHEMA)
    tolerance_micros = TOLERANCE // timedelta(microseconds=1)
    time_filter = build_range_filter(new_signals, "sent_micros", tolerance_micros)
    stored_signals = prefilter_by_keys(
        release.read(SIGNALS).filter(time_filter), new_signals, ["contrato_id"]
    )

    # Match new payments against all updates. Stored payments were already matched against stored updates.
    is_payment = col("is_payment")
    payments = union_all(
        signals.filter(is_payment).withColumn("payment_is_new", lit(is_new))
        for signals, is_new in ((new_signals, True), (stored_signals, False))
    )
    updates = union_all(
        signals.filter(~is_payment).withColumn(
            "payment_is_new", explode(lit(is_new_values))
        )
        for signals, is_new_values in (
            (new_signals, [True, False]),
            (stored_signals, [True]),
        )
    )
    join_keys = ["contrato_id", "payment_is_new"]
    matches = count_nearby(
        payments,
        updates,
        join_keys,
        row_id="linha",
        at="sent_micros",
        radius=tolerance_micros,
    )
    release.append(MATCHES, matches)
    release.append(SIGNALS, new_signals)
    compact_table(release, MATCHES, "linha")
    compact_table(release, SIGNALS, "sent_micros")
