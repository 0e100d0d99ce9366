"""Streaming prize totals per state and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from bondmill.functions.categories import upper_cased
from bondmill.functions.dates import month_start
from bondmill.functions.money import sum_amount
from bondmill.model import CONTRACTS, CUSTOMERS, PRIZES
from bondmill.operators.joins import lookup_join
from bondmill.plans.relations import with_customer
from bondmill.plans.warehouse.validation import clean_records, filter_storable
from bondmill.sources.scratch import materialize
from bondmill.sources.store import Release, TableStore
from bondmill.streaming.feeds import deduplicate_by_id
from bondmill.streaming.sink import upsert_aggregates, write_batches

PRIZE_TOTALS = "live_prizes_by_state"


def track_prizes_by_state(
    store: TableStore, records: DataFrame, *, warehouse: TableStore
) -> DataStreamWriter:
    """Maintain prize totals by the winner's state, using the first record for each prize.

    Each micro-batch is joined to the latest warehouse release at processing time; ``known`` indicates
    whether the prize's contract was found.
    """

    def upsert_batch(release: Release, batch_df: DataFrame) -> None:
        upsert_aggregates(
            release,
            PRIZE_TOTALS,
            _enrich_with_customer_state(batch_df, warehouse.latest()),
            ["known", "estado", "mes"],
            prizes=F.sum("prizes"),
            prize_total=sum_amount("prize_total"),
            largest_prize=F.max("largest_prize"),
        )

    prizes = clean_records(filter_storable(records, PRIZES), PRIZES).select(
        "id", "linha", "contrato_id", month_start("data_premio").alias("mes"), "valor"
    )
    return write_batches(
        deduplicate_by_id(prizes), store, PRIZE_TOTALS, upsert_batch, "update"
    )


def _enrich_with_customer_state(prizes: DataFrame, warehouse: Release) -> DataFrame:
    contract_lookup = warehouse.read(CONTRACTS.table).select(
        col("id").alias("contrato_id"), "cliente_id", lit(True).alias("known")
    )
    # Materialize so the next lookup join has an accurate size estimate for the small batch.
    enriched_prizes = materialize(lookup_join(prizes, contract_lookup, ["contrato_id"]))
    return with_customer(
        enriched_prizes, warehouse.read(CUSTOMERS.table), upper_cased("estado")
    ).select(
        col("known").isNotNull().alias("known"),
        "estado",
        "mes",
        lit(1).alias("prizes"),
        col("valor").alias("prize_total"),
        col("valor").alias("largest_prize"),
    )
