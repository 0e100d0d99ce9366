"""Streaming jobs for the contract feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from bondmill.functions.categories import upper_cased
from bondmill.functions.dates import month_start
from bondmill.functions.money import sum_amount, sum_amount_or_zero
from bondmill.model import CONTRACTS, MONEY
from bondmill.operators.dedup import last_per_key
from bondmill.operators.joins import prefilter_by_keys
from bondmill.operators.pruning import build_range_filter
from bondmill.plans.warehouse.load import insert_contract_feed
from bondmill.plans.warehouse.quarantine import QUARANTINE
from bondmill.plans.warehouse.validation import clean_records, filter_storable
from bondmill.sources.store import Release, TableStore
from bondmill.streaming.feeds import deduplicate_by_id
from bondmill.streaming.sink import upsert_aggregates, compact_table, write_batches

MONTHLY_TOTALS = "live_monthly_contributions"
STATUS_TOTALS = "live_status_totals"
STATUS_LOG = "contract_status_log"

_CONTRACT_STATE_TYPE = f"struct<status:string,tipo_titulo:string,valor_mensal:{MONEY}>"
_STATUS_LOG_SCHEMA = {
    "id": "bigint",
    "sent": "struct<enviado_em:timestamp_ntz,linha:bigint>",
    "standing": _CONTRACT_STATE_TYPE,
    "replaced": _CONTRACT_STATE_TYPE,
}


def load_contracts(warehouse: TableStore, records: DataFrame) -> DataStreamWriter:
    """Insert each new contract once, and quarantine the records that cannot be stored."""
    return write_batches(records, warehouse, "contract_load", _insert_contracts)


def _insert_contracts(release: Release, records: DataFrame) -> None:
    insert_contract_feed(release, records)
    compact_table(release, CONTRACTS.table, "id")
    compact_table(release, QUARANTINE, "linha")


def track_monthly_contributions(
    store: TableStore, records: DataFrame
) -> DataStreamWriter:
    """Maintain contract counts and total value per start month, using the first record for each id."""

    def upsert_batch(release: Release, batch_df: DataFrame) -> None:
        deltas = batch_df.select(
            "mes", lit(1).alias("contratos"), col("valor_mensal").alias("total_mensal")
        )
        aggregations = {
            "contratos": F.sum("contratos"),
            "total_mensal": sum_amount("total_mensal"),
        }
        upsert_aggregates(release, MONTHLY_TOTALS, deltas, ["mes"], **aggregations)

    contracts = clean_records(filter_storable(records, CONTRACTS), CONTRACTS).select(
        "id", "linha", month_start("data_inicio").alias("mes"), "valor_mensal"
    )
    return write_batches(
        deduplicate_by_id(contracts), store, MONTHLY_TOTALS, upsert_batch, "update"
    )


def track_status_totals(store: TableStore, records: DataFrame) -> DataStreamWriter:
    """Maintain contract counts and total value by status and type, using each contract's latest record."""
    contract_state = struct(
        upper_cased("status"), upper_cased("tipo_titulo"), "valor_mensal"
    )
    updates = clean_records(filter_storable(records, CONTRACTS), CONTRACTS).select(
        "id",
        struct("enviado_em", "linha").alias("sent"),
        contract_state.alias("standing"),
    )
    return write_batches(updates, store, STATUS_TOTALS, _apply_status_updates)


def _apply_status_updates(release: Release, updates: DataFrame) -> None:
    """Log the updates that are newer than the stored state and apply their deltas to the totals.

    The log scan is pruned by the batch's ids, and each of the log's few folders has one row per id.
    """
    release.ensure(STATUS_LOG, _STATUS_LOG_SCHEMA)
    pruned_log = release.read(STATUS_LOG).filter(build_range_filter(updates, "id"))
    history = prefilter_by_keys(pruned_log.drop("replaced"), updates, ["id"])
    current_state = last_per_key(history, ["id"], ["sent"]).toDF(
        "id", "known_sent", "replaced"
    )
    newer_updates = (
        last_per_key(updates, ["id"], ["sent"])
        .join(current_state, "id", "left")
        .filter(col("known_sent").isNull() | (col("sent") > col("known_sent")))
    )
    changes = release.append(STATUS_LOG, newer_updates)
    compact_table(
        release, STATUS_LOG, "id", lambda df: last_per_key(df, ["id"], ["sent"])
    )

    def compute_deltas(state_col: str, sign: int) -> DataFrame:
        return changes.filter(col(state_col).isNotNull()).select(
            f"{state_col}.status",
            f"{state_col}.tipo_titulo",
            lit(sign).alias("contratos"),
            (col(f"{state_col}.valor_mensal") * sign).alias("valor_total"),
        )

    upsert_aggregates(
        release,
        STATUS_TOTALS,
        compute_deltas("standing", 1).union(compute_deltas("replaced", -1)),
        ["status", "tipo_titulo"],
        keep=col("contratos") > 0,
        contratos=F.sum("contratos"),
        valor_total=sum_amount_or_zero("valor_total"),
    )
