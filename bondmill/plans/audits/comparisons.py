"""Audits that compare a delivery with the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct, when

from bondmill.concurrency import run_concurrently
from bondmill.functions.dates import parse_iso_date
from bondmill.functions.money import sum_amount, sum_amount_or_zero
from bondmill.functions.text import clean_text
from bondmill.model import CONTRACTS, CUSTOMERS, FACTS, MONEY, Delivery, Entity
from bondmill.operators.dedup import first_per_key, last_per_key
from bondmill.operators.frames import union_all
from bondmill.operators.joins import lookup_join
from bondmill.plans.warehouse.validation import filter_storable
from bondmill.sources.scratch import materialize

StoredTables = Mapping[Entity, DataFrame]


def find_missing_parents(stored: StoredTables, delivery: Delivery) -> DataFrame:
    """Return missing parent ids with the count and total amount of their orphaned rows.

    A stored row requires a stored parent. A delivered row may also reference any delivered parent.
    """
    layers = {"stored": stored, "raw": delivery}
    spark = stored[CUSTOMERS].sparkSession
    parents = (CUSTOMERS, CONTRACTS)
    return union_all(
        run_concurrently(
            spark, parents, lambda parent: _summarise_orphans(parent, layers)
        ).values()
    )


def _summarise_orphans(parent: Entity, layers: Mapping[str, StoredTables]) -> DataFrame:
    """Find missing parents using ids alone, then aggregate counts and amounts for orphaned rows only."""
    references_df = union_all(
        tables[child]
        .dropna(subset=[child.parent_key])
        .select(child.label, child.parent_id, col(child.amount).alias("amount"))
        .withColumn("layer", lit(layer))
        for layer, tables in layers.items()
        for child in FACTS
        if child.parent is parent
    )
    parents_df = union_all(
        tables[parent].select(lit(layer).alias("layer"), col("id").alias("parent_id"))
        for layer, tables in layers.items()
    )
    return (
        lookup_join(
            references_df,
            _find_missing_parent_ids(references_df, parents_df),
            ["parent_id"],
            how="inner",
        )
        .filter((col("layer") == "stored") | ~col("is_delivered"))
        .groupBy("layer", "entity", "parent_id")
        .agg(count("*").alias("row_count"), sum_amount("amount").alias("amount_total"))
    )


def _find_missing_parent_ids(
    references_df: DataFrame, parents_df: DataFrame
) -> DataFrame:
    """Return each ``parent_id`` that has orphaned rows in any layer, with an ``is_delivered`` flag."""
    is_stored = col("layer") == "stored"
    occurrences_df = union_all(
        df.select("parent_id", is_stored.alias(role))
        for role, df in {"wanted": references_df, "known": parents_df}.items()
    )
    # Each flag is true if a stored row has the id in that role, false if only delivered rows do, else null.
    flags_df = occurrences_df.groupBy("parent_id").agg(
        F.max("wanted").alias("wanted"), F.max("known").alias("known")
    )
    is_unknown = col("known").isNull()
    is_delivered = col("known").eqNullSafe(False)
    missing_df = flags_df.filter(is_unknown | (is_delivered & col("wanted")))
    return materialize(
        missing_df.select("parent_id", is_delivered.alias("is_delivered"))
    )


def find_ignored_changes(stored: StoredTables, delivery: Delivery) -> DataFrame:
    """Compare each stored row with the last delivered record for its id to find changes a load ignores."""
    return union_all(
        _find_entity_ignored_changes(stored[entity], raw_df, entity)
        for entity, raw_df in delivery.items()
    )


def _find_entity_ignored_changes(
    stored_df: DataFrame, raw_df: DataFrame, entity: Entity
) -> DataFrame:
    def diff_column(name: str, dtype: str) -> Column:
        normalise = clean_text if dtype == "string" else col
        old_value = normalise(f"stored.{name}")
        new_value = normalise(f"sent.{name}")
        diff_struct = struct(
            lit(name).alias("column_name"),
            old_value.cast("string").alias("stored_value"),
            new_value.cast("string").alias("sent_value"),
        )
        return when(~old_value.eqNullSafe(new_value), diff_struct)

    latest_df = last_per_key(raw_df.drop("enviado_em"), ["id"], ["linha"])
    parsed_df = latest_df.withColumn(entity.date, parse_iso_date(entity.date))
    changes = [
        diff_column(name, dtype)
        for name, dtype in entity.stored_layout.items()
        if name != "id"
    ]
    return (
        stored_df.alias("stored")
        .join(parsed_df.alias("sent"), "id")
        .select("id", "linha", explode(array(*changes)).alias("change"))
        .filter(col("change").isNotNull())
        .select(entity.label, "id", "change.*", "linha")
    )


def reconcile_layers(stored: StoredTables, delivery: Delivery) -> DataFrame:
    """Reconcile warehouse totals with a BI layer refreshed from this delivery, grouped by match outcome."""
    return union_all(
        _reconcile_entity(stored[entity], raw_df, entity)
        for entity, raw_df in delivery.items()
    )


def _reconcile_entity(
    stored_df: DataFrame, raw_df: DataFrame, entity: Entity
) -> DataFrame:
    def build_payload(date_col: Column) -> Column:
        amount = col(entity.amount).try_cast(MONEY)
        return struct(date_col.alias("day"), amount.alias("amount"), entity.parent_id)

    bi_df = filter_storable(raw_df, entity).select(
        "id", "linha", build_payload(parse_iso_date(entity.date)).alias("bi")
    )
    warehouse_df = stored_df.select(
        "id", build_payload(col(entity.date)).alias("warehouse")
    )
    outcome = (
        when(col("bi").isNull(), "only_warehouse")
        .when(col("warehouse").isNull(), "only_bi")
        .when(col("bi") == col("warehouse"), "equal")
        .otherwise("different")
    )
    return (
        warehouse_df.join(first_per_key(bi_df, ["id"], ["linha"]), "id", "full")
        .groupBy(entity.label, outcome.alias("outcome"))
        .agg(
            count("*").alias("id_count"),
            sum_amount_or_zero("warehouse.amount").alias("warehouse_total"),
            sum_amount_or_zero("bi.amount").alias("bi_total"),
        )
    )
