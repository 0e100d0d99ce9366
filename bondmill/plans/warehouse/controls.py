"""Control totals for reconciling a load against its source data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
)

from bondmill.functions.dates import month_start
from bondmill.functions.money import sum_amount, sum_amount_or_zero
from bondmill.model import Entity
from bondmill.operators.frames import union_all
from bondmill.operators.joins import lookup_join
from bondmill.plans.warehouse.quarantine import QUARANTINE
from bondmill.plans.warehouse.schema import SOURCE_DELIVERY, read_tables
from bondmill.sources.store import Release


def compute_table_totals(
    tables: Mapping[Entity, DataFrame], *extra_aggs: Column
) -> DataFrame:
    """Compute ``row_count``, ``amount_total`` and any extra aggregates for each entity."""
    return union_all(
        df.agg(
            entity.label,
            count("*").alias("row_count"),
            sum_amount_or_zero(entity.amount).alias("amount_total"),
            *extra_aggs,
        )
        for entity, df in tables.items()
    )


def compute_totals_by_month(
    df: DataFrame, date_col: str, amount: Column | str
) -> DataFrame:
    """Compute ``row_count`` and ``amount_total`` per month ``mes``; null dates group under null."""
    return df.groupBy(month_start(date_col).alias("mes")).agg(
        count("*").alias("row_count"), sum_amount(amount).alias("amount_total")
    )


def compute_load_totals(warehouse: Release) -> DataFrame:
    """Compute per-entity totals used to detect missing or duplicate rows after a restart."""
    totals = compute_table_totals(
        read_tables(warehouse), count_distinct("id").alias("distinct_ids")
    )
    quarantine_counts = (
        warehouse.read(QUARANTINE)
        .groupBy("entity")
        .agg(count("*").alias("quarantined"))
    )
    return (
        totals.join(quarantine_counts, "entity", "left")
        .fillna(0, subset=["quarantined"])
        .select("entity", "row_count", "distinct_ids", "amount_total", "quarantined")
    )


def reconcile_quarantine(warehouse: Release) -> DataFrame:
    """Return each quarantined record with ``id_loaded_in``, the delivery that inserted its id.

    The value is 0 if the stored row has no source delivery, and null if the id is still missing.
    """
    loaded_in = coalesce(SOURCE_DELIVERY, lit(0)).alias("id_loaded_in")
    rejected = warehouse.read(QUARANTINE).select(
        "delivery", "entity", "linha", "id", "reason"
    )
    reconciled = union_all(
        lookup_join(
            rejected.filter(col("entity") == entity.name),
            df.select("id", loaded_in),
            ["id"],
        )
        for entity, df in read_tables(warehouse).items()
    )
    return reconciled.select(*rejected.columns, "id_loaded_in")


def profile_column_completeness(release: Release, tables: Iterable[str]) -> DataFrame:
    """Return the position, data type, row count and non-null count of each column in ``tables``."""

    def profile_table(table: str) -> DataFrame:
        df = release.read(table)
        column_stats = [
            struct(
                lit(table).alias("table_name"),
                lit(name).alias("column_name"),
                lit(ordinal).alias("ordinal"),
                lit(dtype).alias("data_type"),
                count("*").alias("row_count"),
                count(name).alias("filled"),
            )
            for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return union_all(profile_table(table) for table in tables)
