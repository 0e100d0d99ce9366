"""Standalone audits of a raw delivery before it is loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from bondmill.functions.dates import parse_iso_date
from bondmill.functions.money import exceeds_money_limit
from bondmill.functions.text import trim_whitespace
from bondmill.model import CUSTOMERS, Delivery, Entity
from bondmill.operators.frames import union_all
from bondmill.plans.warehouse.validation import state_too_long


def find_key_violations(delivery: Delivery) -> DataFrame:
    """Find null and duplicate ids. ``versions`` above 1 means the duplicates have conflicting values."""
    return union_all(
        _find_entity_key_violations(raw_df, entity)
        for entity, raw_df in delivery.items()
    )


def _find_entity_key_violations(raw_df: DataFrame, entity: Entity) -> DataFrame:
    versions_df = raw_df.groupBy(*entity.file_layout).agg(
        count("*").alias("copies"),
        F.min("linha").alias("first"),
        F.max("linha").alias("last"),
    )
    id_stats_df = versions_df.groupBy("id").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("versions"),
        F.min("first").alias("first_linha"),
        F.max("last").alias("last_linha"),
    )
    return id_stats_df.filter(col("id").isNull() | (col("row_count") > 1)).select(
        entity.label, "*"
    )


def find_domain_violations(delivery: Delivery) -> DataFrame:
    """Find values that would overflow their warehouse column or silently become null."""
    return union_all(
        _find_entity_domain_violations(raw_df, entity)
        for entity, raw_df in delivery.items()
    )


def _find_entity_domain_violations(raw_df: DataFrame, entity: Entity) -> DataFrame:
    def build_check(name: str, problem: str, is_invalid: Column) -> Column:
        return struct(
            lit(name).alias("column_name"),
            lit(problem).alias("problem"),
            when(is_invalid, col(name).cast("string")).alias("raw_value"),
        )

    is_bad_date = (trim_whitespace(entity.date) != "") & parse_iso_date(
        entity.date
    ).isNull()
    checks = [
        build_check(entity.amount, "overflow", exceeds_money_limit(entity.amount)),
        build_check(entity.date, "bad_date", is_bad_date),
    ]
    if entity is CUSTOMERS:
        checks.append(build_check("estado", "too_long", state_too_long()))
    return (
        raw_df.select("linha", "id", inline(array(*checks)))
        .dropna(subset=["raw_value"])
        .select(entity.label, "linha", "column_name", "id", "problem", "raw_value")
    )


def profile_columns(delivery: Delivery) -> DataFrame:
    """Compute null and distinct counts per delivered column, plus blank, padding and length stats for strings."""
    return union_all(
        _profile_entity_columns(raw_df, entity) for entity, raw_df in delivery.items()
    )


def _profile_entity_columns(raw_df: DataFrame, entity: Entity) -> DataFrame:
    col_index = col("place")
    value = col("value")
    frequency = col("copies")
    col_names = list(entity.file_layout)
    dtypes = list(entity.file_layout.values())

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    def when_string(metric: Column) -> Column:
        return when(lit(dtypes)[col_index] == "string", metric)

    # A zero-count placeholder row ensures that an empty file's columns still appear in the profile.
    placeholder_df = raw_df.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("copies")
    )
    string_values = array(*(col(name).cast("string") for name in col_names))
    return (
        union_all([raw_df.withColumn("copies", lit(1)), placeholder_df])
        .select(frequency, posexplode(string_values).alias("place", "value"))
        .groupBy(col_index, value)
        .agg(F.sum(frequency).alias("copies"))
        .groupBy(col_index)
        .agg(
            entity.label,
            lit(col_names)[col_index].alias("column_name"),
            F.sum(frequency).alias("row_count"),
            count_where(value.isNull()).alias("null_count"),
            count(value).alias("distinct_count"),
            when_string(count_where(trim_whitespace(value) == "")).alias("blank_count"),
            when_string(count_where(trim_whitespace(value) != value)).alias(
                "padded_count"
            ),
            when_string(F.max(length(value))).alias("max_length"),
        )
        .drop("place")
    )
