"""Inspect branch files for schema drift before loading them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    size,
    sort_array,
    try_element_at,
    when,
)

from bondmill.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    clean_text,
    is_full_match,
)
from bondmill.model import ENTITIES
from bondmill.sources.csv_text import (
    is_ragged,
    parse_files,
    parse_records,
    split_fields,
)

# Ordered from narrowest to widest; a column's inferred type is the widest among its values.
INFERRED_TYPES = ("empty", "integer", "decimal", "text")


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report each file's missing and unknown columns, and count records with the wrong field count.

    On load, missing columns would be null and unknown columns would be dropped.
    """
    expected_columns = coalesce(
        *(
            when(
                col("nome_arquivo") == entity.file_name, lit(list(entity.stored_layout))
            )
            for entity in ENTITIES
        ),
        array(),
    )

    def format_column_list(names: Column) -> Column:
        return array_join(sort_array(names), "|")

    ragged_records = F.filter("records", lambda record: is_ragged(split_fields(record)))
    return parse_files(files).select(
        "arquivo_id",
        format_column_list(array_except(expected_columns, "header")).alias(
            "missing_columns"
        ),
        format_column_list(array_except("header", expected_columns)).alias(
            "unknown_columns"
        ),
        arrays_overlap("header", expected_columns).alias("loadable"),
        size("records").cast("bigint").alias("records"),
        size(ragged_records).cast("bigint").alias("ragged_records"),
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-blank values, per file and column.

    Records with the wrong field count are ignored. Duplicate column names use the first occurrence.
    """
    column_name = col("column_name")
    value = col("text")
    position = array_position("header", column_name).cast("int")
    fields = (
        parse_records(files)
        .withColumn("column_name", explode(array_distinct("header")))
        .withColumn(
            "text", when(~is_ragged(), clean_text(try_element_at("fields", position)))
        )
    )
    type_index = (
        when(value.isNull(), 0)
        .when(is_full_match(value, INTEGER_PATTERN), 1)
        .when(is_full_match(value, DECIMAL_PATTERN), 2)
        .otherwise(3)
    )
    return fields.groupBy("arquivo_id", "nome_arquivo", "column_name").agg(
        get(lit(list(INFERRED_TYPES)), F.max(type_index)).alias("inferred_type"),
        count(value).alias("filled_fields"),
    )


def summarize_type_drift(files: DataFrame) -> DataFrame:
    """Count files by file name, column and inferred type. Multiple types for a column indicate drift."""
    return (
        infer_column_types(files)
        .groupBy("nome_arquivo", "column_name", "inferred_type")
        .agg(count("*").alias("files"), F.sum("filled_fields").alias("filled_fields"))
    )
