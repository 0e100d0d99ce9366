"""Parse CSV files stored as table rows, each with its own header.

Spark's CSV reader applies one schema to all files. Branches send millions of small files whose
columns differ, so these are split into records and fields with column expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

from bondmill.operators.sizing import repartition_if_small

FILE_SCHEMA = {"arquivo_id": "bigint", "nome_arquivo": "string", "conteudo": "string"}

# All quantifiers are possessive to avoid backtracking and stack growth.
_QUOTED = r'(?:"(?:[^"]++|"")*+")?+'
_FIELD_IN_FILE = rf"{_QUOTED}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+"
_FIELD_IN_RECORD = rf"({_QUOTED}[^,]*+),"
_BYTE_ORDER_MARK = "\ufeff"


def split_records(text: Column) -> Column:
    """Split file content into records, header first, dropping the BOM, line endings and empty lines."""
    start = when(text.startswith(_BYTE_ORDER_MARK), 2).otherwise(1)
    return regexp_extract_all(substr(text, start), lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_IN_RECORD), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def parse_files(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``header`` names and the raw text of its data ``records``."""
    lines = col("lines")
    lines_df = repartition_if_small(files_df).withColumn(
        "lines", split_records(col("conteudo"))
    )
    return lines_df.select(
        "arquivo_id",
        "nome_arquivo",
        coalesce(split_fields(get(lines, 0)), array().cast("array<string>")).alias(
            "header"
        ),
        F.slice(lines, 2, size(lines)).alias("records"),
    )


def parse_records(files_df: DataFrame) -> DataFrame:
    """Return one row per record with its file's ``header``, 1-based ``record_no``, raw text and ``fields``.

    A file with no records produces one row in which the last three are null.
    """
    records_df = parse_files(files_df).select(
        "arquivo_id",
        "nome_arquivo",
        "header",
        posexplode_outer("records").alias("index", "record"),
    )
    derived_columns = {
        "record_no": col("index") + 1,
        "fields": split_fields(col("record")),
    }
    return records_df.withColumns(derived_columns).drop("index")


def is_ragged(fields: Column | str = "fields") -> Column:
    """Check whether a record has more or fewer fields than its file's header."""
    return size(fields) != size("header")


def get_field_by_name(*names: str) -> Column:
    """Return the field for the first of ``names`` found in the header, or null if none is found."""
    positions = [nullif(array_position("header", name), lit(0)) for name in names]
    return try_element_at("fields", coalesce(*positions).cast("int"))
