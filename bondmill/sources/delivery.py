"""A delivery on disk: a folder with ``clientes.csv``, ``contratos.csv`` and so on."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    when,
)

from bondmill.concurrency import run_concurrently, run_concurrently_on_frames
from bondmill.functions.text import trim_whitespace
from bondmill.model import ENTITIES, Delivery, Entity
from bondmill.operators.frames import conform_to_schema, empty_table
from bondmill.sources.csv_files import write_csv
from bondmill.sources.csv_records import CsvRecords, read_records
from bondmill.sources.scratch import materialize

log = logging.getLogger(__name__)

# Wide enough that an oversized amount reaches validation, which quarantines it.
_WIDE_DECIMAL_TYPE = "decimal(38,2)"


def write_delivery(
    delivery: Mapping[Entity, DataFrame], folder: str, compression: str | None = None
) -> None:
    """Write each entity's records as a folder of CSV part files under its file name."""
    run_concurrently_on_frames(
        delivery,
        lambda entity, df: write_csv(df, f"{folder}/{entity.file_name}", compression),
    )


def read_delivery(
    spark: SparkSession,
    folder: str,
    entities: Sequence[Entity] = ENTITIES,
    other_names: Mapping[Entity, Mapping[str, str]] | None = None,
) -> Delivery:
    """Parse the delivered files once and materialize them as scratch tables with each entity's raw schema.

    Columns are matched by header name, falling back to the aliases in ``other_names``. Unknown columns
    are logged and dropped, and missing columns are null. If a file has no ``linha`` column, its records
    are numbered in file order. A missing file, a wrong field count or an unparseable number raises an
    error here, before the job writes any output.
    """

    def read_entity(entity: Entity) -> DataFrame:
        records = read_records(spark, f"{folder}/{entity.file_name}")
        return _cast_records(entity, records, (other_names or {}).get(entity, {}))

    return run_concurrently(spark, entities, read_entity)


def _cast_records(
    entity: Entity, records: CsvRecords, other_names: Mapping[str, str]
) -> DataFrame:
    schema = {**entity.raw_layout, entity.amount: _WIDE_DECIMAL_TYPE}
    source_columns = {
        name: name if name in records.header else other_names.get(name)
        for name in schema
    }
    source_columns = {
        name: source
        for name, source in source_columns.items()
        if source in records.header
    }
    if not source_columns:
        log.warning(
            "%s has no known column; none of its records is read", entity.file_name
        )
        return empty_table(records.rows.sparkSession, schema)
    if dropped_columns := [
        name for name in records.header if name not in source_columns.values()
    ]:
        log.warning(
            "%s: the columns %s are not read", entity.file_name, dropped_columns
        )
    # Each cast references its field four times. Extract it once, or the generated code can exceed the JIT size limit.
    fields = (
        records.field(source).alias(name) for name, source in source_columns.items()
    )
    raw_df = records.rows.select("record_no", *fields)
    columns = {
        name: _strict_cast(col(name), name, schema[name], entity)
        for name in source_columns
    }
    columns.setdefault("linha", col("record_no"))
    typed_df = raw_df.select(*(value.alias(name) for name, value in columns.items()))
    return conform_to_schema(materialize(typed_df), schema)


def _strict_cast(field: Column, name: str, data_type: str, entity: Entity) -> Column:
    """Cast a field, raising on invalid values. Spark's CSV reader would parse the amount ``12,50`` as 1250."""
    if data_type == "string":
        return field
    trimmed = trim_whitespace(field)
    # Spreadsheets and pandas write integers as 12.0 when the column has missing values.
    fallback_cast = regexp_replace(trimmed, r"\.0*\z", "").try_cast(data_type)
    cast_error = raise_error(
        concat(lit(f"{entity.file_name}: {name} is not a {data_type}: "), trimmed)
    )
    return coalesce(
        field.try_cast(data_type),
        when(trimmed != "", coalesce(fallback_cast, cast_error)),
    )
