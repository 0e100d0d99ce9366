"""Ingest branch files into typed tables, regardless of which columns they contain or their order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, arrays_overlap, col, lit, when

from bondmill.concurrency import run_concurrently_on_frames
from bondmill.functions.dates import parse_iso_date
from bondmill.functions.text import clean_text, parse_number
from bondmill.model import CUSTOMERS, FACTS, Entity
from bondmill.operators.frames import union_all
from bondmill.plans.bi.schema import get_bi_column_name
from bondmill.sources.csv_text import get_field_by_name, is_ragged, parse_records
from bondmill.sources.scratch import materialize, scratch_scope
from bondmill.sources.store import TableStore

CUSTOMER_REJECTS = "rejected_customer_input"
FACT_REJECTS = "rejected_fact_input"

NO_KNOWN_COLUMN = "no_known_column"
NO_ID_COLUMN = "no_id_column"
WRONG_FIELD_COUNT = "wrong_field_count"


def ingest_customer_files(store: TableStore, files: DataFrame) -> DataFrame:
    """Load all customer files into a single table with the warehouse schema.

    Files with no known columns and records with the wrong field count go to ``rejected_customer_input``.
    """
    parsed_df = _parse_files(
        files, CUSTOMERS, list(CUSTOMERS.stored_layout), NO_KNOWN_COLUMN
    )
    return _write_tables(store, {CUSTOMERS: parsed_df}, CUSTOMER_REJECTS)[CUSTOMERS]


def ingest_fact_files(store: TableStore, files: DataFrame) -> dict[Entity, DataFrame]:
    """Load contract, prize and redemption files into one table per entity, using BI column names.

    Headers may use either source or BI column names. Files with no id column and records with the
    wrong field count go to ``rejected_fact_input``.
    """
    parsed_dfs = {
        entity: _parse_files(files, entity, ["id"], NO_ID_COLUMN) for entity in FACTS
    }
    return _write_tables(store, parsed_dfs, FACT_REJECTS)


def _parse_files(
    files: DataFrame, entity: Entity, required_any_of: Sequence[str], header_error: str
) -> DataFrame:
    """Parse the entity's files into typed records with a rejection ``reason``, null for valid records.

    A file with none of the columns in ``required_any_of`` yields one row, rejected with ``header_error``.
    """
    has_valid_header = arrays_overlap("header", lit(required_any_of))
    record_no = col("record_no")
    records = parse_records(
        files.filter(col("nome_arquivo") == entity.file_name)
    ).filter(
        when(has_valid_header, record_no.isNotNull()).otherwise(
            record_no.isNull() | (record_no == 1)
        )
    )
    reason = when(~has_valid_header, header_error).when(is_ragged(), WRONG_FIELD_COUNT)
    rejected_text = when(~has_valid_header, array_join("header", ",")).when(
        is_ragged(), col("record")
    )
    column_mapping = {
        source: get_bi_column_name(entity, source) for source in entity.stored_layout
    }
    untyped_df = records.select(
        "arquivo_id",
        when(has_valid_header, record_no).alias("record_no"),
        *(
            get_field_by_name(source, target).alias(target)
            for source, target in column_mapping.items()
        ),
        reason.alias("reason"),
        rejected_text.alias("text"),
    )
    return untyped_df.withColumns(
        {
            target: _parse_field(target, entity.stored_layout[source])
            for source, target in column_mapping.items()
        }
    )


def _parse_field(field: str, dtype: str) -> Column:
    if dtype == "string":
        return clean_text(field)
    return parse_iso_date(field) if dtype == "date" else parse_number(field, dtype)


def _write_tables(
    store: TableStore, parsed_dfs: Mapping[Entity, DataFrame], rejects_table: str
) -> dict[Entity, DataFrame]:
    def write_table(entity: Entity, records: DataFrame) -> DataFrame:
        records = materialize(records)
        is_valid = col("reason").isNull()
        release.replace(entity.name, records.filter(is_valid).drop("reason", "text"))
        return records.filter(~is_valid).select(
            entity.label, "arquivo_id", "record_no", "reason", "text"
        )

    with scratch_scope(), store.change() as release:
        release.replace(
            rejects_table,
            union_all(run_concurrently_on_frames(parsed_dfs, write_table).values()),
        )
    return {entity: release.read(entity.name) for entity in parsed_dfs}
