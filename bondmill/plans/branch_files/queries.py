"""Queries over the branch files in ``data_dir``. Ingestion jobs write to scratch stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bondmill.operators.frames import union_all
from bondmill.plans.bi.schema import get_bi_column_name
from bondmill.plans.branch_files.ingest import ingest_customer_files, ingest_fact_files
from bondmill.plans.branch_files.inspection import (
    detect_header_drift,
    summarize_type_drift,
)
from bondmill.sources.dataset import Dataset
from bondmill.sources.store import TableStore


def customer_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all customer files, mapping their varying headers to the warehouse schema."""
    return ingest_customer_files(
        TableStore.scratch(spark), Dataset(spark, data_dir).branch_files
    )


def fact_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the branch files into one table per fact entity and return the union of their records."""
    tables = ingest_fact_files(
        TableStore.scratch(spark), Dataset(spark, data_dir).branch_files
    )
    return union_all(
        df.select(
            "arquivo_id",
            "record_no",
            entity.label,
            "id",
            entity.parent_id,
            col(get_bi_column_name(entity, entity.date)).alias("ref_date"),
            col(get_bi_column_name(entity, entity.amount)).alias("amount"),
        )
        for entity, df in tables.items()
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to show type drift between files of the same kind."""
    return summarize_type_drift(Dataset(spark, data_dir).branch_files)


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's unknown (dropped) and missing (null-filled) columns, and whether it is loadable."""
    return detect_header_drift(Dataset(spark, data_dir).branch_files)
