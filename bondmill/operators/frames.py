"""Helpers for reshaping and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from bondmill.model import TableSchema


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_table(spark: SparkSession, schema: TableSchema) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows to be empty."""
    columns = (f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    return spark.range(0).filter("false").selectExpr(*columns)


def conform_to_schema(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Cast ``df`` to ``schema``, dropping extra columns and filling missing ones with nulls.

    Return an empty DataFrame if no columns match the schema, since every value would be null.
    """
    common_cols = {name: f"`{name}`" for name in df.columns if name in schema}
    if not common_cols:
        return empty_table(df.sparkSession, schema)
    return df.selectExpr(
        *(
            f"CAST({common_cols.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        )
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each DataFrame, including empty ones."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
