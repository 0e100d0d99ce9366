"""Read warehouse tables that are still stored in a database, over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_FETCH_SIZE = "10000"


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    key: str = "id",
    connections: int = 16,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table over parallel connections, range-partitioned on the integer column ``key``.

    Subsequent projections and filters are pushed down to the database. The database's JDBC driver
    must be on Spark's classpath.
    """
    jdbc_properties = {"fetchsize": _FETCH_SIZE, **(properties or {})}
    bounds_query = (
        f"(SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}) bounds"
    )
    lower_bound, upper_bound = spark.read.jdbc(
        url, bounds_query, properties=jdbc_properties
    ).first()
    if lower_bound is None:
        return spark.read.jdbc(url, table, properties=jdbc_properties)
    return spark.read.jdbc(
        url,
        table,
        key,
        lower_bound,
        upper_bound,
        connections,
        properties=jdbc_properties,
    )
