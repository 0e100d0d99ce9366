"""The monthly contribution KPI: ``valor_mensal`` summed by contract start month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from bondmill.functions.dates import month_start
from bondmill.functions.money import sum_amount
from bondmill.model import CONTRACTS
from bondmill.sources.store import Release

KPI_TABLE = "kpi_contribuicoes_mensais"


def compute_monthly_totals(contracts: DataFrame) -> DataFrame:
    """Compute ``total_mensal`` per ``mes`` across all statuses; null start dates group under null."""
    return contracts.groupBy(month_start("data_inicio").alias("mes")).agg(
        sum_amount("valor_mensal").alias("total_mensal")
    )


def rebuild_kpi(release: Release) -> None:
    """Overwrite the KPI table with the totals of the release's contracts, partitioned by month."""
    totals = compute_monthly_totals(release.read(CONTRACTS.table))
    release.ensure(KPI_TABLE, dict(totals.dtypes))
    release.truncate(KPI_TABLE)
    release.replace_partitions(KPI_TABLE, totals, "mes")


def increment_kpi(release: Release, new_contracts: DataFrame) -> None:
    """Add newly inserted contracts to the KPI, overwriting only the affected month partitions."""
    increments = compute_monthly_totals(new_contracts).withColumn("touched", lit(True))
    merged_totals = (
        increments.unionByName(release.read(KPI_TABLE), allowMissingColumns=True)
        .groupBy("mes")
        .agg(
            sum_amount("total_mensal").alias("total_mensal"),
            F.max("touched").alias("touched"),
        )
    )
    release.replace_partitions(KPI_TABLE, merged_totals.filter("touched"), "mes")
