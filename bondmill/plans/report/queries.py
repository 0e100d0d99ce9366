"""Report queries over the stored tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bondmill.functions.dates import month_label
from bondmill.model import CONTRACTS, CUSTOMERS, MONEY_TOTAL
from bondmill.operators.frames import union_all
from bondmill.plans.report.datasets import indicators, publish_report
from bondmill.plans.warehouse.schema import trial_warehouse
from bondmill.sources.dataset import Dataset
from bondmill.sources.store import TableStore


def report_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job and union its four tables as ``dataset``, ``label`` and ``figure``."""
    warehouse = trial_warehouse(Dataset(spark, data_dir), (CUSTOMERS, CONTRACTS))
    tables = publish_report(warehouse.latest(), TableStore.scratch(spark))
    columns = {
        "monthly": (month_label("mes"), "total_mensal"),
        "age_band": (col("faixa_etaria"), "contratos"),
        "bond_type": (col("tipo_titulo"), "valor_medio"),
        "indicators": (col("indicador"), "figure"),
    }
    return union_all(
        tables[name].select(
            lit(name).alias("dataset"),
            label.alias("label"),
            col(metric).cast(MONEY_TOTAL).alias("figure"),
        )
        for name, (label, metric) in columns.items()
    )


def headline_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's indicator table, with Brazilian number formatting."""
    data = Dataset(spark, data_dir)
    return indicators(data.customers, data.contracts)
