"""BI jobs and dashboard queries on the tables in ``data_dir``. Jobs write to scratch stores."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bondmill.model import (
    CANCELLED,
    CONTRACTS,
    CUSTOMERS,
    ENTITIES,
    FACTS,
    MONEY,
    PAYOUTS,
    REDEEMED,
    Entity,
)
from bondmill.operators.frames import union_all
from bondmill.plans.bi.calendar import extend_calendar
from bondmill.plans.bi.exports import export_csv, export_wide_table
from bondmill.plans.bi.measures import (
    Slicers,
    compute_measures,
    compute_measures_by_customer,
    compute_measures_by_month,
    compute_measures_cube,
)
from bondmill.plans.bi.refresh import build_bi_table, refresh_tables, run_bi_job
from bondmill.plans.bi.schema import CUSTOMER_VIEW
from bondmill.plans.bi.star import Star
from bondmill.plans.bi.views import (
    select_view_columns,
    register_temp_view,
    publish_views,
)
from bondmill.plans.periods import CLOSING_DAY, DELIVERY_DAY
from bondmill.plans.warehouse.controls import compute_totals_by_month
from bondmill.sources.csv_files import CsvFolder
from bondmill.sources.dataset import Dataset
from bondmill.sources.replay import delivered_files
from bondmill.sources.store import TableStore

# Default dashboard filters: closed contracts started in 2022 or 2023 in the three largest states.
DEFAULT_SLICERS = MappingProxyType(
    {"estado": ("SP", "RJ", "MG"), "ano": (2022, 2023), "status": (REDEEMED, CANCELLED)}
)


def _read_star_schema(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity] = ENTITIES
) -> Star:
    return Star.of_warehouse(Dataset(spark, data_dir).stored_tables(entities))


def bi_refresh(
    spark: SparkSession, data_dir: str, run_date: date = DELIVERY_DAY
) -> DataFrame:
    """Run the BI job on the delivered CSV files and return monthly control totals for each view."""
    store = TableStore.scratch(spark)
    with delivered_files(spark, Dataset(spark, data_dir).delivery()) as delivery_dir:
        views = run_bi_job(store, delivery_dir, run_date)
    return union_all(
        compute_totals_by_month(
            df, view.date, view.amount or lit(None).cast(MONEY)
        ).select(lit(view.name).alias("view_name"), "*")
        for view, df in views.items()
    )


def bi_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the BI tables from the delivery and compute the measures per state from the views."""
    views = refresh_tables(
        TableStore.scratch(spark), Dataset(spark, data_dir).delivery()
    )
    return compute_measures(Star(views), by=["estado"])


def bi_payout_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prizes and redemptions from the BI views, which omit the id and keep identical payouts."""
    views = refresh_tables(
        TableStore.scratch(spark), Dataset(spark, data_dir).delivery(PAYOUTS)
    )
    return union_all(
        df.select(
            lit(view.name).alias("view_name"),
            "contrato_id",
            col(view.date).alias("ref_date"),
            col(view.amount).alias("amount"),
        )
        for view, df in views.items()
    )


def bi_star_extract(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DAY
) -> DataFrame:
    """Export the warehouse contracts as a wide table with customer and calendar attributes."""
    star = _read_star_schema(spark, data_dir, (CUSTOMERS, CONTRACTS))
    views = {view: register_temp_view(view, df) for view, df in star.views.items()}
    return export_wide_table(TableStore.scratch(spark), Star(views), run_date)


def customer_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the BI customer view as CSV and read the exported files back."""
    customers = build_bi_table(Dataset(spark, data_dir).raw(CUSTOMERS), CUSTOMERS)
    return export_csv(
        CsvFolder.scratch(spark),
        CUSTOMER_VIEW,
        select_view_columns(CUSTOMER_VIEW, customers),
    )


def calendar_extend(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (CLOSING_DAY, DELIVERY_DAY, date(2025, 6, 30)),
) -> DataFrame:
    """Extend an initially empty calendar once per run date; ``added_in`` is the run that added each day."""
    store = TableStore.scratch(spark)
    fact_dates = _read_star_schema(spark, data_dir, FACTS).fact_dates
    appended_dfs = []
    for run_number, run_date in enumerate(run_dates, start=1):
        with store.change() as release:
            new_days = extend_calendar(release, fact_dates, run_date)
        appended_dfs.append(new_days.withColumn("added_in", lit(run_number)))
    publish_views(store.latest())
    return union_all(appended_dfs)


def measures_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight dashboard measures for the whole portfolio."""
    return compute_measures(_read_star_schema(spark, data_dir, FACTS))


def measures_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures by bond type and status; status-specific measures ignore the row's status."""
    return compute_measures(
        _read_star_schema(spark, data_dir, FACTS), by=["tipo_titulo", "status"]
    )


def measures_by_month(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DAY
) -> DataFrame:
    """Return the measures per calendar month, assigning each fact to the month of its own date."""
    return compute_measures_by_month(
        _read_star_schema(spark, data_dir, FACTS), run_date
    )


def measures_sliced(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("faixa_etaria",),
    slicers: Slicers = DEFAULT_SLICERS,
) -> DataFrame:
    """Return the measures filtered by ``slicers``, preserving the case of the grouping keys."""
    return compute_measures(
        _read_star_schema(spark, data_dir), by, slicers, fold_case=False
    )


def measures_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures for every combination of state, age band and bond type, with subtotals."""
    return compute_measures_cube(
        _read_star_schema(spark, data_dir), ["estado", "faixa_etaria", "tipo_titulo"]
    )


def customer_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures per customer, including customers with no contracts."""
    return compute_measures_by_customer(_read_star_schema(spark, data_dir))
