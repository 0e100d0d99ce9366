"""File exports for tools that cannot query the BI views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from bondmill.plans.bi.schema import View
from bondmill.plans.bi.star import Star, denormalize_contracts
from bondmill.sources.csv_files import CsvFolder
from bondmill.sources.store import TableStore

EXTRACT_TABLE = "star_extract"


def export_csv(export_folder: CsvFolder, view: View, df: DataFrame) -> DataFrame:
    """Overwrite ``<view>.csv`` with the view's rows as CSV files with headers, and read them back."""
    export_folder.publish({view.file_name: df})
    return export_folder.read(view.file_name, dict(df.dtypes))


def export_wide_table(
    export_store: TableStore, star: Star, run_date: date
) -> DataFrame:
    """Overwrite the denormalized extract table and read it back."""
    with export_store.change() as release:
        return release.replace(EXTRACT_TABLE, denormalize_contracts(star, run_date))
