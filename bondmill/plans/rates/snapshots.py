"""CDI and IPCA snapshots, used as a fallback for yield calculations when the rate service is down.

They are stored as plain ``cdi.csv`` and ``ipca.csv`` files in one folder, so other tools can read or write them.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondmill.operators.frames import empty_table
from bondmill.plans.rates.series import pivot_series
from bondmill.sources.csv_files import CsvFolder
from bondmill.sources.dataset import Dataset
from bondmill.sources.rate_answers import CDI, NAMED_SERIES, Series
from bondmill.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


def save_snapshots(snapshots: CsvFolder, rates: Mapping[Series, DataFrame]) -> None:
    """Overwrite each series' snapshot with a date-sorted CSV file with a header.

    A series has at most one row per day, so coalescing to a single partition is safe.
    """
    files = {
        series.file_name: df.select(*series.layout)
        .coalesce(1)
        .sortWithinPartitions(*series.layout)
        for series, df in rates.items()
    }
    snapshots.publish(files, single_files=True)


def read_snapshot(snapshots: CsvFolder, series: Series) -> DataFrame:
    """Read and materialize the current snapshot of a series.

    Return an empty DataFrame if the file or a required column is missing. Malformed values become null.
    """
    if snapshots.has(series.file_name):
        raw_df = snapshots.spark.read.csv(
            snapshots.path(series.file_name), header=True, escape='"'
        )
        if series.layout.keys() <= set(raw_df.columns):
            typed_cols = (
                raw_df[name].try_cast(dtype).alias(name)
                for name, dtype in series.layout.items()
            )
            return materialize(raw_df.select(*typed_cols))
    return empty_table(snapshots.spark, series.layout)


def refresh_snapshots(snapshots: CsvFolder, responses: DataFrame) -> list[Series]:
    """Overwrite the snapshots from the responses and return the refreshed series.

    Responses with no CDI data are treated as an outage and leave both snapshots unchanged. An empty
    series never overwrites its snapshot.
    """
    with scratch_scope():
        rates = materialize(pivot_series(responses))
        observation_counts = rates.agg(
            *(F.count(series.column) for series in NAMED_SERIES)
        ).first()
        received_series = [
            series for series, count in zip(NAMED_SERIES, observation_counts) if count
        ]
        if CDI not in received_series:
            log.warning("The answers hold no CDI; the snapshots stay as they are")
            return []
        save_snapshots(
            snapshots,
            {
                series: rates.dropna(subset=[series.column])
                for series in received_series
            },
        )
    return received_series


def get_cdi_with_fallback(
    snapshots: CsvFolder, responses: DataFrame | None
) -> DataFrame:
    """Refresh the snapshots from the responses, if given, and return the CDI series.

    Fall back to the existing snapshot if the responses have no CDI data. The two sources are never merged.
    """
    if responses is not None:
        refresh_snapshots(snapshots, responses)
    return read_snapshot(snapshots, CDI)


def create_scratch_snapshots(
    dataset: Dataset, selected_series: Sequence[Series] = NAMED_SERIES
) -> CsvFolder:
    """Create a writable scratch copy of the dataset's snapshots."""
    snapshots = CsvFolder.scratch(dataset.spark)
    save_snapshots(
        snapshots, {series: dataset.rate_snapshot(series) for series in selected_series}
    )
    return snapshots
