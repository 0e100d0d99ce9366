"""Transform rate service responses into daily and monthly rate series.

A series has at most one row per calendar day, regardless of how many responses were ingested. This
keeps it small enough for the window functions and broadcast joins in this package.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    max_by,
    product,
    row_number,
    struct,
    when,
)

from bondmill.functions.dates import month_start, month_range
from bondmill.functions.interest import growth_factor, is_plausible_rate, monthly_factor
from bondmill.sources.rate_answers import (
    CDI,
    IPCA,
    NAMED_SERIES,
    Series,
    parse_responses,
    filter_successful_responses,
)


def parse_observations(responses: DataFrame) -> DataFrame:
    """Deduplicate successful responses by ID and parse them into valid observations."""
    return parse_responses(
        filter_successful_responses(responses).dropDuplicates(["resposta_id"])
    )


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Keep one value per series and date: the first occurrence in the latest response."""
    # Use a numeric key rather than a struct so that Spark uses hash aggregation instead of sorting.
    precedence = col("resposta_id").cast("decimal(19,0)") * 2**31 - col("element_no")
    return observations.groupBy("serie", "data").agg(
        max_by("valor", precedence).alias("valor")
    )


def pivot_series(
    responses: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    selected_series: Sequence[Series] = NAMED_SERIES,
) -> DataFrame:
    """Pivot deduplicated observations to one column per series, from ``start_date`` through ``end_date``."""
    observations = parse_responses(
        responses.filter(col("serie").isin([series.code for series in selected_series]))
    )
    if start_date is not None:
        observations = observations.filter(col("data") >= start_date)
    if end_date is not None:
        observations = observations.filter(col("data") <= end_date)
    columns = [
        F.max(when(col("serie") == series.code, col("valor"))).alias(series.column)
        for series in selected_series
    ]
    return deduplicate_observations(observations).groupBy("data").agg(*columns)


def get_latest_values(responses: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest ``limit`` observations of each series; ``recency`` is 1 for the latest."""
    recency = row_number().over(Window.partitionBy("serie").orderBy(desc("data")))
    ranked = deduplicate_observations(parse_responses(responses)).withColumn(
        "recency", recency
    )
    return ranked.filter(col("recency") <= limit)


def filter_plausible_rates(rates: DataFrame, series: Series) -> DataFrame:
    return rates.filter(col("data").isNotNull() & is_plausible_rate(col(series.column)))


def get_daily_rates(rates: DataFrame, series: Series) -> DataFrame:
    """Return the lowest plausible rate for each date."""
    min_rate = F.min(series.column).alias(series.column)
    return filter_plausible_rates(rates, series).groupBy("data").agg(min_rate)


def get_monthly_rates(rates: DataFrame, series: Series) -> DataFrame:
    """Return the earliest plausible rate for each month (``mes``), breaking ties by the lowest rate."""
    opening_rate = F.min(struct("data", series.column))[series.column].alias(
        series.column
    )
    return (
        filter_plausible_rates(rates, series)
        .groupBy(month_start("data").alias("mes"))
        .agg(opening_rate)
    )


def build_rate_table(cdi: DataFrame, ipca: DataFrame) -> DataFrame:
    """Build a gap-free monthly table of interest, inflation, real interest and compounded indexes.

    A month without a rate leaves that rate's index unchanged.
    """
    rates = get_monthly_rates(cdi, CDI).join(
        get_monthly_rates(ipca, IPCA), "mes", "full"
    )
    month_bounds = rates.agg(F.min("mes").alias("first"), F.max("mes").alias("last"))
    months = month_bounds.select(
        explode(month_range(col("first"), col("last"))).alias("mes")
    )
    interest = monthly_factor(col(CDI.column))
    inflation = growth_factor(col(IPCA.column))
    running_window = Window.orderBy("mes")
    neutral_factor = lit(1.0)
    return months.join(rates, "mes", "left").withColumns(
        {
            "cdi_am": interest - 1,
            "real_factor": interest / inflation,
            "cdi_index": product(coalesce(interest, neutral_factor)).over(
                running_window
            ),
            "ipca_index": product(coalesce(inflation, neutral_factor)).over(
                running_window
            ),
        }
    )
