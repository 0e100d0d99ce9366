"""Append-only calendar dimension with one row per day, extending a year past the run date."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    dayofmonth,
    last_day,
    month,
    monthname,
    quarter,
    weekday,
    weekofyear,
    year,
)

from bondmill.functions.dates import month_label, month_start
from bondmill.operators.spans import days_since, months_since
from bondmill.plans.bi.schema import CALENDAR_SCHEMA, CALENDAR_TABLE
from bondmill.sources.store import Release

# The fallback start date when no fact has a date, and how far the calendar extends past the run date.
DEFAULT_START = date(2018, 1, 1)
HORIZON = timedelta(days=365)


def day_attributes(date_col: Column) -> dict[str, Column]:
    """Return the calendar columns for a date. ``ano`` is the calendar year, even in ISO week 53."""
    return {
        "ano": year(date_col),
        "mes_num": month(date_col),
        "dia": dayofmonth(date_col),
        "trimestre": quarter(date_col),
        "semana_ano": weekofyear(date_col),
        "eh_fim_de_semana": weekday(date_col) >= 5,
        "primeiro_dia_mes": month_start(date_col),
        "ultimo_dia_mes": last_day(date_col),
        "ano_mes": month_label(date_col),
        "mes_abrev": monthname(date_col),
    }


def calendar_days(fact_dates: Iterable[DataFrame], run_date: date) -> DataFrame:
    """Return one row per day from the earliest fact through the horizon; empty if that fact is later."""
    return days_since(fact_dates, run_date + HORIZON, DEFAULT_START).withColumns(
        day_attributes(col("dt"))
    )


def calendar_months(fact_dates: Iterable[DataFrame], run_date: date) -> DataFrame:
    """Return one row per month (``mes``) over the same range as :func:`calendar_days`."""
    return months_since(fact_dates, run_date + HORIZON, DEFAULT_START)


def extend_calendar(
    release: Release, fact_dates: Iterable[DataFrame], run_date: date
) -> DataFrame:
    """Append missing days to the calendar table and return the new rows."""
    release.ensure(CALENDAR_TABLE, CALENDAR_SCHEMA)
    missing_days = calendar_days(fact_dates, run_date).join(
        release.read(CALENDAR_TABLE), "dt", "left_anti"
    )
    return release.append(CALENDAR_TABLE, missing_days)
