"""Date parsing and calendar arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat_ws,
    date_add,
    date_format,
    datediff,
    expr,
    lit,
    month,
    sequence,
    transform,
    trunc,
    when,
    year,
)

from bondmill.functions.text import is_full_match, cast_if_matches

_ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_DATE = "[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"


def parse_iso_date(text: Column | str) -> Column:
    """Trim and strictly parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return cast_if_matches(text, _ISO_DATE, "date")


def parse_day_first_date(text: Column) -> Column:
    """Strictly parse a ``dd/MM/yyyy`` date, returning null if invalid."""
    iso_text = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(is_full_match(text, _DAY_FIRST_DATE), iso_text.try_cast("date"))


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    return date_format(date_col, "yyyy-MM")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def _sequence_to(stop: Column) -> Column:
    """Return 0 through ``stop``, or null if negative, where ``sequence`` would count down."""
    return when(stop >= 0, sequence(lit(0), stop))


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if the range is empty."""
    return transform(_sequence_to(datediff(end, start)), lambda n: date_add(start, n))


def month_range(start: Column, end: Column) -> Column:
    """Return an array of the start dates of all months overlapping the period, or null if none."""
    offsets = _sequence_to(calendar_months_between(start, end))
    return transform(offsets, lambda n: add_months(month_start(start), n))


def epoch_micros_ntz(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds, unaffected by daylight saving time."""
    seconds = (timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(20,6)"
    )
    return (seconds * 1_000_000).cast("bigint")
