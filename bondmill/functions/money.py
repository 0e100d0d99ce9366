"""Exact arithmetic on monetary amounts and Brazilian number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    count,
    format_number,
    lit,
    translate,
    try_divide,
)

from bondmill.model import MONEY_TOTAL

# The smallest absolute value that overflows a decimal(12,2) column.
MONEY_LIMIT = 10_000_000_000


def exceeds_money_limit(amount: Column | str) -> Column:
    """Check whether the amount would overflow a money column; false for null."""
    return coalesce(F.abs(amount) >= MONEY_LIMIT, lit(False))


def sum_amount(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def amount_or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def sum_amount_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return amount_or_zero(F.sum(amount))


def mean_half_even(amount: Column | str) -> Column:
    """Return the mean rounded half-even to two decimal places.

    ``avg`` keeps only six decimals, which turns near-ties into ties; the division keeps eighteen.
    """
    return bround(try_divide(sum_amount(amount), count(amount)), 2).cast(MONEY_TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null where the denominator is 0 or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def format_brazilian(number: Column | str, decimals: int) -> Column:
    """Format a number in Brazilian style (``1.234,50``), regardless of the system locale."""
    return translate(format_number(number, decimals), ",.", ".,")
