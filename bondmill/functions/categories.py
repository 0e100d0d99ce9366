"""Business categories of customers and contracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, upper, when

# Age band labels mapped to their inclusive upper bounds; the labels use an en dash.
AGE_BANDS = {"18–25": 25, "26–35": 35, "36–45": 45, "46–60": 60}
OLDEST_BAND = "60+"


def age_band(age: Column) -> Column:
    """Return the age band label, or null for a null age. Minors fall in the first band."""
    bands = [when(age <= max_age, label) for label, max_age in AGE_BANDS.items()]
    return coalesce(*bands, when(age.isNotNull(), OLDEST_BAND))


def has_status(*statuses: str) -> Column:
    """Check whether the uppercased, untrimmed ``status`` is in ``statuses``; false for null."""
    return col("status").isNotNull() & upper("status").isin(*statuses)


def upper_cased(col_name: str) -> Column:
    """Normalize a string column to uppercase, preserving its name."""
    return upper(col_name).alias(col_name)
