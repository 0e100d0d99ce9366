"""Feature engineering helpers. Missing values are encoded so that no rows are dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, log, upper, when

# Brazil's 26 states and its federal district.
STATES = "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO".split()

YOUNGEST, OLDEST = 18, 110


def log_of_positive(column: str) -> Column:
    return when(col(column) > 0, log(column))


def impute_with_missing_indicator(value: Column) -> list[Column]:
    """Impute nulls with 0 and add a missing indicator, so a linear model can learn its own fill value."""
    return [coalesce(value, lit(0.0)), value.isNull().cast("double")]


def one_hot_encode(column: str, categories: Sequence[str]) -> list[Column]:
    """Return one indicator per category, ignoring case. Nulls and unknown values encode as all zeros."""
    normalized = upper(column)
    return [
        normalized.eqNullSafe(category.upper()).cast("double")
        for category in categories
    ]


def quadratic_age_features() -> list[Column]:
    """Return age in decades from 45, its square and a missing indicator. Out-of-range ages count as missing."""
    age = col("idade")
    scaled_age, is_missing = impute_with_missing_indicator(
        when(age.between(YOUNGEST, OLDEST), (age - 45) / 10)
    )
    return [scaled_age, scaled_age * scaled_age, is_missing]


def assemble_feature_vector(features: Sequence[Column]) -> Column:
    """Combine the feature columns into a Spark ML vector."""
    return array_to_vector(array(*features))
