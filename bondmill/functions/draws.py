"""Deterministic pseudorandom column expressions.

Each value is a hash of a seed, a salt and the row's key. Unlike ``rand``, the result is stable
across repartitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    datediff,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from bondmill.model import MONEY


@dataclass(frozen=True)
class RowRandomGenerator:
    """Generate per-row random values from the ``key`` column. Different salts give independent values."""

    seed: int | str
    key: str

    def integer(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high`` inclusive."""
        row_hash = xxhash64(lit(f"{self.seed}:{salt}"), self.key)
        return pmod(row_hash, lit(high - low + 1)) + low

    def choice(self, salt: str, options: Sequence[str | int]) -> Column:
        return get(
            lit(list(options)), self.integer(salt, 0, len(options) - 1).cast("int")
        )

    def weighted_choice(self, salt: str, weights: Mapping[str, int]) -> Column:
        sample = self.integer(salt, 1, sum(weights.values()))
        thresholds = zip(weights, accumulate(weights.values()))
        return coalesce(
            *(when(sample <= threshold, option) for option, threshold in thresholds)
        )

    def amount(self, salt: str, low: int, high: int) -> Column:
        cents = self.integer(salt, low * 100, high * 100)
        return (cents.cast("decimal(14,0)") / 100).cast(MONEY)

    def day(self, salt: str, start: Column, end: Column) -> Column:
        return date_add(start, self.integer(salt, 0, datediff(end, start)).cast("int"))
