"""Skew detection: find hot keys that have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from bondmill.operators.sizing import shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.bondmill.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000
# Expected number of sampled rows for a key at the minimum hot key row count.
_SAMPLE_HITS = 50


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent keys. They affect the execution plan but never the result."""

    keys: Sequence[str]
    hashes: Sequence[int]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def matches(self) -> Column:
        """A predicate that is true for rows with a hot key; never null."""
        return xxhash64(*self.keys).isin(*self.hashes)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate the hot keys from a sample of the key columns. Null is treated as a regular key.

    A key is hot if it fills half an average shuffle partition and has at least
    ``spark.bondmill.hotKeyRows`` rows. There can be at most twice as many such keys as partitions,
    so all of them can be collected regardless of table size.
    """
    min_rows = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLE_HITS / min_rows)
    max_hot_keys = 2 * shuffle_partitions(df)
    sample_df = df.select(xxhash64(*keys).alias("hash")).sample(
        fraction=fraction, seed=0
    )
    candidates_df = (
        sample_df.rollup("hash").count().filter(col("count") >= min_rows * fraction)
    )
    counts = dict(
        candidates_df.orderBy(desc("count")).limit(max_hot_keys + 1).collect()
    )
    total = counts.pop(None, 0)
    return HotKeys(
        keys,
        [
            key_hash
            for key_hash, count in counts.items()
            if count * max_hot_keys >= total
        ],
    )
