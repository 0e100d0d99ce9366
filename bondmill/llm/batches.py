"""Helpers for running vectorized code on Spark rows in size-bounded Arrow batches."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from bondmill.llm.arrays import lengths_to_offsets, run_start_mask

Batches = Iterator[pa.RecordBatch]

# Small enough for the arrays derived from a slice to fit in the CPU cache.
SLICE_BYTES = 2**19
# Per-row overhead on top of the text size, so slices of very short texts are bounded too.
_ROW_BYTES = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default suits short rows. With documents it produces batches of up to 64 MB, and every
    task holds several off-heap copies.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory held by the Arrow pool and the C allocator to the OS.

    Python workers are reused across tasks and an executor runs several, so each would otherwise
    stay at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _slice_bounds(
    columns: Sequence[pa.Array], slice_bytes: int
) -> Iterator[tuple[int, int]]:
    sizes = (
        sum(pc.binary_length(values).fill_null(0).to_numpy() for values in columns)
        + _ROW_BYTES
    )
    return pairwise(
        [
            *np.flatnonzero(
                run_start_mask(lengths_to_offsets(sizes)[:-1] // slice_bytes)
            ),
            len(sizes),
        ]
    )


def value_slices(
    values: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes``. Oversized values are never split."""
    return (values[start:end] for start, end in _slice_bounds([values], slice_bytes))


def slice_text_batches(batches: Batches, columns: Sequence[str] = ("text",)) -> Batches:
    """Split record batches into slices bounded by the size of the text in ``columns``."""
    for batch in batches:
        bounds = _slice_bounds([batch[name] for name in columns], SLICE_BYTES)
        yield from (batch[start:end] for start, end in bounds)
    release_memory()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that maps a text array to an array of the same length."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, value_slices(texts))
        release_memory()

    return arrow_udf(apply, return_type)


def make_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pack_segments(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each contiguous segment of a numeric array into one binary value."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def unpack_segments(segments: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode :func:`pack_segments` output into values and lengths. Nulls become empty segments."""
    segments = segments.fill_null(b"")
    values = np.frombuffer(b"".join(segments.to_pylist()), dtype)
    return values, pc.binary_length(segments).to_numpy() // values.itemsize


def select_text_columns(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` to prune other columns and avoid clashes with intermediate ones."""
    return docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame within a ``with`` block, which also gives Spark accurate size statistics.

    This is cheaper than writing a table when the DataFrame is one transformation away from a stored
    table and therefore quick to recompute.
    """
    try:
        df.persist().count()
        yield df
    finally:
        df.unpersist()


def drop_singleton_keys(
    df: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Drop nearly all rows whose integer ``key`` occurs only once.

    Rows are sorted and compared with adjacent rows. ``order_cols`` lets range partitioning split a
    skewed key. The first and last rows of a batch are kept, as they may have a match in another batch.
    """

    def filter_singletons(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            is_run_start = run_start_mask(batch[key].to_numpy())
            is_singleton = is_run_start & np.append(is_run_start[1:], False)
            is_singleton[0] = False
            yield batch.filter(~is_singleton)
        release_memory()

    sorted_df = df.repartitionByRange(key, *order_cols).sortWithinPartitions(key)
    return sorted_df.mapInArrow(filter_singletons, df.schema)
