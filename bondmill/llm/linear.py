"""Shared utilities for the text classifiers: sparse features, bounded training samples and an optimiser."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from bondmill.llm.arrays import lengths_to_offsets, run_start_mask
from bondmill.llm.batches import make_text_udf, make_struct_array


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix with one row per text. ``lengths`` holds the number of entries per row."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(cls, rows: np.ndarray, columns: np.ndarray, n_rows: int) -> SparseRows:
        """Build a count matrix from (row, column) index pairs."""
        packed_keys = np.sort(rows.astype(np.int64) << 32 | columns.astype(np.int64))
        run_starts = np.flatnonzero(run_start_mask(packed_keys))
        lengths = np.bincount(packed_keys[run_starts] >> 32, minlength=n_rows)
        return cls(
            lengths,
            packed_keys[run_starts].astype(np.int32),
            np.diff(run_starts, append=len(packed_keys)),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each row, ``X @ weights``."""
        sums = np.zeros(len(self.lengths))
        non_empty = self.lengths > 0
        products = weights.take(self.columns)
        products *= self.values
        sums[non_empty] = np.add.reduceat(
            products, lengths_to_offsets(self.lengths)[:-1][non_empty]
        )
        return sums

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the weighted sum of each column, ``X.T @ row_weights``."""
        products = np.repeat(row_weights, self.lengths)
        products *= self.values
        return np.bincount(self.columns, products, n_columns)


Featuriser = Callable[[pa.Array], SparseRows]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def compute_margins(features: SparseRows, parameters: np.ndarray) -> np.ndarray:
    """Return the margins of a linear model whose ``parameters`` are the feature weights, then the bias."""
    return features.times(parameters) + parameters[-1]


def compute_gradient(
    features: SparseRows, margin_gradients: np.ndarray, n_parameters: int
) -> np.ndarray:
    """Return the loss gradient with respect to the parameters, given the gradient for each row's margin."""
    return np.append(
        features.column_sums(margin_gradients, n_parameters - 1), margin_gradients.sum()
    )


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    learning_rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with linear learning-rate decay and ``lowest`` as a lower bound on parameters."""
    parameters = initial_params.astype(float)
    first_moment = np.zeros(len(initial_params))
    second_moment = np.zeros(len(initial_params))
    for step in range(1, steps + 1):
        gradient = gradient_fn(parameters)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters = np.maximum(
            parameters - learning_rate * (1 - (step - 1) / steps) * update, lowest
        )
    return parameters


def sample_texts(texts: DataFrame, examples: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` rows of ``examples`` by a hash of ``doc_id`` and join in their text.

    Only the sampled rows are broadcast, so the corpus is scanned but not shuffled. An id with multiple
    texts gets the first in code-point order.
    """
    sampled = (
        examples.distinct().orderBy(xxhash64("doc_id"), *examples.columns).limit(size)
    )
    joined = texts.join(broadcast(sampled), "doc_id")
    return joined.groupBy(*examples.columns).agg(F.min("text").alias("text"))


def collect_features(
    sample: DataFrame, featurise: Featuriser
) -> tuple[SparseRows, pa.Table]:
    """Collect a bounded sample's feature matrix and non-text columns to the driver, sorted by ``doc_id``."""

    def featurise_batch(texts: pa.Array) -> pa.Array:
        matrix = featurise(texts)
        offsets = pa.array(lengths_to_offsets(matrix.lengths), pa.int32())
        return make_struct_array(
            columns=pa.ListArray.from_arrays(offsets, matrix.columns),
            values=pa.ListArray.from_arrays(offsets, matrix.values.astype(np.float32)),
        )

    features = make_text_udf(
        featurise_batch, "columns array<int>, values array<float>"
    )("text")
    featurised = (
        sample.withColumn("features", features)
        .select("*", "features.*")
        .drop("text", "features")
    )
    table = featurised.toArrow().sort_by("doc_id")
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    arrays = (columns.value_lengths(), columns.flatten(), values.flatten())
    return SparseRows(*(array.to_numpy() for array in arrays)), table.drop_columns(
        ["columns", "values"]
    )
