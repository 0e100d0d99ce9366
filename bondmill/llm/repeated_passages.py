"""Deduplicate long passages across documents using a sparse suffix array.

1. Compute each document's minimisers and drop those that occur only once in the corpus.
2. Attach the surrounding words to the remaining suffixes, then range-partition and sort them. This
   spreads even a passage found in a third of the corpus across many tasks.
3. Compare adjacent suffixes and extend their matches left and right. When an anchor's suffixes span
   multiple tasks, each task emits one hash per distinct window to resolve the remaining matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, struct, when

from bondmill.llm.arrays import lengths_to_offsets, run_start_mask
from bondmill.llm.batches import (
    Batches,
    release_memory,
    make_struct_array,
    slice_text_batches,
    drop_singleton_keys,
)
from bondmill.llm.sparse_suffixes import (
    DOCUMENT_KEY,
    MINIMISER_SCHEMA,
    SUFFIX_SCHEMA,
    WINDOW_SCHEMA,
    SuffixSampling,
)
from bondmill.llm.words import Words
from bondmill.operators.sizing import partitions_for
from bondmill.sources.scratch import materialize

MIN_WORDS = 50
_CUT_SCHEMA = "text string, n_words long, n_removed_words long, spans array<struct<start: int, end: int>>"


def cut_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed_words`` and ``spans`` for each row.

    A word is removed if and only if it is part of a sequence of ``min_words`` words that also appears
    in a document with a lower id, so the first document keeps the passage. Matching is sensitive to
    case and punctuation but ignores whitespace differences. ``spans`` holds the removed word positions
    as zero-based, half-open ranges. Passages repeated only within a single document are retained.

    Texts with nothing to remove, including null and empty ones, are returned unchanged. Rows sharing
    an id are not deduplicated against each other, and rows with a null id are excluded from matching.
    Other columns are ignored, and empty input produces empty output.
    """
    return _cut_passages(docs.select("doc_id", "text"), min_words).select(
        "others.doc_id", "cut.*"
    )


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove repeated passages from ``text`` and drop rows that lose every word. All columns are preserved."""
    cleaned = _cut_passages(docs, min_words).filter(
        "cut.n_removed_words = 0 OR cut.n_removed_words < cut.n_words"
    )
    return cleaned.select(
        *(
            col("cut" if name == "text" else "others")[name].alias(name)
            for name in docs.columns
        )
    )


def _cut_passages(docs: DataFrame, min_words: int) -> DataFrame:
    if not 2 <= min_words < 2**15:
        raise ValueError("min_words must be from 2 to 32767")
    sampling = SuffixSampling(length=min_words, anchor=max(1, min_words // 5))
    passthrough = struct(
        *(col(f"`{name}`") for name in docs.columns if name != "text")
    ).alias("others")
    # The version distinguishes different texts that share an id.
    texts = docs.select(
        col("doc_id").cast("long"), F.hash("text").alias("version"), "text", passthrough
    )
    repeats = _find_repeated_windows(
        texts, _find_shared_minimisers(texts, sampling), sampling
    )
    spans_by_doc = repeats.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("start", "end")).alias("repeats")
    )

    def remove_spans(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {
                    "others": batch["others"],
                    "cut": _remove_word_spans(batch["text"], batch["repeats"]),
                }
            )

    output_schema = (
        f"{texts.select('others').schema.toDDL()}, cut struct<{_CUT_SCHEMA}>"
    )
    return texts.join(spans_by_doc, list(DOCUMENT_KEY), "left").mapInArrow(
        remove_spans, output_schema
    )


def _find_shared_minimisers(texts: DataFrame, sampling: SuffixSampling) -> DataFrame:
    """Collect each document's ``minimisers`` whose anchor may occur elsewhere, omitting documents with none."""

    def extract_minimisers(batches: Batches) -> Batches:
        return map(sampling.minimisers, slice_text_batches(batches))

    texts_with_id = texts.filter(col("doc_id").isNotNull()).drop("others")
    all_minimisers = materialize(
        texts_with_id.mapInArrow(extract_minimisers, MINIMISER_SCHEMA)
    )
    shared_by_doc = drop_singleton_keys(
        all_minimisers, "anchor", ["doc_id", "position"]
    ).groupBy(*DOCUMENT_KEY)
    return shared_by_doc.agg(
        collect_set(struct("anchor", "position", "before", "after")).alias("minimisers")
    )


def _find_repeated_windows(
    texts: DataFrame, minimisers: DataFrame, sampling: SuffixSampling
) -> DataFrame:
    def extract_suffixes(batches: Batches) -> Batches:
        candidate_batches = (
            batch.filter(batch["minimisers"].is_valid()) for batch in batches
        )
        return map(sampling.suffixes, slice_text_batches(candidate_batches))

    def compare_suffixes(batches: Batches) -> Batches:
        yield from map(sampling.repeated_windows, filter(len, batches))
        release_memory()

    # Mirror the later join with the repeated spans so Spark reuses one shuffle of the texts for both.
    suffixes = texts.join(minimisers, list(DOCUMENT_KEY), "left").mapInArrow(
        extract_suffixes, SUFFIX_SCHEMA
    )
    sort_keys = ("anchor", "right", "doc_id", "position")
    # Pin the partition count: identical suffixes compress so well that size-based coalescing would overload tasks.
    sorted_suffixes = suffixes.repartitionByRange(
        partitions_for(texts), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    windows = sorted_suffixes.mapInArrow(compare_suffixes, WINDOW_SCHEMA)
    # Confirmed repeats have a null hash and pass through. Partition them by document to avoid skew.
    window_spec = Window.partitionBy(
        "window", when(col("window").isNull(), col("doc_id"))
    )
    with_first_id = windows.withColumn("first", F.min("doc_id").over(window_spec))
    return with_first_id.filter(col("window").isNull() | (col("doc_id") > col("first")))


def _remove_word_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Remove the given word spans, and the whitespace that follows them, from each text."""
    words = Words(texts)
    flat_spans = repeats.flatten()
    base_offsets = np.repeat(
        words.word_offsets[:-1], repeats.value_lengths().fill_null(0)
    )
    start_counts, end_counts = (
        np.bincount(
            base_offsets + flat_spans.field(name).to_numpy(),
            minlength=len(words.starts) + 1,
        )
        for name in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    boundaries = run_start_mask(is_removed) | run_start_mask(words.owners)
    first_idx = np.flatnonzero(is_removed & boundaries)
    last_idx = np.flatnonzero(is_removed & np.roll(boundaries, -1))
    text_indices = words.owners[first_idx]
    cleaned_texts = texts.cast(pa.binary()).to_pylist()
    next_word_starts = np.append(words.starts, len(words.bytes))[last_idx + 1]
    span_offsets = lengths_to_offsets(words.count(first_idx))
    for text_idx in np.unique(text_indices):
        span_slice = slice(*span_offsets[text_idx : text_idx + 2])
        base = words.text_offsets[text_idx]
        keep_ranges = zip(
            [0, *(next_word_starts[span_slice] - base)],
            [*(words.starts[first_idx[span_slice]] - base), None],
        )
        cleaned_texts[text_idx] = b"".join(
            cleaned_texts[text_idx][start:end] for start, end in keep_ranges
        ).rstrip()
    base_offsets = words.word_offsets[text_indices]
    spans = make_struct_array(
        start=(first_idx - base_offsets).astype(np.int32),
        end=(last_idx + 1 - base_offsets).astype(np.int32),
    )
    return make_struct_array(
        text=pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        n_words=words.counts,
        n_removed_words=words.count(is_removed),
        spans=pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans),
    )
