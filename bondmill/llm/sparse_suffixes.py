"""Detect duplicate word windows using a sparse suffix array.

The minimiser of a window of ``length`` words is its n-gram of ``anchor`` words with the lowest hash
(Roberts et al., 2004). It depends only on content, so identical windows have their minimiser at the
same offset, and only suffixes that start at a minimiser need to be sorted: about one word in twenty.
Two such suffixes share a window if their match extends far enough to the left and right.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from bondmill.llm.arrays import (
    min_per_key,
    concat_ranges,
    run_start_mask,
    hash_with_tags,
    window_hashes,
)
from bondmill.llm.batches import pack_segments, unpack_segments
from bondmill.llm.words import Words

DOCUMENT_KEY = ("doc_id", "version")
MINIMISER_SCHEMA = (
    "anchor long, doc_id long, version int, position int, before short, after short"
)
SUFFIX_SCHEMA = (
    "anchor long, doc_id long, version int, position int, left binary, right binary"
)
WINDOW_SCHEMA = "doc_id long, version int, start int, end int, window long"

# Once the anchors match, 32 bits of each hash are enough to compare the context words.
_WORD_TYPE = "<u4"
_NO_HASH = 0


@dataclass(frozen=True)
class SuffixSampling:
    length: int
    anchor: int

    @property
    def reach(self) -> int:
        """Number of words in a window that lie outside its anchor."""
        return self.length - self.anchor

    def minimisers(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Return each minimiser with the number of words its windows span ``before`` and ``after`` it."""
        words = Words(docs["text"])
        anchors = window_hashes(words.hashes(), self.anchor)
        window_starts = words.window_starts(self.length)
        min_positions = _leftmost_minima(anchors, self.reach + 1)[window_starts]
        is_first = run_start_mask(min_positions)
        positions = min_positions[is_first]
        doc_indices = words.owners[positions]
        return pa.record_batch(
            {
                "anchor": anchors[positions].view(np.int64),
                **{name: docs[name].take(doc_indices) for name in DOCUMENT_KEY},
                "position": (positions - words.word_offsets[doc_indices]).astype(
                    np.int32
                ),
                "before": (positions - window_starts[is_first]).astype(np.int16),
                "after": (
                    window_starts[np.roll(is_first, -1)] + self.reach - positions
                ).astype(np.int16),
            }
        )

    def suffixes(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Return each entry of ``minimisers`` with its ``right`` and reversed ``left`` context words."""
        words = Words(docs["text"])
        # Zero is reserved as the end-of-context sentinel.
        codes = np.maximum(words.hashes().astype(_WORD_TYPE), 1)
        minimisers = docs["minimisers"].flatten()
        doc_indices = np.repeat(
            np.arange(len(docs)), docs["minimisers"].value_lengths()
        )
        before = minimisers.field("before").to_numpy()
        after = minimisers.field("after").to_numpy()
        positions = (
            words.word_offsets[doc_indices] + minimisers.field("position").to_numpy()
        )
        left_indices = np.repeat(positions, before) - concat_ranges(1, before)
        return pa.record_batch(
            {
                "anchor": minimisers.field("anchor"),
                **{name: docs[name].take(doc_indices) for name in DOCUMENT_KEY},
                "position": minimisers.field("position"),
                "left": pack_segments(codes[left_indices], before),
                "right": pack_segments(
                    codes[concat_ranges(positions + self.anchor, after)], after
                ),
            }
        )

    def repeated_windows(self, suffixes: pa.RecordBatch) -> pa.RecordBatch:
        """Find word ranges in a batch of sorted suffixes that also occur in a document with a lower id.

        The first and last anchors may continue in other batches. Their windows that are not confirmed
        duplicates are also returned, with a ``window`` hash for matching them across batches.
        """
        anchors, doc_ids, positions = (
            suffixes[name].to_numpy() for name in ("anchor", "doc_id", "position")
        )
        left, right = (
            _SortedSuffixes(anchors, suffixes[name], self.reach)
            for name in ("left", "right")
        )
        at_boundary = (anchors == anchors[0]) | (anchors == anchors[-1])
        windows = []
        for before in range(self.reach + 1):
            after = self.reach - before
            rows = np.flatnonzero((left.lengths >= before) & (right.lengths >= after))
            group_keys = left.groups(before)[rows] << 32 | right.groups(after)[rows]
            is_duplicate = doc_ids[rows] > min_per_key(group_keys, doc_ids[rows])
            confirmed = rows[is_duplicate]
            pending = rows[~is_duplicate & at_boundary[rows]]
            context = np.hstack(
                [left.words[pending, :before], right.words[pending, :after]]
            )
            hashes = (
                hash_with_tags(window_hashes(context, self.reach)[:, 0], before).view(
                    np.int64
                )
                ^ anchors[pending]
            )
            windows.append(
                (
                    confirmed,
                    positions[confirmed] - before,
                    np.full(len(confirmed), _NO_HASH),
                )
            )
            windows.append((pending, positions[pending] - before, hashes))
        return self._merged(suffixes, *map(np.concatenate, zip(*windows)))

    def _merged(
        self,
        suffixes: pa.RecordBatch,
        rows: np.ndarray,
        starts: np.ndarray,
        hashes: np.ndarray,
    ) -> pa.RecordBatch:
        """Merge overlapping windows per document and hash, so a long repetition produces a single row."""
        doc_ids, versions = (suffixes[name].to_numpy()[rows] for name in DOCUMENT_KEY)
        order = np.lexsort((starts, hashes, versions, doc_ids))
        starts, hashes = starts[order], hashes[order]
        is_first = (
            run_start_mask(doc_ids[order])
            | run_start_mask(versions[order])
            | run_start_mask(hashes)
        )
        is_first[1:] |= np.diff(starts) > self.length
        return pa.record_batch(
            {
                **{
                    name: suffixes[name].take(rows[order][is_first])
                    for name in DOCUMENT_KEY
                },
                "start": starts[is_first],
                "end": starts[np.roll(is_first, -1)] + self.length,
                "window": pa.array(hashes[is_first], mask=hashes[is_first] == _NO_HASH),
            }
        )


class _SortedSuffixes:
    """Suffixes sorted by their context on one side, with a longest common prefix (LCP) array."""

    def __init__(self, anchors: np.ndarray, contexts: pa.Array, context_size: int):
        codes, self.lengths = unpack_segments(contexts, _WORD_TYPE)
        self.words = np.zeros((len(anchors), context_size), _WORD_TYPE)
        self.words[np.arange(context_size) < self.lengths[:, None]] = codes
        order = np.lexsort((self.words.view(f"S{self.words[0].nbytes}")[:, 0], anchors))
        prefix_mask = np.logical_and.accumulate(
            self.words[order[1:]] == self.words[order[:-1]], axis=1
        )
        self._extents = np.where(
            run_start_mask(anchors[order]), -1, np.append(0, prefix_mask.sum(axis=1))
        )
        self._ranks = np.argsort(order)

    def groups(self, depth: int) -> np.ndarray:
        """Return a group id per suffix, grouping by anchor and the first ``depth`` context words."""
        return np.cumsum(self._extents < depth)[self._ranks]


def _leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width``, using doubling."""
    indices = np.arange(len(values), dtype=np.int32)
    span = 1
    while span < width:
        step = min(span, width - span)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        span += step
    return indices
