"""Word shingle sets, with exact intersection sizes and fast similarity sketches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bondmill.llm.arrays import (
    duplicate_mask,
    distinct_mask,
    concat_ranges,
    mix64,
    hash_with_tags,
)
from bondmill.llm.words import Words

_EMPTY_BIN = np.iinfo(np.uint64).max
# Number of random low bits in a sketch entry. The high bits store the pass number.
_RANDOM_BITS = 48


@dataclass(frozen=True)
class ShingleSets:
    """The distinct hashed ``shingles`` of each text in a batch. ``owners`` holds each shingle's text index."""

    shingles: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ASCII-lowercased shingles of ``width`` words. Shorter texts yield one shingle, empty texts none."""
        words = Words(pc.ascii_lower(texts))
        hashes = words.hashes()
        starts, shingles = words.windows(hashes, width)
        is_distinct = distinct_mask(hash_with_tags(shingles, words.owners[starts]))
        short_text_idx = np.flatnonzero((words.counts > 0) & (words.counts < width))
        short_word_idx = concat_ranges(
            words.word_offsets[short_text_idx], words.counts[short_text_idx]
        )
        positional_hashes = mix64(
            hash_with_tags(
                hashes[short_word_idx], concat_ranges(0, words.counts[short_text_idx])
            )
        )
        short_text_hashes = _segment_sums(
            positional_hashes, words.owners[short_word_idx], len(texts)
        )[short_text_idx]
        return cls(
            np.append(shingles[is_distinct], short_text_hashes),
            np.append(words.owners[starts[is_distinct]], short_text_idx),
            len(texts),
        )

    def sizes(self) -> np.ndarray:
        return np.bincount(self.owners, minlength=self.n_texts)

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint per text. Identical shingle sets have identical fingerprints."""
        halves = (self.shingles, mix64(self.shingles))
        return np.column_stack(
            [_segment_sums(half, self.owners, self.n_texts) for half in halves]
        )

    def overlaps(self, other: ShingleSets) -> np.ndarray:
        """Return the size of each set's intersection with the set at the same index in ``other``."""
        combined = np.append(
            hash_with_tags(self.shingles, self.owners),
            hash_with_tags(other.shingles, other.owners),
        )
        return np.bincount(
            self.owners[duplicate_mask(combined)[: len(self.owners)]],
            minlength=self.n_texts,
        )

    def sketches(self, n_bins: int) -> np.ndarray:
        """Return a sketch of ``n_bins`` entries per set. The fraction of equal entries estimates Jaccard similarity.

        Each pass uses a new hash to assign every shingle a bin and a random value. A bin keeps the
        minimum value from the earliest pass that hit it. After ``n_bins`` random passes, pass
        ``n_bins + i`` assigns all shingles to bin ``i``, so even a single shingle fills every bin. Entries
        satisfy the same Chernoff bounds as independent MinHashes, but a set of n shingles needs only
        O(n + n_bins log n_bins) hashes (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017).
        """
        entries = np.full(self.n_texts * n_bins, _EMPTY_BIN)
        shingles = self.shingles
        text_indices = self.owners
        n_passes = 0
        while len(shingles):
            # Later passes never overwrite an entry, so several can be batched between checks for empty bins.
            passes = np.arange(
                n_passes,
                min(
                    n_passes + n_passes // 2 + 1,
                    n_bins if n_passes < n_bins else 2 * n_bins,
                ),
            )[:, None]
            hashes = mix64(hash_with_tags(shingles, passes))
            random_bins = (hashes & np.uint64(2**32 - 1)).view(np.int64) * n_bins >> 32
            bin_indices = random_bins if n_passes < n_bins else passes - n_bins
            values = hashes >> np.uint64(64 - _RANDOM_BITS) | (
                passes << _RANDOM_BITS
            ).astype(np.uint64)
            np.minimum.at(
                entries, (text_indices * n_bins + bin_indices).ravel(), values.ravel()
            )
            unfilled = (entries.reshape(-1, n_bins).max(axis=1) == _EMPTY_BIN)[
                text_indices
            ]
            shingles = shingles[unfilled]
            text_indices = text_indices[unfilled]
            n_passes = n_passes + len(passes)
        return entries.reshape(-1, n_bins)


def _segment_sums(
    values: np.ndarray, segment_ids: np.ndarray, n_segments: int
) -> np.ndarray:
    sums = np.zeros(n_segments, np.uint64)
    np.add.at(sums, segment_ids, values)
    return sums
