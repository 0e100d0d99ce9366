"""Tokenise a batch of texts into hashed words without allocating a Python object per word.

Words, lines and word sequences are compared by 64-bit hashes of all their bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bondmill.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    mix64,
    hash_with_tags,
    window_hashes,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOAD_BYTES = 8
_LOW_BYTES = np.array([256**count - 1 for count in range(_LOAD_BYTES + 1)], np.uint64)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


_IS_WHITE_SPACE = byte_lookup_table(WHITE_SPACE)


class Words:
    """The words in a batch of texts, stored as byte ranges in one buffer of newline-terminated texts.

    A null text has no words. ``owners`` holds each word's text index and ``counts`` each text's word count.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = _IS_WHITE_SPACE):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.text_offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        size = int(self.text_offsets[-1])
        padded = np.zeros(size + _LOAD_BYTES, np.uint8)
        padded[:size] = np.frombuffer(terminated.buffers()[2] or b"", np.uint8, size)
        self.bytes = padded[:size]
        self._loads = np.ndarray((size + 1,), "<u8", padded, strides=(1,))
        boundaries = np.flatnonzero(np.diff(separators.take(self.bytes), prepend=True))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.word_offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.word_offsets)
        self.owners = lengths_to_segment_ids(self.counts)

    def load(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to the first eight bytes of each range as a single integer."""
        return self._loads[starts] & _LOW_BYTES[np.minimum(lengths, _LOAD_BYTES)]

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = ends - starts
        hashes = hash_with_tags(mix64(self.load(starts, lengths)), lengths)
        long_ranges = np.flatnonzero(lengths > _LOAD_BYTES)
        n_extra_chunks = (lengths[long_ranges] - 1) // _LOAD_BYTES
        range_indices = np.repeat(long_ranges, n_extra_chunks)
        offsets = concat_ranges(1, n_extra_chunks) * _LOAD_BYTES
        chunks = mix64(
            self.load(starts[range_indices] + offsets, lengths[range_indices] - offsets)
        )
        hashes[long_ranges] += np.add.reduceat(
            mix64(hash_with_tags(chunks, offsets)),
            lengths_to_offsets(n_extra_chunks)[:-1],
        )
        return mix64(hashes)

    def hashes(self) -> np.ndarray:
        return self.hash_ranges(self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(
            self.word_offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every window of ``width`` words within a single text."""
        starts = self.window_starts(width)
        return starts, window_hashes(hashes, width)[starts]

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the words in each text that are selected by a boolean mask or index array."""
        return np.bincount(self.owners[selection], minlength=len(self.counts))
