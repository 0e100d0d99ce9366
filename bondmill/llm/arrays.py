"""NumPy utilities for hashing and ragged arrays."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_with_tags(hashes: np.ndarray, tags: np.ndarray | int) -> np.ndarray:
    """Salt hashes with small integer tags, so equal hashes match only if their tags match too."""
    return hashes + np.atleast_1d(tags).astype(np.uint64) * GOLDEN_GAMMA


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values along the last axis."""
    num_windows = max(hashes.shape[-1] - width + 1, 0)
    combined = hashes[..., :num_windows].astype(np.uint64)
    for offset in range(1, width):
        combined *= _FIRST_MULTIPLIER
        combined += hashes[..., offset : offset + num_windows]
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting one occurrence of each distinct value."""
    order = np.argsort(values)
    mask = np.zeros(len(values), bool)
    mask[order[run_start_mask(values[order])]] = True
    return mask


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting all occurrences of duplicated values."""
    order = np.argsort(values)
    repeat_positions = np.flatnonzero(~run_start_mask(values[order]))
    mask = np.zeros(len(values), bool)
    mask[order[repeat_positions]] = mask[order[repeat_positions - 1]] = True
    return mask


def min_per_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum integer value among elements with the same key."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    min_values = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_values, inverse, values)
    return min_values[inverse]
