"""NumPy helpers for ragged arrays: variable-length sequences concatenated into one flat array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive sequence, given their lengths."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(is_run_start(values))
    return starts, np.diff(starts, append=len(values))


def balanced_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split items into contiguous slices, each totalling at most ``max_size`` plus its last item."""
    starts, _ = find_runs(start_offsets(sizes) // max_size)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def view_eight_grams(data: np.ndarray) -> np.ndarray:
    """View the 8 bytes at each position as a big-endian uint64, preserving lexicographic order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))
