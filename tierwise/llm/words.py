"""Vectorised word splitting and hashing over byte buffers, without materialising strings."""

from typing import NamedTuple

import numpy as np

from tierwise.llm.arrays import view_eight_grams, concat_ranges, mix64, start_offsets

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class WordSpans(NamedTuple):
    """Word offsets and lengths in ``data`` for a batch of texts, with the word count per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        n_blocks = (self.lengths + 7) // 8
        offsets = 8 * concat_ranges(0, n_blocks)
        grams = view_eight_grams(self.data)[
            np.repeat(self.starts, n_blocks) + offsets
        ].astype(np.uint64)
        remaining = (np.repeat(self.lengths, n_blocks) - offsets).astype(np.uint64)
        grams >>= 8 * (8 - np.minimum(remaining, 8))
        return np.add.reduceat(
            mix64(mix64(grams) + remaining * _GOLDEN_RATIO), start_offsets(n_blocks)
        )


def find_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> WordSpans:
    """Find the runs of bytes flagged in ``word_mask``, splitting them at text boundaries."""
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    stops = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
    return WordSpans(
        data, starts, stops - starts, np.diff(np.searchsorted(starts, offsets))
    )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each window of ``width`` values, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    combined = hashes
    for step in range(1, width):
        combined = mix64(combined) + padded[step : step + len(hashes)]
    return mix64(combined)
