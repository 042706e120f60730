"""Single-task suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from collections import deque

import numpy as np

from tierwise.llm.arrays import (
    balanced_slices,
    view_eight_grams,
    is_run_start,
    concat_ranges,
    find_runs,
)

_GRAM_BYTES = 8
_WAVES = 16


def sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of a zero-padded byte array by at least their first ``depth`` bytes.

    Return the suffix array and each suffix's bucket pointer (the rank at which its bucket starts).
    Suffixes in the same final bucket share a prefix of ``depth`` bytes.

    Suffixes are initially bucketed by their first 8-gram. A bucket with a common prefix of d bytes
    is refined by sorting on the pointers of the suffixes d bytes later. Buckets are processed in
    batches (waves) that update pointers immediately, so each builds on all earlier refinement.
    """
    size = len(text)
    grams = view_eight_grams(text).astype(np.uint64)
    suffix_array = np.argsort(grams)
    starts, counts = find_runs(grams[suffix_array])
    pointers = np.full(size + 1, -1, np.int32)
    pointers[suffix_array] = np.repeat(starts, counts)
    prefix_lengths = np.full(size + 1, _GRAM_BYTES, np.int32)
    prefix_lengths[size] = depth

    starts, counts = starts[counts > 1], counts[counts > 1]
    slices = balanced_slices(counts, size // _WAVES + 1)
    queue = deque(concat_ranges(starts[buckets], counts[buckets]) for buckets in slices)
    while queue:
        ranks = queue.popleft()
        suffixes = suffix_array[ranks]
        successors = np.minimum(suffixes + prefix_lengths[suffixes], size)
        keys = (pointers[suffixes].astype(np.int64) << 32) + pointers[successors]
        key_order = np.argsort(keys, kind="stable")
        suffixes = suffixes[key_order]
        is_bucket_start = is_run_start(keys[key_order])
        new_lengths = np.minimum(
            prefix_lengths[suffixes] + prefix_lengths[successors[key_order]], depth
        )

        suffix_array[ranks] = suffixes
        pointers[suffixes] = np.maximum.accumulate(ranks * is_bucket_start)
        prefix_lengths[suffixes] = new_lengths
        is_singleton = is_bucket_start & np.append(is_bucket_start[1:], True)
        if len(unsorted_ranks := ranks[~is_singleton & (new_lengths < depth)]):
            queue.append(unsorted_ranks)
    return suffix_array, pointers[:size]


def find_repeated_windows(
    text: np.ndarray, is_window: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted ``is_window`` positions whose next ``length`` bytes match another window."""
    suffix_array, pointers = sort_suffixes(text, length)
    windows = suffix_array[is_window[suffix_array]]
    left, right = windows[:-1], windows[1:]
    is_equal = pointers[left] == pointers[right]

    # Refinement may compare past the window end and separate equal windows, but they stay adjacent.
    grams = view_eight_grams(text)
    last_offset = length - _GRAM_BYTES
    ends_match = (grams[left] == grams[right]) & (
        grams[left + last_offset] == grams[right + last_offset]
    )
    candidates = np.flatnonzero(ends_match & ~is_equal)
    window_bytes = np.ndarray(len(text) - length + 1, f"S{length}", text, strides=(1,))
    for pairs in np.array_split(candidates, len(candidates) * length // 2**20 + 1):
        is_equal[pairs] = window_bytes[left[pairs]] == window_bytes[right[pairs]]

    is_repeated = np.zeros(len(text), bool)
    is_repeated[left[is_equal]] = is_repeated[right[is_equal]] = True
    return np.flatnonzero(is_repeated)
