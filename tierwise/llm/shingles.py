"""Shingling, circulant MinHash LSH banding, and clustering by exact Jaccard similarity."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tierwise.llm.arrays import is_run_start, concat_ranges, mix64, start_offsets
from tierwise.llm.batches import get_bytes_and_offsets
from tierwise.llm.words import find_words, rolling_hashes

_UNIVERSE_SIZE = 2**20
_SHINGLE_BATCH_SIZE = 2**11


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``threshold``. The false negative probability is at most
    ``(1 - threshold ** band_rows) ** bands``, or 5 in 100 million with the defaults. A lower
    threshold needs more bands or fewer rows per band.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.words, self.bands, self.band_rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "words, bands and rows must be positive, and the threshold in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, to avoid rounding errors for pairs exactly on it."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


class CirculantMinHash:
    """MinHash signatures computed from only two permutations (Li and Li, "C-MinHash", 2022).

    The first permutation randomizes the positions of a set's elements in the universe. Coordinate k
    is the set's minimum under the second permutation, circularly shifted by k. An element's values
    for all coordinates are therefore one contiguous slice of that permutation.
    """

    def __init__(self, config: SimilarityConfig) -> None:
        rng = np.random.RandomState(config.seed)
        self.band_rows = config.band_rows
        self.coordinates = config.bands * config.band_rows
        self.scatter = rng.permutation(_UNIVERSE_SIZE).astype(np.int32)
        wrapped_permutation = np.resize(
            rng.permutation(_UNIVERSE_SIZE).astype(np.int32),
            _UNIVERSE_SIZE + self.coordinates,
        )
        self.shifted = sliding_window_view(wrapped_permutation, self.coordinates)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of one shingle set."""
        positions = self.scatter[shingles % _UNIVERSE_SIZE]
        signature = np.full(self.coordinates, _UNIVERSE_SIZE, np.int32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            values = self.shifted[positions[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(signature, values.min(axis=0), out=signature)
        return signature

    def band_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute LSH keys by hashing each band of each set's signature with the band index."""
        signatures = np.stack([self.signature(shingles) for shingles in sets]).astype(
            np.uint64
        )
        keys = mix64(np.arange(self.coordinates // self.band_rows, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = mix64(keys + signatures[:, row :: self.band_rows])
        return keys.view(np.int64)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    yields one shingle, and a text with no words yields an empty set.
    """
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    words = find_words(data, offsets, (data != 32) & ((data < 9) | (data > 13)))
    # Zero-pad each text so that its shingles never include words from the next text.
    starts = start_offsets(words.per_text + width)
    padded_hashes = np.zeros(len(words.starts) + width * len(texts), np.uint64)
    padded_hashes[concat_ranges(starts, words.per_text)] = words.hashes()
    shingles = rolling_hashes(padded_hashes, width).view(np.int64)
    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + count]) for start, count in zip(starts, counts)
    )
    return [values[is_run_start(values)] for values in sorted_shingles]


def merge_similar_sets(
    sets: list[np.ndarray], labels: np.ndarray, ratio: tuple[int, int]
) -> np.ndarray:
    """Assign each connected component of similar sets its minimum label.

    Sets with the same label are treated as already connected. A pair is compared only if it is not
    yet connected and both sets share enough shingles with the rest of the input. A cluster of
    duplicates therefore costs about one comparison per member, and texts that only share a passage
    cost none.
    """

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return overlap * ratio[1] >= (size_sum - overlap) * ratio[0]

    labels = labels.copy()
    sizes = np.array([len(shingles) for shingles in sets])
    starts = start_offsets(sizes)
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared_counts = np.add.reduceat(doc_freqs[shingle_ids] > 1, starts)
    pending = np.flatnonzero(meets_threshold(shared_counts, sizes + shared_counts))
    in_current = np.zeros(len(doc_freqs), bool)
    while len(pending):
        current, pending = pending[0], pending[1:]
        if not len(unmerged := pending[labels[pending] != labels[current]]):
            break
        candidates = unmerged[
            meets_threshold(
                np.minimum(shared_counts[current], shared_counts[unmerged]),
                sizes[current] + sizes[unmerged],
            )
        ]
        if not len(candidates):
            continue
        current_ids = shingle_ids[starts[current] : starts[current] + sizes[current]]
        in_current[current_ids] = True
        is_common = in_current[
            shingle_ids[concat_ranges(starts[candidates], sizes[candidates])]
        ]
        in_current[current_ids] = False
        overlaps = np.add.reduceat(is_common, start_offsets(sizes[candidates]))
        matched_labels = labels[
            np.append(
                candidates[
                    meets_threshold(overlaps, sizes[current] + sizes[candidates])
                ],
                current,
            )
        ]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels
