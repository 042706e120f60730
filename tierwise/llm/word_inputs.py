"""Word-level text classifier inputs: tokens, hashed character n-grams and log-count ratios."""

from bisect import bisect
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierwise.llm.arrays import (
    balanced_slices,
    view_eight_grams,
    is_run_start,
    concat_ranges,
    mix64,
    start_offsets,
)
from tierwise.llm.batches import byte_lengths, get_bytes_and_offsets
from tierwise.llm.words import find_words

# A word's features are hashes of the whole word and of its 3- to 8-byte prefixes and suffixes.
_MAX_NGRAM_LENGTH = 8
_NUM_NGRAM_LENGTHS = 6
_FEATURE_GROUPS = [0, 1, 1 + _NUM_NGRAM_LENGTHS]
NUM_RATIO_INPUTS = len(_FEATURE_GROUPS)
# Log-count ratios up to this value often occur by chance and are treated as noise.
_NOISE_FLOOR = 1.0

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class Tokens(NamedTuple):
    """Dictionary-encoded texts, where each entry of ``codes`` indexes a row of ``features``."""

    codes: np.ndarray
    per_text: np.ndarray
    features: np.ndarray


class Windows(NamedTuple):
    """Windows over ``Tokens.codes``, each contained in a single text."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def codes(self, tokens: Tokens, indices: np.ndarray, width: int) -> np.ndarray:
        """Return the selected windows' token codes with shape (step, window), padded with -1."""
        steps = np.arange(width)[:, None]
        codes = tokens.codes.take(self.start[indices] + steps, mode="clip")
        return np.where(steps < self.length[indices], codes, -1)


class LogCountRatios(NamedTuple):
    """Features associated with the positive class, and their smoothed log-count ratios."""

    features: np.ndarray
    ratios: np.ndarray

    def of(self, features: np.ndarray) -> np.ndarray:
        """Return each word's whole-word ratio, maximum prefix ratio and maximum suffix ratio."""
        indices = pc.index_in(
            features.ravel(), value_set=pa.array(self.features)
        ).fill_null(-1)
        return _max_pool_ratios(
            np.append(self.ratios, np.float32(0))[indices].reshape(features.shape)
        )


def tokenize(texts: pa.Array) -> Tokens:
    """Lowercase texts and encode alphanumeric runs as tokens. Null texts have no tokens."""
    slices = list(balanced_slices(byte_lengths(texts), 2**20)) or [slice(0)]
    codes, per_text, vocabs = zip(*(_encode_words(texts[batch]) for batch in slices))
    vocab_offsets = start_offsets(np.array([len(vocab) for vocab in vocabs]))
    vocabs = np.concatenate(vocabs)
    global_codes, unique_indices = _factorize(vocabs[:, 0])
    codes = np.concatenate(
        [
            global_codes[offset:][local_codes]
            for offset, local_codes in zip(vocab_offsets, codes)
        ]
    )

    word_hash, prefix, suffix = np.hsplit(vocabs[unique_indices], 3)
    shift_bits = 8 * np.arange(_NUM_NGRAM_LENGTHS, dtype=np.uint64)
    features = np.hstack([word_hash, prefix >> shift_bits, suffix << shift_bits])
    for slot, values in enumerate(features.T):
        values[:] = mix64(mix64(values) + slot)
    return Tokens(codes, np.concatenate(per_text), features)


def overlapping_windows(token_counts: np.ndarray, width: int, stride: int) -> Windows:
    """Build sliding windows over all tokens. Each text's last window ends at its last token."""
    window_counts = np.where(
        token_counts > 0, 1 - np.minimum(width - token_counts, 0) // stride, 0
    )
    text_ids = np.repeat(np.arange(len(token_counts)), window_counts)
    lengths = np.minimum(token_counts, width)[text_ids]
    offsets = np.minimum(
        concat_ranges(0, window_counts) * stride, token_counts[text_ids] - lengths
    )
    return Windows(text_ids, start_offsets(token_counts)[text_ids] + offsets, lengths)


def fit_log_count_ratios(
    tokens: Tokens, labels: np.ndarray, folds: np.ndarray
) -> tuple[LogCountRatios, np.ndarray]:
    """Return log-count ratios fitted on all texts, and out-of-fold word ratios for each fold.

    Train the network on the out-of-fold ratios, or every rare word would leak its own text's label.
    A word is counted once per (previous, next) context, so duplicated text cannot leak it either.
    """
    counts = _count_words(tokens, folds * 2 + labels, 2 * (folds.max() + 1))
    oof_ratios = np.zeros(
        (len(counts) // 2, len(tokens.features), NUM_RATIO_INPUTS), np.float32
    )
    positive_features = []
    for slot, values in enumerate(tokens.features.T):
        features, inverse = np.unique(values, return_inverse=True)
        feature_counts = np.array(
            [
                np.bincount(inverse, word_counts).astype(np.float32)
                for word_counts in counts
            ]
        )
        feature_counts = feature_counts.reshape(-1, 2, len(features))
        total = feature_counts.sum(axis=0)
        group = bisect(_FEATURE_GROUPS, slot) - 1
        for fold_counts, max_ratios in zip(feature_counts, oof_ratios[:, :, group]):
            np.maximum(
                max_ratios,
                _compute_log_ratios(*total - fold_counts)[inverse],
                out=max_ratios,
            )
        ratios = _compute_log_ratios(*total)
        positive_features.append((features[ratios > 0], ratios[ratios > 0]))
    return LogCountRatios(*map(np.concatenate, zip(*positive_features))), oof_ratios


def _count_words(
    tokens: Tokens, classes: np.ndarray, n_classes: int
) -> list[np.ndarray]:
    """Count words per text class, deduplicating occurrences by (previous, word, next) trigram."""
    vocab_size = len(tokens.features)
    trigram_keys = np.roll(tokens.codes, 1).astype(np.int64)
    for next_codes in (tokens.codes, np.roll(tokens.codes, -1)):
        trigram_keys *= vocab_size
        trigram_keys += next_codes
    order = np.argsort(trigram_keys, kind="stable")
    trigram_keys.sort()
    unique_indices = order[is_run_start(trigram_keys)]
    codes = tokens.codes[unique_indices]
    token_classes = np.repeat(classes.astype(np.int8), tokens.per_text)[unique_indices]
    return [
        np.bincount(codes[token_classes == c], minlength=vocab_size).astype(np.int32)
        for c in range(n_classes)
    ]


def _compute_log_ratios(neg_counts: np.ndarray, pos_counts: np.ndarray) -> np.ndarray:
    pos_prior = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
    # Discount each feature's first positive occurrence, as most rare words occur only once.
    ratio = np.log1p(np.maximum(pos_counts - 1, 0) / pos_prior) - np.log1p(
        neg_counts / (1 - pos_prior)
    )
    return np.maximum(ratio - _NOISE_FLOOR, 0)


def _max_pool_ratios(ratios: np.ndarray) -> np.ndarray:
    return np.maximum.reduceat(ratios, _FEATURE_GROUPS, axis=1)


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Flag bytes of ASCII alphanumerics and non-ASCII characters, except U+0080-00BF and U+2000-203F."""
    word_mask = _IS_WORD_BYTE[data]
    latin_symbols = np.flatnonzero(data[:-1] == 0xC2)
    punctuation = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    word_mask[latin_symbols[:, None] + np.arange(2)] = False
    word_mask[punctuation[:, None] + np.arange(3)] = False
    return word_mask


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token codes, the token count per text, and the vocabulary.

    Each vocabulary row holds a word's hash, its first eight bytes (left-aligned) and its last eight
    bytes (right-aligned).
    """
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    words = find_words(data, offsets, _word_byte_mask(data))
    hashes = words.hashes()
    codes, unique_indices = _factorize(hashes)
    starts = words.starts[unique_indices]
    lengths = words.lengths[unique_indices]
    grams = view_eight_grams(data)
    affix_lengths = np.minimum(lengths, _MAX_NGRAM_LENGTH)
    pad_bits = (64 - 8 * affix_lengths).astype(np.uint64)
    affixes = (
        grams[starts] >> pad_bits << pad_bits,
        grams[starts + lengths - affix_lengths] >> pad_bits,
    )
    return codes, words.per_text, np.column_stack([hashes[unique_indices], *affixes])


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values, returning the codes and the index of one occurrence of each."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices
