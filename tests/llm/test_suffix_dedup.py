"""Tests for suffix sorting and substring deduplication against brute-force implementations."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tierwise.llm import suffix_dedup
from tierwise.llm.suffix_array import find_repeated_windows, sort_suffixes

repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"abab", b"a" * 11, b"\xffrepeated piece"]),
    min_size=1,
).map(b"".join)


def mark_repeated_bytes(texts, length):
    """Yield each text's bytes and a mask of those covered by a repeated `length`-byte window."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[pos : pos + length]
        for data in encoded_texts
        for pos in range(len(data) - length + 1)
    )
    for data in encoded_texts:
        repeat_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - length + 1):
            if window_counts[data[pos : pos + length]] > 1:
                repeat_mask[pos : pos + length] = True
        yield data, repeat_mask


def assert_matches_brute_force(spark, rows, length, **options):
    docs = with_conflicting_columns(documents(spark, rows))
    repeats_df = suffix_dedup.find_repeats(docs, length, **options)
    assert sorted(repeats_df.columns) == sorted(docs.columns)
    deduped_bytes = suffix_dedup.remove_repeated_bytes(F.col("text"), F.col("repeats"))
    expected = [
        (
            doc_id,
            sum(bool(is_repeated) for is_repeated, _ in groupby(repeat_mask)),
            np.frombuffer(data, np.uint8)[~repeat_mask].tobytes(),
        )
        for (doc_id, _), (data, repeat_mask) in zip(
            rows, mark_repeated_bytes([t for _, t in rows], length)
        )
    ]
    assert_rows_equal(
        repeats_df.select("doc_id", F.size("repeats"), deduped_bytes), expected
    )


@settings(max_examples=200)
@given(repetitive_bytes, st.integers(8, 60))
def test_suffixes_are_sorted_and_bucketed_by_prefix(data, depth):
    order, bucket_pointers = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[pos : pos + depth].ljust(depth, b"\0") for pos in range(len(data))]
    assert sorted(order) == list(range(len(data)))
    assert [prefixes[pos] for pos in order] == sorted(prefixes)
    assert all(
        prefixes[pos] == prefixes[order[bucket_pointers[pos]]]
        for pos in range(len(data))
    )


@settings(max_examples=200)
@given(repetitive_bytes, st.integers(8, 30))
def test_repeated_windows_match_brute_force(data, length):
    data = data.ljust(length, b"a")
    starts = range(0, len(data) - length + 1, 2)
    window_counts = Counter(data[pos : pos + length] for pos in starts)
    is_window = np.isin(np.arange(len(data)), starts)
    actual = find_repeated_windows(np.frombuffer(data, np.uint8), is_window, length)
    assert actual.tolist() == [
        pos for pos in starts if window_counts[data[pos : pos + length]] > 1
    ]


def test_edge_case_repeats_match_brute_force(spark, many_partitions):
    rng = random.Random(1)
    passage = generate_text(rng, 150)
    long_text = generate_text(rng, 45_000)
    repeated_text = generate_text(rng, 90)
    at_threshold, below_threshold = (
        generate_text(rng, 200).encode("ascii", "ignore").decode()[:n]
        for n in (400, 399)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(rng, 30)} {passage[offset:]} {generate_text(rng, 30)}"
            for offset in range(0, 600, 45)
        ),
        f"1{at_threshold}1 2{below_threshold}2",
        f"3{at_threshold}3 4{below_threshold}4",
        f"{repeated_text} and again {repeated_text}",
        "z" * 400,
        "y" * 401,
        "start " + "ho hö " * 3000,
        long_text,
        long_text[-5000:-2000] + long_text[128_000:135_000],
        passage[:300],
        passage[300:600],
    ]
    duplicate_row = (900, generate_text(rng, 100))
    duplicate_id_rows = [
        (None, passage),
        (None, generate_text(rng, 100)),
        (900, generate_text(rng, 100)),
    ]
    assert_matches_brute_force(
        spark,
        [*enumerate(texts), duplicate_row, duplicate_row, *duplicate_id_rows],
        400,
    )


def test_oversized_groups_match_brute_force(spark):
    rng = random.Random(2)
    shared_line = "a line that all of them share"
    texts = [
        "".join(rng.choices("ab", k=14))
        + shared_line
        + "".join(rng.choices("ab", k=14))
        for _ in range(150)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 40, group_bytes=100)


def test_deduplication_preserves_utf8_character_boundaries(spark):
    rows = [(1, "xé a shared middle ä!"), (2, "xĩ a shared middle ö?"), (3, None)]
    repeats_df = suffix_dedup.find_repeats(documents(spark, rows), 12)
    deduped_text = suffix_dedup.remove_repeated_text(F.col("text"), F.col("repeats"))
    assert_rows_equal(
        repeats_df.select("doc_id", deduped_text), [(1, "xé!"), (2, "xĩ?"), (3, None)]
    )


def test_handles_empty_input_and_rejects_length_below_minimum(spark):
    assert suffix_dedup.find_repeats(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="8 bytes"):
        suffix_dedup.find_repeats(documents(spark, []), 7)
