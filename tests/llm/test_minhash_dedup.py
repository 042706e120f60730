"""Tests for MinHash deduplication, checked against all-pairs Jaccard similarity of shingle sets."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_components,
    generate_text,
    with_conflicting_columns,
)
from tierwise.llm import minhash_dedup
from tierwise.llm.components import LINKS_SCHEMA, connected_components
from tierwise.llm.shingles import CirculantMinHash, SimilarityConfig, shingle_sets
from tierwise.operators.frames import create_small_df


def shingles(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_duplicates(rows, shingle_size):
    doc_shingles = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if shingle_set and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 100 * len(x & y) >= 80 * len(x | y)
    ]
    component_ids = reference_components((doc_id for doc_id, _ in rows), edges)
    return [
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, shingle_set in doc_shingles
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_shingle_set_sizes_match_reference():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b a b a b a b",
        "A B C É é",
        "x" * 50 + "1 " + "x" * 50 + "2",
        "a\0 a",
    ]
    for shingle_size in (1, 4):
        sizes = [
            len(shingle_set)
            for shingle_set in shingle_sets(pa.array(texts), shingle_size)
        ]
        assert sizes == [len(shingles(text, shingle_size)) for text in texts]


def test_signature_uses_circulant_permutation_and_estimates_jaccard():
    minhash = CirculantMinHash(SimilarityConfig(bands=128))
    elements = np.random.default_rng(0).integers(-(2**63), 2**63, 5000)
    permutation = minhash.shifted[:-1, 0]
    assert np.array_equal(np.sort(permutation), np.sort(minhash.scatter))
    positions = minhash.scatter[elements % len(permutation)]
    assert minhash.signature(elements)[7] == np.roll(permutation, -7)[positions].min()
    jaccard_estimate = np.mean(
        minhash.signature(elements[:4000]) == minhash.signature(elements[1000:])
    )
    assert abs(jaccard_estimate - 0.6) < 0.07


def test_exact_duplicates_chains_and_edge_cases_match_brute_force(
    spark, many_partitions
):
    rng = random.Random(3)
    chain = [generate_text(rng, 200)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    numbered_words = [f"w{n}" for n in range(103)]
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *(generate_text(rng, 60) for _ in range(20)),
        *(" ".join(numbered_words[:stop]) for stop in (103, 83, 66)),
        "TWO\nWORDS",
        long_text,
        apply_random_edits(rng, long_text, 100),
        long_text[:100_000] + generate_text(rng, 15_000),
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    rows += [(None, chain[0]), (600, chain[3]), (600, chain[3]), (600, long_text)]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_rows_equal(
        minhash_dedup.near_duplicates(docs, SimilarityConfig(words=4)),
        brute_force_duplicates(rows, 4),
    )


def test_candidate_groups_split_across_tasks_match_brute_force(spark):
    rng = random.Random(4)
    original = generate_text(rng, 100)
    passage = generate_text(rng, 80)
    variants = [
        apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(120)
    ]
    overlapping_texts = [
        f"{passage} {generate_text(rng, rng.randint(8, 60))}" for _ in range(100)
    ]
    texts = [
        *variants,
        *overlapping_texts,
        *(f"{text} more" for text in overlapping_texts[::3]),
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    result_df = minhash_dedup.near_duplicates(
        documents(spark, rows), tile_shingles=1500
    )
    assert_rows_equal(result_df, brute_force_duplicates(rows, 5))


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = generate_text(random.Random(5), 80)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (4, None),
        (5, None),
        (None, text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = minhash_dedup.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "id"), [(2, "x"), (4, "x"), (5, "x"), (None, "x")]
    )


def test_empty_table(spark):
    assert minhash_dedup.near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_spanning_many_tasks(spark):
    rng = random.Random(6)
    path = rng.sample(range(1000, 2000), 150)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100)),
        (500, 501),
        (7, 7),
    ]
    rng.shuffle(edges)
    component_ids = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = create_small_df(spark, [*edges, (None, 3)], LINKS_SCHEMA).repartition(8)
    expected = [(node, root) for node, root in component_ids.items() if node != root]
    assert_rows_equal(connected_components(edges_df, links_per_task=60), expected)
