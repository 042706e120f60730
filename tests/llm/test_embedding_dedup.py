"""Tests for near-duplicate embedding detection, checked against the full cosine similarity matrix."""

import math

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import reference_components, with_conflicting_columns
from tierwise.llm import embedding_dedup
from tierwise.operators.frames import create_small_df

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_clustered_vectors(n_rows, dim, n_clusters, noise):
    rng = np.random.default_rng(n_rows)
    centres = rng.normal(size=(n_clusters, dim))[rng.integers(n_clusters, size=n_rows)]
    return (centres + noise * rng.normal(size=(n_rows, dim))) * rng.uniform(
        0.1, 9, (n_rows, 1)
    )


def cosine_similarity_matrix(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize(("rows", "width"), [(1500, 48), (1500, 3), (900, 1), (20, 64)])
@pytest.mark.parametrize("threshold", [0.93, 0.2])
def test_pruning_misses_no_similar_pairs(rows, width, threshold):
    matrix = make_clustered_vectors(rows, width, rows // 8, 0.28)
    all_rows_mask = np.ones(rows, bool)
    pair_counts = np.zeros((rows, rows), int)
    for left, right in embedding_dedup.iter_similar_pairs(
        matrix, all_rows_mask, all_rows_mask, threshold
    ):
        np.add.at(pair_counts, (np.minimum(left, right), np.maximum(left, right)), 1)
    assert np.array_equal(
        pair_counts, np.triu(cosine_similarity_matrix(matrix) >= threshold, 1)
    )


def test_label_spanning_many_blocks_matches_brute_force(spark, many_partitions):
    matrix = make_clustered_vectors(600, 16, 40, 0.3)
    matrix[:200:2] = matrix[0]
    labels = np.random.default_rng(1).choice([0, 0, 0, 1, 2], len(matrix))
    adjacency = (
        (cosine_similarity_matrix(matrix) >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    component_ids = reference_components(
        range(600), np.argwhere(np.triu(adjacency)).tolist()
    )
    vectors_df = create_small_df(
        spark, zip(range(600), matrix.tolist(), labels.tolist()), SCHEMA
    )
    assert_rows_equal(
        embedding_dedup.find_near_duplicates(vectors_df, block_values=1000),
        [
            (
                vec_id,
                int(adjacency[vec_id].sum()),
                component_ids[vec_id],
                component_ids[vec_id] == vec_id,
            )
            for vec_id in range(600)
        ],
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *((100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)),
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300], 1),
        (3, [1e-300, 0.0, 0.0], 1),
        (4, [1.0, 0.0], 2),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
    ]
    singleton_ids = [*range(100, 100 + len(invalid_vectors)), 4, 5, 6, None]
    assert_rows_equal(
        embedding_dedup.find_near_duplicates(
            with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
        ),
        [(vec_id, 0, vec_id, True) for vec_id in singleton_ids]
        + [(vec_id, 3, 1, vec_id == 1) for vec_id in (1, 1, 2, 3)],
    )


def test_empty_table(spark):
    assert (
        embedding_dedup.find_near_duplicates(create_small_df(spark, [], SCHEMA)).count()
        == 0
    )
