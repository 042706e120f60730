"""Tests for top-k search, checked against brute-force scoring with exact Python integers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns
from tierwise.llm import pivot_search
from tierwise.operators.frames import create_small_df

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        top_k = sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
        yield from (
            (query_id, rank, i, score) for rank, (score, i) in enumerate(top_k, 1)
        )


def make_tight_clusters(scale):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(8, 12))[rng.integers(8, size=600)]
    matrix = ((centres + 0.1 * rng.normal(size=centres.shape)) * scale).astype(int)
    matrix[::3] = matrix[0]
    return list(zip(rng.permutation(600).tolist(), matrix.tolist()))


@pytest.mark.parametrize("scale", [2, 10**8], ids=["many ties", "beyond exact doubles"])
def test_many_shards_and_blocks_match_brute_force(spark, scale):
    rows = make_tight_clusters(scale)
    vectors_df = create_small_df(spark, rows, SCHEMA)
    index = pivot_search.build_index(vectors_df, shard_values=700, annulus_rows=7)
    result_df = pivot_search.search(
        index, vectors_df.filter("vec_id % 5 = 0"), 70, block_rows=50
    )
    assert_rows_equal(
        result_df, brute_force_top_k(rows, [row for row in rows if row[0] % 5 == 0], 70)
    )


def test_upper_bounds_hold_and_prune_most_annuli_on_clustered_data(spark):
    rows = make_tight_clusters(100)
    index = pivot_search.build_index(
        create_small_df(spark, rows, SCHEMA), annulus_rows=10
    )
    annuli = index.annuli.toArrow()
    queries = np.array([vector for _, vector in rows])
    upper_bounds = pivot_search.Shells.of(annuli).reach(queries, index.pivots)[1]
    max_scores = np.array(
        [(queries @ np.array(v).T).max(axis=1) for v in annuli["vectors"].to_pylist()]
    ).T
    assert np.all(upper_bounds >= max_scores)
    assert np.mean(upper_bounds < max_scores.max(axis=1, keepdims=True)) > 0.6


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [-3, -4]),
        (2, [-3, -4]),
        (3, []),
        (4, [5]),
        (5, [1, 1, 9]),
    ]
    invalid_rows = [(6, None), (7, [1, None]), (None, [1, 2]), (8, [2**40, 0])]
    vectors_df = with_conflicting_columns(
        create_small_df(spark, valid_rows + invalid_rows, SCHEMA)
    )
    result_df = pivot_search.search(
        pivot_search.build_index(vectors_df, shard_values=6), vectors_df, 20
    )
    assert_rows_equal(
        result_df, brute_force_top_k(valid_rows, dict(valid_rows).items(), 20)
    )


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001],),
        ([math.nan],),
        ([-math.inf],),
        ([None, 1.0],),
        ([1e30],),
        (None,),
    ]
    df = create_small_df(spark, rows, "embedding array<float>")
    quantized = df.select(pivot_search.quantize(F.col("embedding"))).collect()
    assert [row[0] for row in quantized] == [[32, -1], None, None, None, None, None]


def test_empty_index_and_no_queries(spark):
    empty_df = create_small_df(spark, [], SCHEMA)
    single_row_df = create_small_df(spark, [(1, [2, 3])], SCHEMA)
    assert (
        pivot_search.search(
            pivot_search.build_index(empty_df), single_row_df, 3
        ).count()
        == 0
    )
    assert (
        pivot_search.search(
            pivot_search.build_index(single_row_df), empty_df, 3
        ).count()
        == 0
    )
