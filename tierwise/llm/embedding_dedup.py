"""Exact near-duplicate detection for embeddings, using PCA-ordered tiled comparison.

Exact duplicates are counted and compared only once. Each label's distinct vectors are
hash-partitioned into blocks of bounded size, and each block pair is compared in one task. The task
rotates its vectors onto their principal axes, which preserves cosine similarity, and compares them
tile by tile. Dot products are accumulated from the leading dimensions first. The remaining
dimensions contribute at most the product of the two suffix norms, so a vector is pruned from the
tile as soon as none of its pairs can reach the threshold. Tasks return link counts and a spanning
forest rather than pairs.

The search is exhaustive, so its cost is quadratic in the number of distinct vectors per label. For
billions of vectors, use fine-grained labels such as cluster ids.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.components import (
    connected_components,
    label_components,
    with_components,
)
from tierwise.llm.frames import quoted_col, checkpoint_and_clean_shuffles
from tierwise.llm.vectors import is_finite, to_matrix
from tierwise.operators.joins import lookup

TILE_ROWS = 384

# Number of steps in which the dimensions are accumulated.
_PRUNING_STEPS = 4
# Well above the rotation's rounding error, so that pruning never discards a true match.
_TOLERANCE = 1e-9
_LINK_COUNTS_SCHEMA = (
    "fingerprint struct<high: bigint NOT NULL, low: bigint NOT NULL>,"
    " links bigint, node bigint, parent bigint"
)


class _RotatedVectors(NamedTuple):
    """Unit vectors on their principal axes, with a matrix and suffix norms per pruning step."""

    steps: list[np.ndarray]
    suffix_norms: list[np.ndarray]


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    *,
    block_values: int = 2**20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Link same-label vectors with a double-precision cosine similarity of at least ``threshold``.

    Returns one row per input row, with its id, ``n_links`` (number of other rows linked directly),
    ``component_id`` (minimum id in its component) and ``kept`` (whether that id is its own). Each
    block holds about ``block_values`` vector elements in total.

    A row is never linked if its id, label or vector is null, or if the vector is empty, all zeros
    or contains a null or non-finite element. Shorter vectors are zero-padded. Duplicate rows link
    to each other, and rows with the same id share a component. Other columns are ignored.
    """
    vector = quoted_col(vector_column)
    rows = vectors.select(
        quoted_col(id_column).cast("bigint").alias("id"),
        quoted_col(label_column).alias("label"),
        F.when(is_finite(vector) & F.exists(vector, lambda x: x != 0), vector).alias(
            "vector"
        ),
    )
    hashes = (
        F.xxhash64(F.lit(field), "label", "vector").alias(field)
        for field in ("high", "low")
    )
    is_valid = F.expr("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    rows = rows.withColumn("fingerprint", F.when(is_valid, F.struct(*hashes)))
    distinct_vectors = checkpoint_and_clean_shuffles(
        rows.filter(is_valid)
        .groupBy("fingerprint", "label")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )

    block_pairs = _replicate_to_block_pairs(distinct_vectors, block_values).groupBy(
        "label", "lower", "upper"
    )
    link_counts = checkpoint_and_clean_shuffles(
        block_pairs.applyInArrow(
            lambda table: _compare_block_pair(table, threshold), _LINK_COUNTS_SCHEMA
        )
    )
    duplicate_counts = distinct_vectors.selectExpr(
        "fingerprint", "copies - 1 AS links", "id AS node"
    )
    totals = checkpoint_and_clean_shuffles(
        duplicate_counts.unionByName(link_counts.drop("parent"))
        .groupBy("fingerprint")
        .agg(F.sum("links").alias("n_links"), F.min("node").alias("first_copy"))
    )
    with_counts = rows.select("id", "fingerprint").join(
        totals.hint("merge"), "fingerprint", "left"
    )
    with_counts = checkpoint_and_clean_shuffles(
        with_counts.drop("fingerprint").fillna(0, ["n_links"])
    )
    duplicate_links = with_counts.selectExpr("id AS node", "first_copy AS parent")
    forest = connected_components(
        duplicate_links.unionByName(link_counts.select("node", "parent"))
    )
    return with_components(with_counts, forest).select(
        F.col("id").alias(id_column), "n_links", "component_id", "kept"
    )


def _replicate_to_block_pairs(
    distinct_vectors: DataFrame, block_values: int
) -> DataFrame:
    """Replicate each vector to every block pair of its label that includes its own block."""
    num_blocks = F.ceil(F.sum(F.size("vector")) / block_values).alias("blocks")
    return (
        lookup(
            distinct_vectors,
            distinct_vectors.groupBy("label").agg(num_blocks),
            ["label"],
            "inner",
        )
        .withColumn("block", F.pmod("fingerprint.low", "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"lower": F.least("block", "other"), "upper": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
    )


def _compare_block_pair(block_pair: pa.Table, threshold: float) -> pa.Table:
    """Return link counts and a spanning forest for the links within one block or between two."""
    matrix = to_matrix(block_pair["vector"]).astype(np.float64)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    side_masks = (
        block_pair["block"].to_numpy() == block_pair[side][0].as_py()
        for side in ("lower", "upper")
    )
    ids = block_pair["id"].to_numpy()
    copy_counts = block_pair["copies"].to_numpy()
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left, right in iter_similar_pairs(matrix, *side_masks, threshold):
        np.add.at(link_counts, left, copy_counts[right])
        np.add.at(link_counts, right, copy_counts[left])
        roots = label_components(len(ids), roots[left], roots[right])[roots]
    columns = {"links": link_counts, "node": ids, "parent": ids[roots]}
    return pa.table({"fingerprint": block_pair["fingerprint"], **columns}).filter(
        link_counts > 0
    )


def iter_similar_pairs(
    matrix: np.ndarray, left_mask: np.ndarray, right_mask: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of similar pairs, tile by tile. The masks must be equal or disjoint."""
    norms = np.linalg.norm(matrix, axis=1)
    rotated = _rotate_to_principal_axes(matrix / norms[:, None])
    first_axis = rotated.steps[0][:, 0]
    max_distance = np.sqrt(max(2 - 2 * threshold, 0) + _TOLERANCE)
    make_tiles = partial(_split_into_tiles, np.argsort(first_axis))
    is_self_join = np.array_equal(left_mask, right_mask)
    right_tiles = make_tiles(right_mask)
    for tile_index, left_tile in enumerate(make_tiles(left_mask)):
        for right_tile in right_tiles[tile_index if is_self_join else 0 :]:
            lows, highs = (
                first_axis[[left_tile[end], right_tile[end]]] for end in (0, -1)
            )
            if lows.max() - highs.min() > max_distance:
                continue
            left, right = _prune_tile(rotated, left_tile, right_tile, threshold)
            cosines = (
                matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            )
            is_match = cosines >= threshold
            if left_tile[0] == right_tile[0]:
                is_match &= left[:, None] < right
            rows, columns = np.nonzero(is_match)
            if len(rows):
                yield left[rows], right[columns]


def _rotate_to_principal_axes(unit_vectors: np.ndarray) -> _RotatedVectors:
    # Without centring, the axes span all vectors even if there are fewer vectors than dimensions.
    axes = np.linalg.svd(np.linalg.qr(unit_vectors, mode="r"), full_matrices=False)[2]
    steps = [
        unit_vectors @ chunk.T
        for chunk in np.array_split(axes, min(_PRUNING_STEPS, len(axes)))
    ]
    squared_norms = np.stack([np.square(step).sum(axis=1) for step in steps])
    suffix_norms = [
        np.sqrt(squared_norms[i + 1 :].sum(axis=0)) for i in range(len(steps))
    ]
    return _RotatedVectors(steps, suffix_norms)


def _split_into_tiles(order: np.ndarray, chosen: np.ndarray) -> list[np.ndarray]:
    rows = order[chosen[order]]
    return [rows[start : start + TILE_ROWS] for start in range(0, len(rows), TILE_ROWS)]


def _prune_tile(
    rotated: _RotatedVectors, left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Prune a tile to the rows and columns that contain a pair near or above the threshold."""
    partial_dots = np.where(left[:, None] == right, -np.inf, 0.0)
    for step, suffix_norms in zip(*rotated):
        partial_dots += step[left] @ step[right].T
        is_candidate = (
            partial_dots + np.outer(suffix_norms[left], suffix_norms[right])
            >= threshold - _TOLERANCE
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        left = left[row_mask]
        right = right[column_mask]
        partial_dots = partial_dots[row_mask][:, column_mask]
        if not len(left):
            break
    return left, right
