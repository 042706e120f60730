"""Exact top-k search by integer inner product, on a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it. The key range is cut into
shards, and a shard into annuli: runs of vectors around one pivot between an inner and an outer
radius. The triangle inequality bounds the score that a query can reach in an annulus or a shard.

A query first searches the shard that holds its own key, and so learns a score to beat. Then it
visits only the shards that could beat it. Within a shard, annuli are opened from the most promising
outwards until the bounds rule out the rest. Pivots affect the work but never the result. Data
without any clusters defeats such bounds, and then costs a blockwise scan.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierwise.llm.arrays import balanced_slices, is_run_start, concat_ranges, find_runs
from tierwise.llm.batches import Batches
from tierwise.llm.frames import quoted_col, checkpoint_and_clean_shuffles
from tierwise.llm.vectors import is_finite, to_matrix
from tierwise.operators.ranking import with_global_row_number, top_k_per_group

_ANNULI_SCHEMA = (
    "shard int, pivot bigint, inner double, outer double, norm double,"
    " ids array<bigint>, vectors array<array<bigint>>"
)
_HITS_SCHEMA = "query_id bigint, id bigint, score bigint"

# The directory is broadcast. So many shards make it about 40 MB.
MAX_SHARDS = 2**20

_QUERY_BATCH_SIZE = 512
_BOUNDS_BATCH_SIZE = 2**16
_KMEANS_ITERATIONS = 5
_LONG_MAX = 2**63 - 1


class Shells(NamedTuple):
    """Sets of vectors between two radii around a pivot, none of them longer than ``norm``."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    norm: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Shells":
        return cls(*(table[name].to_numpy() for name in cls._fields))

    def reach(
        self, queries: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Bound, for each query and shell, the distance from below and the score from above."""
        queries = queries.astype(np.float64)
        length = np.linalg.norm(queries, axis=1, keepdims=True)
        distance = _pivot_distances(queries, pivots)[:, self.pivot]
        gap = np.maximum(np.maximum(self.inner - distance, distance - self.outer), 0)
        squares = length**2 + self.norm**2
        by_radius = (queries @ pivots.T)[:, self.pivot] + length * self.outer
        best = np.minimum(
            np.minimum((squares - gap**2) / 2, by_radius), length * self.norm
        )
        rounding = 1e-6 * (squares + np.square(pivots).sum(axis=1)[self.pivot])
        return gap, best + rounding


@dataclass(frozen=True)
class PivotIndex:
    """The stored annuli, with a directory that has an entry per pivot and per shard border."""

    pivots: np.ndarray
    annuli: DataFrame
    directory: pa.Table


def quantize(vector: Column, scale: int = 64) -> Column:
    """Turn each component x into ``floor(scale * x)``. Null if one is null, non-finite or huge."""
    fits = is_finite(vector) & F.forall(
        vector, lambda x: F.abs(x.cast("double") * scale) < 2.0**62
    )
    return F.when(
        fits, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def build_index(
    vectors: DataFrame,
    *,
    pivots: int = 128,
    sample_rows: int = 2**13,
    shard_values: int = 2**20,
    annulus_rows: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> PivotIndex:
    """Index every row of a table of integer vectors, about ``shard_values`` components to a shard.

    The pivots are k-means centres of at most ``sample_rows`` rows. A row takes no part, here or as
    a query, if its id or vector is null, a component is null, or its length is 2^31 or more, where
    scores could overflow. Shorter and empty vectors are padded with zeros.
    """
    rows = checkpoint_and_clean_shuffles(
        _filter_valid_vectors(vectors, id_column, vector_column)
    )
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if count * (width or 1) > MAX_SHARDS * shard_values:
        raise ValueError(f"{count} vectors need larger shards; raise shard_values")
    sample = rows.orderBy(F.xxhash64("id"), "vector").limit(sample_rows).toArrow()
    centres = _fit_pivots(
        to_matrix(sample["vector"], width or 1).astype(np.float64), pivots
    )

    def add_keys(batches: Batches) -> Batches:
        for batch in batches:
            matrix = to_matrix(batch["vector"], centres.shape[1]).astype(np.float64)
            distances = _pivot_distances(matrix, centres)
            keys = (
                distances.argmin(axis=1),
                distances.min(axis=1),
                np.linalg.norm(matrix, axis=1),
            )
            yield pa.record_batch(
                [*batch.columns, *keys],
                [*batch.schema.names, "pivot", "radius", "norm"],
            )

    def cut_annuli(batches: Batches) -> Batches:
        return (_pack_annuli(batch, annulus_rows) for batch in batches)

    keyed = "id bigint, vector array<bigint>, pivot bigint, radius double, norm double"
    in_order = with_global_row_number(
        rows.mapInArrow(add_keys, keyed), ["pivot", "radius", "id"], "place"
    )
    shard = F.expr(f"int((place - 1) div {math.ceil(shard_values / centres.shape[1])})")
    annuli = checkpoint_and_clean_shuffles(
        in_order.withColumn("shard", shard).mapInArrow(cut_annuli, _ANNULI_SCHEMA)
    )
    directory = annuli.groupBy("shard", "pivot").agg(
        F.min("inner").alias("inner"),
        F.max("outer").alias("outer"),
        F.max("norm").alias("norm"),
    )
    return PivotIndex(centres, annuli, directory.toArrow().sort_by("shard"))


def search(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    *,
    block_rows: int = 2**14,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Give each query's ``k`` best rows: ``query_id``, ``rank`` (from 1), their id and ``score``.

    Ties go to the smaller id. Rows with the query's own id are passed over, and other repeated rows
    each take a rank. Of queries that share an id, the greatest vector is used. Queries meet a shard
    in blocks of about ``block_rows``, so there may be any number of them. With no queries or an
    empty index the result is empty. Other columns play no part.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    asked = _filter_valid_vectors(queries, id_column, vector_column).groupBy("id")
    asked = checkpoint_and_clean_shuffles(
        _with_home_shard(index, asked.agg(F.max("vector").alias("vector")))
    )
    blocks = math.ceil(asked.count() / block_rows) or 1

    def best(hits: DataFrame) -> DataFrame:
        return top_k_per_group(hits, ["query_id"], [F.desc("score"), "id"], k)

    no_bar = {"bar": -_LONG_MAX, "bar_id": _LONG_MAX}
    unbarred = asked.withColumns({name: F.lit(value) for name, value in no_bar.items()})
    at_home = checkpoint_and_clean_shuffles(
        _search_shards(index, unbarred.withColumn("shard", F.col("home")), k, blocks)
    )
    bars = best(at_home).filter(F.col("place") == k)
    bars = bars.selectExpr("query_id AS id", "score AS bar", "id AS bar_id").hint(
        "merge"
    )
    barred = asked.join(bars, "id", "left").fillna(no_bar)
    away = _search_shards(index, _with_candidate_shards(index, barred), k, blocks)
    return best(at_home.unionByName(away)).select(
        "query_id", F.col("place").alias("rank"), F.col("id").alias(id_column), "score"
    )


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = vectors.select(
        quoted_col(id_column).cast("bigint").alias("id"),
        quoted_col(vector_column).cast("array<bigint>").alias("vector"),
    )
    squares = F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    return rows.filter(F.col("id").isNotNull() & (squares < 2.0**62))


def _pivot_distances(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = np.square(matrix).sum(axis=1)[:, None] + np.square(pivots).sum(axis=1)
    return np.sqrt(np.maximum(squares - 2 * matrix @ pivots.T, 0))


def _fit_pivots(sample: np.ndarray, most: int) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = sample[: min(most, math.isqrt(len(sample)))].copy()
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _pivot_distances(sample, pivots).argmin(axis=1)
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(axis=0)
    # Whole numbers make the keys exact, so copies get equal ones on every machine.
    return pivots.round()


def _pack_annuli(rows: pa.RecordBatch, annulus_rows: int) -> pa.RecordBatch:
    """Pack rows that are sorted by key, so that neither shard nor pivot ever falls."""
    shard, pivot, radius = (
        rows[name].to_numpy() for name in ("shard", "pivot", "radius")
    )
    starts = np.flatnonzero(
        concat_ranges(0, find_runs(shard + pivot)[1]) % annulus_rows == 0
    )
    borders = pa.array(np.append(starts, len(rows)), pa.int32())
    return pa.record_batch(
        {
            "shard": shard[starts],
            "pivot": pivot[starts],
            "inner": radius[starts],
            "outer": np.maximum.reduceat(radius, starts),
            "norm": np.maximum.reduceat(rows["norm"].to_numpy(), starts),
            "ids": pa.ListArray.from_arrays(borders, rows["id"]),
            "vectors": pa.ListArray.from_arrays(borders, rows["vector"]),
        }
    )


def _with_home_shard(index: PivotIndex, queries: DataFrame) -> DataFrame:
    """Add ``home``: the shard that holds a query's own key, or one nearest to it."""
    pivots = index.pivots

    def nearest(batch: pa.RecordBatch, shells: Shells, shards: np.ndarray) -> tuple:
        matrix = to_matrix(batch["vector"], pivots.shape[1]).astype(np.float64)
        own_pivot = (
            _pivot_distances(matrix, pivots).argmin(axis=1)[:, None] == shells.pivot
        )
        gap = np.where(own_pivot, shells.reach(matrix, pivots)[0], np.inf)
        return np.arange(len(batch)), shards[gap.argmin(axis=1)]

    return _route_queries(index, queries, nearest, "home")


def _with_candidate_shards(index: PivotIndex, queries: DataFrame) -> DataFrame:
    """Repeat each query for every other ``shard`` in which it could reach its ``bar``."""
    pivots = index.pivots

    def hopeful(batch: pa.RecordBatch, shells: Shells, shards: np.ndarray) -> tuple:
        best = shells.reach(to_matrix(batch["vector"], pivots.shape[1]), pivots)[1]
        home, bar = (batch[name].to_numpy()[:, None] for name in ("home", "bar"))
        starts, _ = find_runs(shards)
        within_reach = np.maximum.reduceat(best, starts, axis=1) >= bar
        rows, columns = np.nonzero(within_reach & (shards[starts] != home))
        return rows, shards[starts][columns]

    return _route_queries(index, queries, hopeful, "shard")


def _route_queries(
    index: PivotIndex, queries: DataFrame, choose: Callable, name: str
) -> DataFrame:
    """Let ``choose`` pair a few queries at a time with shards, which are added as ``name``."""
    directory = queries.sparkSession.sparkContext.broadcast(index.directory)

    def route(batches: Batches) -> Batches:
        shells = Shells.of(directory.value)
        shards = directory.value["shard"].to_numpy()
        for batch in batches if len(shards) else ():
            for some in balanced_slices(
                np.full(len(batch), len(shards)), _BOUNDS_BATCH_SIZE
            ):
                rows, chosen = choose(batch[some], shells, shards)
                yield batch[some].take(rows).append_column(name, pa.array(chosen))

    return queries.mapInArrow(route, StructType([*queries.schema]).add(name, "integer"))


def _search_shards(
    index: PivotIndex, visits: DataFrame, k: int, blocks: int
) -> DataFrame:
    """Find each query's best hits in its ``shard``, from its ``bar`` up."""
    pivots = index.pivots

    def search_shard(visitors: pa.Table, annuli: pa.Table) -> pa.Table:
        hits = [
            _search_annuli(visitors.slice(start, _QUERY_BATCH_SIZE), annuli, pivots, k)
            for start in range(0, len(visitors) or 1, _QUERY_BATCH_SIZE)
        ]
        return pa.concat_tables(hits)

    annuli = index.annuli.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    return (
        visits.withColumn("block", F.pmod(F.hash("id"), F.lit(blocks)))
        .groupBy("shard", "block")
        .cogroup(annuli.groupBy("shard", "block"))
        .applyInArrow(search_shard, _HITS_SCHEMA)
    )


def _search_annuli(
    queries: pa.Table, annuli: pa.Table, pivots: np.ndarray, k: int
) -> pa.Table:
    """Search one shard for a few queries, opening an annulus only for those it could serve."""
    ids = queries["id"].to_numpy()
    matrix = to_matrix(queries["vector"], pivots.shape[1])
    leaders = _TopKHits(queries["bar"].to_numpy(), queries["bar_id"].to_numpy(), k)
    shells = Shells.of(annuli)
    bounds = shells.reach(matrix, pivots)[1]
    order = np.argsort(-bounds.sum(axis=0))
    best_left = np.maximum.accumulate(bounds[:, order[::-1]], axis=1)[:, ::-1]
    # Doubles multiply far faster, and are exact as long as no partial sum passes 2^53.
    longest = np.linalg.norm(matrix, axis=1).max(initial=0) * shells.norm.max(initial=0)
    matrix = matrix.astype(np.float64 if longest < 2.0**52 else np.int64)
    for position, annulus in enumerate(order):
        if not np.any(best_left[:, position] >= leaders.bar):
            break
        if len(served := np.flatnonzero(bounds[:, annulus] >= leaders.bar)):
            members = annuli["ids"][annulus].values.to_numpy()
            vectors = to_matrix(annuli["vectors"][annulus].values, pivots.shape[1])
            scores = (matrix[served] @ vectors.T.astype(matrix.dtype)).astype(np.int64)
            scores[ids[served, None] == members] = -_LONG_MAX - 1
            leaders.offer(served, members, scores)
    rows, places = np.nonzero(leaders.found)
    hits = ids[rows], leaders.ids[rows, places], leaders.scores[rows, places]
    return pa.table(hits, names=["query_id", "id", "score"])


class _TopKHits:
    """The k best hits of each query so far. Places not yet won hold the bar that was set for it."""

    def __init__(self, bar: np.ndarray, bar_id: np.ndarray, k: int) -> None:
        self.scores = np.repeat(bar[:, None], k, axis=1)
        self.ids = np.repeat(bar_id[:, None], k, axis=1)
        self.found = np.zeros((len(bar), k), bool)

    @property
    def bar(self) -> np.ndarray:
        return self.scores[:, -1]

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge in a matrix of scores, with a row per query and a column per id."""
        bar = self.scores[queries, -1:]
        bar_id = self.ids[queries, -1:]
        rows, columns = np.nonzero((scores > bar) | ((scores == bar) & (ids <= bar_id)))
        changed = queries[rows[is_run_start(rows)]]
        k = self.ids.shape[1]
        owners = np.append(np.repeat(changed, k), queries[rows])
        all_scores = np.append(self.scores[changed], scores[rows, columns])
        all_ids = np.append(self.ids[changed], ids[columns])
        found = np.append(self.found[changed], np.ones(len(rows), bool))
        order = np.lexsort((~found, all_ids, -all_scores, owners))
        winners = order[find_runs(owners[order])[0][:, None] + np.arange(k)]
        self.scores[changed], self.ids[changed] = all_scores[winners], all_ids[winners]
        self.found[changed] = found[winners]
