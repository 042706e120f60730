"""Near-duplicate document detection using circulant MinHash, LSH and exact Jaccard verification.

1. Documents with identical shingle sets are linked up front and reduced to one representative.
2. The minimum id in an LSH bucket is its leader. All buckets with the same leader form a *star*, so
   any two documents that share a band are in a common star, and each text is shuffled once per star
   rather than once per band.
3. A task verifies each star on the full sets and returns a spanning forest. No pairs are shuffled.
4. A star too large for one task is verified in tiles that each include the leader, which links most
   of a duplicate cluster. Documents that only share a passage are pruned by counting the shingles
   exclusive to their component. The remaining unresolved documents are compared against all tiles,
   so no candidate is ever missed.
"""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.arrays import is_run_start, find_runs
from tierwise.llm.batches import (
    Batches,
    split_batches_by_bytes,
    limit_arrow_batches,
    map_groups,
    get_bytes_and_offsets,
)
from tierwise.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    make_link_batch,
    with_components,
)
from tierwise.llm.frames import (
    quoted_col,
    checkpoint_and_clean_shuffles,
    unpack_row,
    pack_row,
)
from tierwise.llm.shingles import (
    CirculantMinHash,
    SimilarityConfig,
    merge_similar_sets,
    shingle_sets,
)
from tierwise.operators.joins import lookup, measure

DEFAULT_SIMILARITY = SimilarityConfig()
TILE_SHINGLES = 2**19

_BATCH_BYTES = 2**20
_SIGNATURE_SCHEMA = (
    "id bigint, text_hash bigint, size bigint, digest binary, bands array<bigint>"
)
# Ids are not necessarily unique, so the join key also includes the text hash.
_TEXT_KEY = ["id", "text_hash"]
_SHARED_OWNER = -1


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    *,
    tile_shingles: int = TILE_SHINGLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (minimum reachable id) and ``kept``.

    Each tile holds about ``tile_shingles`` shingles, which bounds task memory without affecting the
    result.

    Rows with a null id or a null or blank text are never linked and are kept. Texts are never
    truncated. Duplicate rows each produce an output row, and rows with the same id share a
    component. Other columns are ignored.
    """
    return _assign_components(
        _with_text_key(docs, id_column, text_column), similarity, tile_shingles
    ).select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    *,
    tile_shingles: int = TILE_SHINGLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the full rows with each component's minimum id, deduplicated by id and text."""
    keyed_docs = _with_text_key(docs, id_column, text_column)
    duplicate_keys = checkpoint_and_clean_shuffles(
        _assign_components(keyed_docs, similarity, tile_shingles)
        .filter("NOT kept")
        .select(*_TEXT_KEY)
    )
    distinct_docs = keyed_docs.drop("text").dropDuplicates(_TEXT_KEY)
    return unpack_row(
        distinct_docs.join(duplicate_keys.hint("merge"), _TEXT_KEY, "anti"), {}
    )


def _with_text_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    doc_id = quoted_col(id_column).cast("bigint")
    text = quoted_col(text_column)
    return docs.select(pack_row(), doc_id, F.xxhash64(text), text).toDF(
        "row", *_TEXT_KEY, "text"
    )


def _assign_components(
    keyed_docs: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return each row's key with its shingle set ``size``, ``component_id`` and ``kept`` flag."""
    limit_arrow_batches(keyed_docs.sparkSession)
    texts = keyed_docs.drop("row")
    signatures = checkpoint_and_clean_shuffles(
        texts.mapInArrow(
            lambda batches: _compute_signatures(batches, similarity), _SIGNATURE_SCHEMA
        )
    )
    valid_signatures = signatures.filter("id IS NOT NULL AND size > 0")
    representative = F.min(F.struct(*_TEXT_KEY, "size", "bands")).alias("first")
    distinct_signatures = checkpoint_and_clean_shuffles(
        valid_signatures.groupBy("digest")
        .agg(representative)
        .select("digest", "first.*")
    )
    exact_matches = valid_signatures.join(
        distinct_signatures.selectExpr("digest", "id AS parent").hint("merge"), "digest"
    )

    members = checkpoint_and_clean_shuffles(_find_lsh_candidates(distinct_signatures))
    tile_counts = members.groupBy("leader").agg(
        F.ceil(F.sum("size") / tile_shingles).alias("tiles")
    )
    large_stars = measure(
        checkpoint_and_clean_shuffles(tile_counts.filter("tiles > 1"))
    )
    stars = F.collect_list(
        F.struct("leader", F.coalesce("tiles", F.lit(1)).alias("tiles"))
    )
    members = lookup(members, large_stars, ["leader"])
    stars_by_doc = members.groupBy(*_TEXT_KEY, "size").agg(stars.alias("stars"))
    candidates = checkpoint_and_clean_shuffles(
        texts.dropDuplicates(_TEXT_KEY).join(stars_by_doc.hint("merge"), _TEXT_KEY)
    )

    links = _verify_candidates(_tile_with_leader(candidates), similarity)
    forest = connected_components(
        links.unionByName(exact_matches.selectExpr("id AS node", "parent"))
    )
    if large_stars.rows:
        unresolved = _find_unresolved_candidates(
            candidates, forest, similarity, tile_shingles
        )
        links = _verify_candidates(
            _pair_unresolved_tiles(unresolved, tile_shingles), similarity
        )
        forest = connected_components(links.unionByName(forest))
    return with_components(signatures, forest)


def _compute_signatures(batches: Batches, similarity: SimilarityConfig) -> Batches:
    minhash = CirculantMinHash(similarity)
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        sets = shingle_sets(batch["text"], similarity.words)
        bands = pa.FixedSizeListArray.from_arrays(
            minhash.band_keys(sets).ravel(), similarity.bands
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "text_hash": batch["text_hash"],
                "size": [len(shingles) for shingles in sets],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "bands": bands.cast(pa.list_(pa.int64())),
            }
        )


def _find_lsh_candidates(distinct_signatures: DataFrame) -> DataFrame:
    """Return distinct (document, ``leader``) rows for all LSH buckets with multiple documents."""
    bands = distinct_signatures.select(
        *_TEXT_KEY, "size", F.explode("bands").alias("band")
    )
    buckets = bands.groupBy("band").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    shared_buckets = checkpoint_and_clean_shuffles(
        buckets.filter("leader < last").drop("last")
    )
    return checkpoint_and_clean_shuffles(
        bands.join(shared_buckets.hint("merge"), "band").drop("band")
    ).distinct()


def _tile_with_leader(candidates: DataFrame) -> DataFrame:
    """Hash-partition each star into tiles, replicating its leader to every tile."""
    tile_ids = F.when(F.expr("id = leader"), _all_tile_ids("tiles")).otherwise(
        F.array(_hash_tile_id("tiles"))
    )
    return (
        candidates.select(*_TEXT_KEY, "text", F.inline("stars"))
        .withColumn("tile", F.explode(tile_ids))
        .select(
            F.xxhash64("leader", "tile").alias("group"),
            F.col("id").alias("label"),
            "text",
        )
    )


def _find_unresolved_candidates(
    candidates: DataFrame,
    forest: DataFrame,
    similarity: SimilarityConfig,
    shingles_per_partition: int,
) -> DataFrame:
    """Find the members of large stars that could still link to another component."""
    leaders = F.filter("stars", lambda star: star.tiles > 1)["leader"]
    members = (
        candidates.withColumn("leaders", leaders)
        .filter(F.size("leaders") > 0)
        .drop("stars")
    )
    members = checkpoint_and_clean_shuffles(
        with_components(members, forest).withColumn(
            "owner", F.monotonically_increasing_id()
        )
    )
    num_partitions = math.ceil(
        members.agg(F.sum("size")).first()[0] / shingles_per_partition
    )

    postings = members.select("owner", "component_id", "text").mapInArrow(
        lambda batches: _emit_shingle_postings(
            batches, similarity.words, num_partitions
        ),
        "group bigint, postings binary",
    )
    exclusive_counts = map_groups(
        postings,
        _count_exclusive_shingles,
        "owner bigint, private bigint",
        "postings",
        _BATCH_BYTES,
    )
    exclusive_counts = exclusive_counts.groupBy("owner").agg(
        F.sum("private").alias("private")
    )
    numerator, denominator = similarity.ratio
    with_counts = members.join(exclusive_counts.hint("merge"), "owner", "left").fillna(
        0, ["private"]
    )
    return checkpoint_and_clean_shuffles(
        with_counts.filter(f"(size - private) * {denominator} >= size * {numerator}")
    )


def _emit_shingle_postings(
    batches: Batches, shingle_width: int, num_partitions: int
) -> Batches:
    """Partition (shingle, component, owner) triples by shingle, packing one row per partition.

    A shingle that is frequent within a batch is emitted once and marked as shared. This can only
    retain extra candidates, and it prevents a common passage from skewing one partition.
    """
    for batch in split_batches_by_bytes(batches, "text", 4 * _BATCH_BYTES):
        sets = shingle_sets(batch["text"], shingle_width)
        sizes = [len(shingles) for shingles in sets]
        id_arrays = (
            np.repeat(batch[name].to_numpy(), sizes)
            for name in ("component_id", "owner")
        )
        triples = np.column_stack([np.concatenate(sets), *id_arrays])
        triples = triples[np.argsort(triples[:, 0])]
        _, counts = find_runs(triples[:, 0])
        is_frequent = np.repeat(counts > 8, counts)
        triples[is_frequent, 2] = _SHARED_OWNER
        triples = triples[~is_frequent | is_run_start(triples[:, 0])]
        partition_ids = (triples[:, 0] >> 32) * num_partitions >> 32
        starts, _ = find_runs(partition_ids)
        packed = [chunk.tobytes() for chunk in np.split(triples, starts[1:])]
        yield pa.record_batch({"group": partition_ids[starts], "postings": packed})


def _count_exclusive_shingles(part: pa.RecordBatch) -> pa.RecordBatch:
    """Count each owner's shingles that occur only in its own component."""
    triples = get_bytes_and_offsets(part["postings"])[0].view(np.int64).reshape(-1, 3)
    shingle, component, owner = triples[np.argsort(triples[:, 0])].T
    starts, counts = find_runs(shingle)
    is_exclusive = np.minimum.reduceat(component, starts) == np.maximum.reduceat(
        component, starts
    )
    is_exclusive &= np.minimum.reduceat(owner, starts) != _SHARED_OWNER
    owners, totals = np.unique(
        owner[np.repeat(is_exclusive, counts)], return_counts=True
    )
    return pa.record_batch({"owner": owners, "private": totals})


def _pair_unresolved_tiles(unresolved: DataFrame, tile_shingles: int) -> DataFrame:
    """In each star, pair each tile of documents outside its largest component with all tiles."""
    members = unresolved.select(
        *_TEXT_KEY, "size", "text", "component_id", F.explode("leaders").alias("leader")
    )
    grids = (
        members.groupBy("leader", "component_id")
        .agg(F.sum("size").alias("size"))
        .groupBy("leader")
        .agg(
            F.max_by("component_id", "size").alias("largest"),
            F.ceil((F.sum("size") - F.max("size")) / tile_shingles).alias("rows"),
            F.ceil(F.sum("size") / tile_shingles).alias("columns"),
        )
    )
    members = lookup(members, grids.filter("rows > 0"), ["leader"], "inner")
    column_groups = F.transform(
        _all_tile_ids("rows"),
        lambda row: F.xxhash64("leader", row, _hash_tile_id("columns")),
    )
    row_groups = F.transform(
        _all_tile_ids("columns"),
        lambda col: F.xxhash64("leader", _hash_tile_id("rows"), col),
    )
    groups = F.when(F.expr("component_id = largest"), column_groups).otherwise(
        F.array_union(column_groups, row_groups)
    )
    return members.select(
        F.explode(groups).alias("group"), F.expr("component_id AS label"), "text"
    )


def _all_tile_ids(count_column: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(count_column) - 1)


def _hash_tile_id(count_column: str) -> Column:
    return F.pmod(F.xxhash64("leader", *_TEXT_KEY), F.col(count_column))


def _verify_candidates(groups: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Link the labels of texts in the same ``group`` that meet the Jaccard similarity threshold."""

    def verify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["text"], similarity.words)
        labels = batch["label"].to_numpy()
        ratio = similarity.ratio
        merged_labels = [
            merge_similar_sets(
                sets[start : start + count], labels[start : start + count], ratio
            )
            for start, count in zip(*find_runs(batch["group"].to_numpy()))
        ]
        return make_link_batch(labels, np.concatenate(merged_labels))

    return map_groups(groups, verify_batch, LINKS_SCHEMA, "text", _BATCH_BYTES)
