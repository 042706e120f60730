"""Exact substring deduplication using a partitioned suffix array.

A *window* is the first ``min_bytes`` of a suffix. A suffix only needs to be sorted against those
whose window could be equal, so suffixes are partitioned by content:

1. A window's *minimizer* is the position of its smallest 8-gram hash, and its *group* is a hash of
   the bytes at that position. Equal windows have equal groups. Consecutive windows that share a
   minimizer form a *segment*.
2. Segments are counted by digest. If a segment occurs more than once, all its windows are repeats;
   if it is the only one in its group, none are. Bytes are fetched only for the groups that remain
   unresolved, one copy per digest.
3. Each task sorts the suffixes of its unresolved groups by bucket-pointer refinement, which makes
   equal windows adjacent.
4. A group too large for one task is split on more of its windows' bytes and returns to step 2. In
   the worst case the key is the entire window, so the loop terminates and no repeat is missed.
"""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.arrays import view_eight_grams, is_run_start, concat_ranges, find_runs
from tierwise.llm.batches import (
    Batches,
    limit_arrow_batches,
    map_groups,
    get_bytes_and_offsets,
)
from tierwise.llm.frames import (
    quoted_col,
    checkpoint_and_clean_shuffles,
    unpack_row,
    pack_row,
)
from tierwise.llm.suffix_array import find_repeated_windows
from tierwise.operators.frames import union_all

# Ids may be duplicated or null, so the join key also includes the text hash.
_TEXT_KEY = ["id", "text_hash"]
_SPANS_SCHEMA = "id bigint, text_hash bigint, start int, stop int"
# A segment's first window begins at ``start``, which is ``lead`` bytes before the minimizer.
# ``copies`` counts consecutive occurrences of the segment, as found in periodic text.
_SEGMENTS_SCHEMA = (
    "id bigint, text_hash bigint, start int, windows int, lead int,"
    " copies bigint, group bigint, digest binary"
)
_SCAN_BYTES = 2**17
_SORT_BYTES = 2**19
_SPLIT_FANOUT = 4


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    group_bytes: int = 2**22,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``repeats`` column with the maximal byte spans covered by duplicated substrings.

    Substrings are ``min_bytes`` UTF-8 bytes long and lie within one text. Occurrences may overlap
    or be in the same text, and all are marked, including the first. Spans are sorted, with a
    zero-based ``start`` and an exclusive ``stop``. ``group_bytes`` limits how much a task sorts at
    once and does not affect the result.

    Texts that are null, empty or shorter than ``min_bytes`` have no repeats. Duplicate rows count as
    repeats of each other, and ids may be null or non-unique. All rows and columns are preserved,
    except that an existing ``repeats`` column is replaced.
    """
    if min_bytes < 8:
        raise ValueError("repeats must have at least 8 bytes")
    limit_arrow_batches(docs.sparkSession)
    text = quoted_col(text_column)
    doc_id = F.coalesce(quoted_col(id_column).cast("bigint"), F.lit(0))
    join_keys = doc_id.alias("id"), F.xxhash64(text).alias("text_hash")
    texts_df = docs.filter(F.octet_length(text) >= min_bytes).select(
        *join_keys, text.cast("binary").alias("text")
    )
    spans_df = checkpoint_and_clean_shuffles(
        _merge_spans(_find_repeated_spans(texts_df, min_bytes, group_bytes))
    )
    joined_df = docs.select(pack_row(), *join_keys).join(
        spans_df.hint("merge"), _TEXT_KEY, "left"
    )
    return unpack_row(joined_df, {"repeats": F.coalesce("repeats", F.array())})


def remove_repeated_bytes(text: Column, repeats: Column) -> Column:
    """Concatenate the bytes outside the repeated spans. Null text is treated as empty."""
    return _remove_spans(text, repeats, whole_characters=False).cast("binary")


def remove_repeated_text(text: Column, repeats: Column) -> Column:
    """Remove every character whose first byte is in a repeated span. Null text stays null."""
    return F.when(text.isNotNull(), _remove_spans(text, repeats, whole_characters=True))


def _remove_spans(text: Column, repeats: Column, whole_characters: bool) -> Column:
    def concat_gaps(data: Column) -> Column:
        def align_offset(position: Column) -> Column:
            for _ in range(3 * whole_characters):
                is_continuation = F.substr(data, position + 1, F.lit(1)).between(
                    b"\x80", b"\xbf"
                )
                position = position + is_continuation.cast("int")
            return position

        starts = F.transform(F.array_prepend(repeats["stop"], 0), align_offset)
        stops = F.transform(
            F.array_append(repeats["start"], F.octet_length(data)), align_offset
        )
        gaps = F.zip_with(
            starts, stops, lambda a, b: F.substr(data, a + 1, b - a).cast("string")
        )
        return F.array_join(gaps, "")

    # Bind the text to a lambda argument so it is cast (and copied) once instead of once per gap.
    return F.transform(
        F.array(F.coalesce(text, F.lit("")).cast("binary")), concat_gaps
    )[0]


def _find_repeated_spans(
    texts_df: DataFrame, length: int, group_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans that cover all repeated windows."""
    segments_df = checkpoint_and_clean_shuffles(
        texts_df.mapInArrow(
            lambda batches: _scan_segments(batches, length), _SEGMENTS_SCHEMA
        )
    )
    shared_groups_df = (
        segments_df.groupBy("group")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
    )
    segments_df = checkpoint_and_clean_shuffles(
        segments_df.join(
            checkpoint_and_clean_shuffles(shared_groups_df).hint("merge"),
            "group",
            "semi",
        )
    )
    span_dfs, lead_range = [], length
    while True:
        duplicate_spans_df, unresolved_df = _count_copies(segments_df, length)
        if "bytes" not in unresolved_df.columns:
            segment_bytes = F.expr(f"substr(text, start + 1, windows + {length - 1})")
            with_text_df = texts_df.dropDuplicates(_TEXT_KEY).join(
                unresolved_df.hint("merge"), _TEXT_KEY
            )
            unresolved_df = with_text_df.withColumn("bytes", segment_bytes).drop("text")
        unresolved_df = checkpoint_and_clean_shuffles(unresolved_df)
        fits_in_task = F.col("load") <= group_bytes if lead_range > 1 else F.lit(True)
        sortable_df = unresolved_df.filter(fits_in_task).select(
            "group", *_TEXT_KEY, "start", "bytes"
        )
        suffix_spans_df = map_groups(
            sortable_df,
            lambda batch: _find_spans_by_suffix_sort(batch, length),
            _SPANS_SCHEMA,
            "bytes",
            _SORT_BYTES,
        )
        span_dfs.append(
            checkpoint_and_clean_shuffles(
                duplicate_spans_df.unionByName(suffix_spans_df)
            )
        )
        if not unresolved_df.filter(~fits_in_task).count():
            return union_all(span_dfs)
        lead_range = math.ceil(lead_range / _SPLIT_FANOUT)
        segments_df = _split_groups(
            unresolved_df.filter(~fits_in_task), length, lead_range
        )


def _scan_segments(batches: Batches, length: int) -> Batches:
    """Split texts into segments, processing their windows in cache-sized chunks."""
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["text"])
        for chunk_start in range(0, len(data) - length + 1, _SCAN_BYTES):
            chunk = data[chunk_start : chunk_start + _SCAN_BYTES + length - 1]
            row_idx, segment_columns = _extract_segments(
                chunk, offsets - chunk_start, length
            )
            key_columns = {name: batch[name].take(row_idx) for name in _TEXT_KEY}
            yield pa.record_batch(key_columns | segment_columns)


def _extract_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, dict]:
    """Return each segment's source row index and columns, for texts delimited by ``offsets``."""
    group_key_bytes = max(8, length // 3)
    num_windows = len(data) - length + 1
    minimizers = _find_minimizers(data, length - group_key_bytes + 1)[:num_windows]
    is_segment_start = is_run_start(minimizers)
    boundaries = np.append(offsets, offsets - length + 1)
    is_segment_start[boundaries[(boundaries >= 0) & (boundaries < num_windows)]] = True
    starts = np.flatnonzero(is_segment_start)
    window_counts = np.diff(starts, append=num_windows)
    row_idx = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + length <= offsets[row_idx + 1]
    starts, window_counts, row_idx = (
        starts[in_bounds],
        window_counts[in_bounds],
        row_idx[in_bounds],
    )

    raw = data.tobytes()
    stops = starts + window_counts + length - 1
    digests = (
        xxhash.xxh3_128_digest(raw[a:b])
        for a, b in zip(starts.tolist(), stops.tolist())
    )
    digests = np.frombuffer(b"".join(digests), "V16")
    run_starts = np.flatnonzero(is_run_start(digests) | is_run_start(row_idx))
    minimizers = minimizers[starts[run_starts]]
    groups = [
        xxhash.xxh3_64_intdigest(raw[pos : pos + group_key_bytes])
        for pos in minimizers.tolist()
    ]
    return row_idx[run_starts], {
        "start": (starts - offsets[row_idx])[run_starts].astype(np.int32),
        "windows": window_counts[run_starts].astype(np.int32),
        "lead": (minimizers - starts[run_starts]).astype(np.int32),
        "copies": np.diff(run_starts, append=len(starts)),
        "group": np.array(groups, np.uint64).view(np.int64),
        "digest": pa.array(digests[run_starts].tolist(), pa.binary()),
    }


def _find_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost position of the minimum 8-gram hash in each run of ``width`` positions."""
    hashes = view_eight_grams(data) * np.uint64(0x9E3779B97F4A7C15)
    minima = (hashes & np.uint64(0xFFFFFFFF00000000)).view(np.int64) + np.arange(
        len(data)
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima & 0xFFFFFFFF


def _count_copies(segments_df: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate segments, and one segment per digest for unresolved groups.

    A group is unresolved (``open``) if it has a segment that occurs only once and at least one other
    segment. ``load`` is the group's deduplicated size in bytes.
    """
    dedup_key = ["group", "digest"]
    payload = F.struct(
        *(name for name in segments_df.columns if name not in (*dedup_key, "copies"))
    )
    distinct_df = segments_df.groupBy(*dedup_key).agg(
        F.sum("copies").alias("total"), F.min(payload).alias("first")
    )
    distinct_df = checkpoint_and_clean_shuffles(
        distinct_df.select(*dedup_key, "total", "first.*")
    )
    duplicates_df = segments_df.join(
        distinct_df.filter("total > 1").select(*dedup_key).hint("merge"),
        dedup_key,
        "semi",
    )
    stop = F.expr(f"int(start + copies * windows + {length - 1}) AS stop")

    group_size = F.sum(F.col("windows") + (length - 1)).alias("load")
    groups_df = distinct_df.groupBy("group").agg(
        group_size, F.expr("count(*) > 1 AND min(total) = 1 AS open")
    )
    unresolved_groups_df = checkpoint_and_clean_shuffles(
        groups_df.filter("open").drop("open")
    )
    unresolved_df = distinct_df.join(unresolved_groups_df.hint("merge"), "group").drop(
        "digest", "total"
    )
    return duplicates_df.select(*_TEXT_KEY, "start", stop), unresolved_df


def _split_groups(segments_df: DataFrame, length: int, lead_range: int) -> DataFrame:
    """Regroup windows by their ``lead`` band and the bytes that all windows in the band cover."""
    bands_expr = (
        f"sequence((lead - windows + 1) div {lead_range}, lead div {lead_range})"
    )
    common_bytes_expr = f"substr(bytes, latest + 1, {length - lead_range + 1})"
    split_df = (
        segments_df.selectExpr("*", f"explode({bands_expr}) AS band")
        .selectExpr("*", f"int(lead - band * {lead_range}) AS latest")
        .selectExpr("*", f"greatest(latest - {lead_range - 1}, 0) AS skipped")
        .selectExpr("*", "least(latest + 1, windows) - skipped AS taken")
        .selectExpr(
            *_TEXT_KEY,
            "start + skipped AS start",
            "taken AS windows",
            "lead - skipped AS lead",
            "1L AS copies",
            f"xxhash64(group, band, {common_bytes_expr}) AS group",
            f"substr(bytes, skipped + 1, taken + {length - 1}) AS bytes",
        )
    )
    return split_df.withColumn("digest", F.unhex(F.sha2("bytes", 256)))


def _find_spans_by_suffix_sort(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Suffix-sort a batch of segments and return spans that cover their repeated windows."""
    data, offsets = get_bytes_and_offsets(segments["bytes"])
    is_window = np.zeros(len(data), bool)
    is_window[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    positions = find_repeated_windows(data, is_window, length)
    run_starts, counts = find_runs(positions - np.arange(len(positions)))
    row_idx = np.searchsorted(offsets, positions[run_starts], side="right") - 1
    start = (
        segments["start"].to_numpy()[row_idx] + positions[run_starts] - offsets[row_idx]
    )
    span_columns = {
        "start": start.astype(np.int32),
        "stop": (start + counts + length - 1).astype(np.int32),
    }
    return pa.record_batch(
        {name: segments[name].take(row_idx) for name in _TEXT_KEY} | span_columns
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    preceding_rows = (
        Window.partitionBy(*_TEXT_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.expr("reach IS NULL OR start > reach")
    starts = F.sort_array(F.collect_list(F.when(is_new_span, F.col("start"))))
    stops = F.array_append(
        F.sort_array(F.collect_list(F.when(is_new_span, F.col("reach")))), F.max("stop")
    )
    return (
        spans_df.distinct()
        .withColumn("reach", F.max("stop").over(preceding_rows))
        .groupBy(*_TEXT_KEY)
        .agg(starts.alias("start"), stops.alias("stop"))
        .select(*_TEXT_KEY, F.arrays_zip("start", "stop").alias("repeats"))
    )
