"""Incrementally ingest workbooks from a folder, loading each exactly once."""

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.jobs.workbooks import load_sheets
from tierwise.plans.cleaning import is_customer
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources import listing, workbooks
from tierwise.sources.storage import checkpoint
from tierwise.sources.tables import VersionedTable
from tierwise.streaming.feed import FileSource
from tierwise.streaming.runner import BatchHandler, run_available_now
from tierwise.tasks import run_concurrently

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def run(
    spark: SparkSession,
    source: FileSource,
    output: str,
    rules: Rules = DEFAULT_RULES,
    headers: Mapping[str, str] | None = None,
) -> VersionedTable:
    """Append rows from new workbooks to ``arrived_rows``, and one entry per file to ``load_log``.

    Files must appear in the folder atomically, through a move or a completed upload. ``headers``
    maps sheet columns to their workbook headers where the names differ.
    """
    rows_table = VersionedTable(spark, f"{output}/arrived_rows")
    load_log = VersionedTable(spark, f"{output}/load_log")

    def load_files(files_df: DataFrame, tag: str) -> None:
        if rows_table.has(tag) and load_log.has(tag):
            return
        # Spark duplicates a batch's files if any name contains a glob character, such as a bracket.
        result = load_sheets(
            listing.Workbooks(source.folder, files_df.distinct()), headers
        )
        run_concurrently(
            spark,
            lambda: rows_table.append(result.rows, tag),
            lambda: load_log.append(_build_load_log(result, rules), tag),
        )

    pattern = f"*{listing.SUFFIX}"
    file_stream = source.stream(
        spark, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter=pattern
    )
    new_files_df = listing.to_file_listing(file_stream).filter("size_bytes > 0")
    run_available_now(new_files_df, f"{load_log.folder}/progress", load_files)
    _load_missed_files(
        source.folder,
        VersionedTable(spark, f"{output}/overlooked_files"),
        load_log,
        load_files,
    )
    return load_log


def _load_missed_files(
    folder: str,
    manifest: VersionedTable,
    load_log: VersionedTable,
    load_files: BatchHandler,
) -> None:
    """Load the files that Spark's file stream source skips, as a separate batch.

    The file list is saved to ``manifest`` before loading, so a restart can finish the same batch.
    """
    for write in manifest.current_writes():
        load_files(manifest.read(), write.tag)
    missed_df = listing.overlooked_files(manifest.spark, folder)
    if missed_df is None:
        return
    if load_log.exists():
        missed_df = missed_df.join(load_log.read(), "file_name", "anti")
    if not (missed_df := checkpoint(missed_df)).isEmpty():
        tag = f"overlooked-{uuid.uuid4().hex}"
        load_files(manifest.replace(missed_df, tag), tag)


def _build_load_log(result: workbooks.LoadResult, rules: Rules) -> DataFrame:
    if unreadable_count := result.files.filter("problem IS NOT NULL").count():
        log.warning(
            "%d new files are unreadable; the load log names them", unreadable_count
        )
    totals_df = result.rows.groupBy("file_name").agg(
        F.count_if(~is_customer(rules)).alias("sentinel_rows"),
        F.sum("wealth").alias("total_wealth"),
    )
    return result.files.join(totals_df, "file_name", "left").selectExpr(
        "file_name",
        "if(problem IS NULL, 'loaded', 'unreadable') AS status",
        "coalesce(data_rows, 0) AS row_count",
        "coalesce(sentinel_rows, 0) AS sentinel_rows",
        "coalesce(total_wealth, 0) AS total_wealth",
    )
