"""List XLSX workbooks in a folder or an archive table."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.frames import create_small_df, union_all
from tierwise.operators.ranking import with_global_row_number
from tierwise.sources import storage

SUFFIX = ".xlsx"
FILES_PER_PAGE = 100_000

_LISTING = "file_name string, size_bytes bigint"


@dataclass(frozen=True)
class Workbooks:
    """A collection of workbook files.

    Attributes:
        folder: Folder containing the workbooks, or None if ``files`` has a ``content`` column.
        files: The ``file_name`` and ``size_bytes`` of each workbook.
    """

    folder: str | None
    files: DataFrame

    def numbered(self) -> DataFrame:
        """Number the files by name in ``place`` and flag the one that ``first`` selects."""
        numbered_df = with_global_row_number(
            self.files.select("file_name", "size_bytes"), ["file_name"], "place"
        )
        return numbered_df.withColumn("is_first", F.col("place") == 1)

    def first(self) -> "Workbooks":
        """Keep only the first workbook by name."""
        return Workbooks(self.folder, self.files.orderBy("file_name").limit(1))


def find_workbooks(spark: SparkSession, folder: str) -> Workbooks:
    """List the ".xlsx" files in a folder without opening them.

    Raises:
        FileNotFoundError: If no file matches.
    """
    files_df = _persist_listing(spark, storage.list_files(spark, folder, SUFFIX))
    if files_df is None:
        raise FileNotFoundError(f"no {SUFFIX} file in {folder}")
    return Workbooks(folder, files_df)


def list_archived_workbooks(archive_df: DataFrame) -> Workbooks:
    """Select the workbooks from an archive table of ``file_name`` and ``content``.

    A table needs no directory listing, so it scales to far more files than a folder. The workbooks
    are parsed by the tasks that scan the table.
    """
    xlsx_df = archive_df.filter(F.col("file_name").endswith(SUFFIX))
    size_bytes = F.octet_length("content").cast("bigint").alias("size_bytes")
    return Workbooks(None, xlsx_df.select("file_name", size_bytes, "content"))


def to_file_listing(binary_files_df: DataFrame) -> DataFrame:
    """Project Spark's binary file source to file names and sizes, so no content is read."""
    return binary_files_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "length AS size_bytes"
    )


def overlooked_files(spark: SparkSession, folder: str) -> DataFrame | None:
    """List the empty or hidden workbooks that Spark's file sources skip, or return None."""
    skipped_files = (
        (name, size)
        for name, size in storage.list_files(spark, folder, SUFFIX)
        if not size
        or name.startswith(".")
        or (name.startswith("_") and "=" not in name)
    )
    return _persist_listing(spark, skipped_files)


def _persist_listing(
    spark: SparkSession, files: Iterable[tuple[str, int]]
) -> DataFrame | None:
    """Checkpoint a file listing page by page, so the driver never holds all of it in memory."""
    pages = (
        create_small_df(spark, page, _LISTING)
        for page in batched(files, FILES_PER_PAGE)
    )
    checkpointed_dfs = [storage.checkpoint(page.coalesce(1)) for page in pages]
    return union_all(checkpointed_dfs) if checkpointed_dfs else None
