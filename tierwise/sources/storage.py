"""Checkpoint and file system utilities for storage shared by the driver and executors."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from tierwise.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MOVES_PER_THREAD = 64


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for checkpoints and intermediate tables.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only a local session, whose
    executors share one machine, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tierwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/tierwise/{purpose}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint ``df`` as Parquet, for wide tables that benefit from column pruning."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder))


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete only that folder on exit."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    file_system, path = _resolve_file_system(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Lazily yield the paths that match a Hadoop glob, in descending name order."""
    statuses = _glob(spark, pattern)
    return (
        statuses[index].getPath().toString() for index in reversed(range(len(statuses)))
    )


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a Hadoop glob."""
    return len(_glob(spark, pattern))


def list_files(
    spark: SparkSession, folder: str, suffix: str
) -> Iterator[tuple[str, int]]:
    """Yield the name and size of each file ending in ``suffix``, using a paginated listing."""
    file_system, path = _resolve_file_system(spark, folder)
    if not file_system.isDirectory(path):
        return
    entries = file_system.listStatusIterator(path)
    while entries.hasNext():
        entry = entries.next()
        if (name := entry.getPath().getName()).endswith(suffix) and entry.isFile():
            yield name, entry.getLen()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = _resolve_file_system(spark, folder)
    return file_system.getContentSummary(path).getLength()


def move_all(
    spark: SparkSession,
    files: Iterable[str],
    folder: str,
    new_name: Callable[[str], str],
) -> None:
    """Move files into a folder in parallel. Names from ``new_name`` must not exist there yet."""

    def move_batch(batch: Sequence[str]) -> None:
        make_folder(spark, folder)
        for file in batch:
            file_system, target = _resolve_file_system(
                spark, f"{folder}/{new_name(file.rpartition('/')[2])}"
            )
            if not file_system.rename(_resolve_file_system(spark, file)[1], target):
                raise OSError(f"cannot move {file} to {folder}")

    with ThreadPoolExecutor() as pool:
        list(pool.map(move_batch, batched(files, _MOVES_PER_THREAD)))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve_file_system(spark, folder)
    file_system.mkdirs(path)


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file, failing if it exists."""
    file_system, path = _resolve_file_system(spark, file)
    file_system.create(path, False).close()


def to_absolute_uri(spark: SparkSession, location: str) -> str:
    """Return an absolute, percent-encoded URI that resolves identically on every executor."""
    file_system, path = _resolve_file_system(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def _glob(spark: SparkSession, pattern: str) -> Sequence:
    file_system, path = _resolve_file_system(spark, pattern)
    return file_system.globStatus(path) or ()


def _resolve_file_system(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark uses for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
