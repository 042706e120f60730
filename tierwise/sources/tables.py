"""Versioned Parquet tables with atomic batch commits.

Every write goes to a new numbered subfolder and is committed only once its marker file exists. The
table consists of the latest committed "full" version plus the committed "add" versions after it,
so readers see the previous snapshot until the new version commits. Nothing is ever deleted here:
``VersionedTable.superseded`` lists the folders that a retention policy may drop.
"""

import logging
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tierwise.sources import storage

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMPLETE"
_VERSION_FOLDER_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>full|add)(?:-(?P<tag>[\w-]+))?"
)


class TableVersion(NamedTuple):
    """One version of a table, stored in a numbered folder."""

    number: int
    kind: str
    tag: str | None
    folder: str


class VersionedTable:
    """A versioned table in ``folder``. Supports one writer at a time.

    A ``tag`` (letters, digits, "_" and "-") identifies a version's input, such as a batch ID, so a
    restarted job can skip completed work.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame over the written files."""
        return self._write(df, "full", tag)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append rows, unless a version with this tag is already committed."""
        if tag is None or not self.has(tag):
            self._write(df, "add", tag)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        versions = self.current_writes()
        if not versions:
            raise FileNotFoundError(f"no complete table in {self.folder}")
        return self._read(versions)

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return any(self._newest_first(complete=True))

    def has(self, tag: str) -> bool:
        """Return whether a committed version has this tag."""
        return any(
            version.tag == tag
            for version in self._newest_first(complete=True, ending=tag)
        )

    def current_writes(self) -> list[TableVersion]:
        """List the versions in the current snapshot, oldest first."""
        current = []
        for version in self._newest_first(complete=True):
            current.append(version)
            if version.kind == "full":
                break
        return current[::-1]

    def superseded(self) -> list[str]:
        """List the folders of replaced and abandoned versions, which new readers never open."""
        current = self.current_writes()
        latest_number = current[-1].number if current else 0
        versions = self._newest_first(complete=False)
        return [
            version.folder
            for version in versions
            if version.number < latest_number and version not in current
        ]

    @contextmanager
    def writing(self, kind: str = "full", tag: str | None = None) -> Iterator[str]:
        """Yield the next version's folder and commit it if the block succeeds."""
        number = 1 + next(
            (version.number for version in self._newest_first(complete=False)), 0
        )
        name = f"{number:08d}-{kind}" + (f"-{tag}" if tag else "")
        if not _VERSION_FOLDER_PATTERN.fullmatch(name):
            raise ValueError(f"cannot name a folder after tag {tag!r}")
        version_folder = f"{self.folder}/{name}"
        yield version_folder
        storage.touch(self.spark, f"{version_folder}/{COMMIT_MARKER}")
        log.info("published %s", version_folder)

    def _read(self, versions: Iterable[TableVersion]) -> DataFrame:
        return self.spark.read.parquet(
            *(storage.escape_glob(version.folder) for version in versions)
        )

    def _write(self, df: DataFrame, kind: str, tag: str | None) -> DataFrame:
        with self.writing(kind, tag) as folder:
            df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(storage.escape_glob(folder))

    def _newest_first(self, complete: bool, ending: str = "") -> Iterator[TableVersion]:
        marker = f"/{COMMIT_MARKER}" if complete else ""
        pattern = f"{storage.escape_glob(self.folder)}/*{ending}{marker}"
        for path in storage.glob_descending(self.spark, pattern):
            folder = path.removesuffix(marker)
            if match := _VERSION_FOLDER_PATTERN.fullmatch(folder.rpartition("/")[2]):
                yield TableVersion(
                    int(match["number"]), match["kind"], match["tag"], folder
                )
