"""Datasets published at a fixed path, readable by any tool without this library.

A new version is first written to a hidden staging folder, so a failed job leaves the previous
version intact. The previous version's files are then moved to ``_superseded``, under names that
readers ignore, and the new files are moved into place. The old commit marker is removed first and
the new one is written last, so an interruption between these renames leaves no marker and no
duplicate rows, and the next run recovers. Files not published by this module are left untouched.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tierwise.sources import storage

log = logging.getLogger(__name__)

_VERSION_GLOB = "edition-" + "[0-9a-f]" * 12
_COMMIT_MARKER = "COMPLETE"


class StagedVersion(NamedTuple):
    """An uncommitted version that is being written to the ``staging`` folder."""

    name: str
    staging: str

    def published_name(self, staged_name: str) -> str:
        """Return a staged file's published name. Files with a leading "_" stay hidden."""
        hidden_prefix = "_" if staged_name.startswith("_") else ""
        return f"{hidden_prefix}{self.name}-{staged_name.removeprefix(hidden_prefix)}"


class Published:
    """The current version of a dataset in ``folder``. Supports one writer at a time.

    A ``tag`` identifies a version's input, so a restarted job can skip completed work.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Publish ``df`` as Parquet and return a DataFrame over the published files."""
        with self.writing(tag) as version:
            df.write.mode("append").parquet(version.staging)
        return self.spark.read.schema(df.schema).parquet(
            storage.escape_glob(self.folder)
        )

    def read(self) -> DataFrame:
        """Read the published Parquet dataset."""
        if not self.exists():
            raise FileNotFoundError(f"no complete table in {self.folder}")
        return self.spark.read.parquet(storage.escape_glob(self.folder))

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return any(self._matches(f"_{_VERSION_GLOB}-{_COMMIT_MARKER}*"))

    def has(self, tag: str) -> bool:
        """Return whether the committed version has this tag."""
        return any(
            self._matches(
                f"_{_VERSION_GLOB}-{_COMMIT_MARKER}{storage.escape_glob(tag)}"
            )
        )

    def superseded(self) -> list[str]:
        """List the files of replaced and abandoned versions, for use by a retention policy."""
        return list(self._matches("_superseded/*.old"))

    @contextmanager
    def writing(self, tag: str = "") -> Iterator[StagedVersion]:
        """Yield a new staged version and publish its files if the block succeeds."""
        name = f"edition-{uuid.uuid4().hex[:12]}"
        with storage.scratch_folder(self.spark, f"{self.folder}/_staging") as staging:
            version = StagedVersion(name, staging)
            yield version
            self._supersede(f"_{_VERSION_GLOB}-{_COMMIT_MARKER}*")
            self._supersede(f"{{_,}}{_VERSION_GLOB}-*")
            staged_files = storage.glob_descending(
                self.spark, f"{storage.escape_glob(staging)}/[!.]*"
            )
            storage.move_all(
                self.spark, staged_files, self.folder, version.published_name
            )
        # Any files still in staging were orphaned by a killed run.
        self._supersede("_staging/*/{part-*,.*.pending}")
        storage.touch(
            self.spark,
            f"{self.folder}/{version.published_name(f'_{_COMMIT_MARKER}{tag}')}",
        )
        log.info("published %s", self.folder)

    def _supersede(self, pattern: str) -> None:
        def to_superseded_name(name: str) -> str:
            return f"{name}.{uuid.uuid4().hex[:8]}.old"

        storage.move_all(
            self.spark,
            self._matches(pattern),
            f"{self.folder}/_superseded",
            to_superseded_name,
        )

    def _matches(self, pattern: str) -> Iterator[str]:
        return storage.glob_descending(
            self.spark, f"{storage.escape_glob(self.folder)}/{pattern}"
        )
