"""Tables with one row per key, maintained by upserts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators.joins import lookup, measure
from tierwise.sources.storage import checkpoint, get_folder_size
from tierwise.sources.tables import VersionedTable


class KeyedTable(VersionedTable):
    """A merge-on-read table in which each batch appends new row versions for some keys.

    An upsert writes only its own rows, so its cost scales with the batch rather than the table.
    ``resolve`` is applied on read to deduplicate to one row per ``key``; the default assumes exact
    duplicates. The table is compacted only once ``compact_after`` deltas have accumulated and their
    total size reaches that of the base, so compaction costs at most twice as much as the deltas.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        resolve: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
        compact_after: int = 16,
    ) -> None:
        super().__init__(spark, folder)
        self.key = key
        self.resolve = resolve
        self.compact_after = compact_after

    def upsert(self, changes_df: DataFrame, tag: str | None = None) -> None:
        """Upsert a batch of changes, unless this tag is already committed."""
        self.append(self.resolve(changes_df), tag)
        if len(versions := self.current_writes()) > self.compact_after:
            base_size, *delta_sizes = (
                get_folder_size(self.spark, version.folder) for version in versions
            )
            if sum(delta_sizes) >= base_size:
                self.replace(self.rows(), tag)

    def rows(self) -> DataFrame:
        """Return the current row for each key.

        If few keys have changed since the last full write, only their rows are shuffled.
        """
        versions = self.current_writes()
        if len(versions) <= 1:
            return self.read()
        if versions[0].kind == "full":
            base_df = self._read(versions[:1])
            changes_df = self._read(versions[1:])
            changed_keys = measure(checkpoint(changes_df.select(self.key).distinct()))
            if changed_keys.is_small:
                affected_df = lookup(
                    base_df, changed_keys, [self.key], "semi"
                ).unionByName(changes_df)
                unchanged_df = lookup(base_df, changed_keys, [self.key], "anti")
                return unchanged_df.unionByName(self.resolve(affected_df))
        return self.resolve(self._read(versions))
