"""Streaming source for customer updates delivered to a folder as Parquet files."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions import sqltext
from tierwise.schema import UPDATE_TYPES
from tierwise.sources import storage

# By default, Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileSource:
    """A streaming input folder. Without ``files_per_batch``, all new files form one micro-batch."""

    folder: str
    files_per_batch: int | None = None

    def stream(
        self, spark: SparkSession, file_format: str, schema: str, **options: str
    ) -> DataFrame:
        """Return a stream that reads each file in the folder once, regardless of its age."""
        reader = spark.readStream.format(file_format).schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.options(maxFileAge=MAX_FILE_AGE, **options).load(
            storage.escape_glob(self.folder)
        )


def read_update_stream(spark: SparkSession, source: FileSource) -> DataFrame:
    """Stream updates from a folder or its partitions, using the declared update schema."""
    return source.stream(spark, "parquet", sqltext.to_ddl(UPDATE_TYPES)).select(
        *UPDATE_TYPES
    )


def replay_table(spark: SparkSession, table_path: str, batches: int) -> DataFrame:
    """Replay a Parquet table of updates as a stream of roughly ``batches`` micro-batches.

    The table is read in place unless it has too few files, in which case a repartitioned copy is
    written first.
    """
    updates = spark.read.parquet(storage.escape_glob(table_path))
    num_files = len(updates.inputFiles())
    if num_files < batches:
        table_path = storage.fresh_folder(spark, "inbox")
        num_files = max(batches, spark.sparkContext.defaultParallelism)
        updates.repartition(num_files).write.parquet(table_path)
    return read_update_stream(
        spark, FileSource(table_path, math.ceil(num_files / batches))
    )
