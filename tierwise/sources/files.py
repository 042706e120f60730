"""File access from Python tasks via ``pyarrow.fs``, using ``storage.to_absolute_uri`` URIs."""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from tierwise.sources import storage
from tierwise.tasks import register_pickle_by_value


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a URI."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def restore_archive(archive_df: DataFrame, folder: str) -> int:
    """Extract a table of ``file_name`` and ``content`` to a folder and return the file count.

    Each file gets its final name only once fully written, so a stream can safely watch the folder.
    """
    storage.make_folder(archive_df.sparkSession, folder)
    uri = storage.to_absolute_uri(archive_df.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(f"{name!r} is not a name within a folder")
                temp_path = f"{root}/.{uuid.uuid4().hex}.pending"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as sink:
                    sink.write(content.as_buffer())
                file_system.move(temp_path, f"{root}/{name}")
            yield batch.select(["file_name"])

    files_df = archive_df.select("file_name", "content")
    return files_df.mapInArrow(write_files, "file_name string").count()


register_pickle_by_value(__name__)
