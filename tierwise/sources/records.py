"""Parse workbooks into records on the executors. A workbook is never split across tasks.

Each data row produces a record with ``file_name``, ``source_row``, ``cells`` and ``task_row``, the
1-based row number within the task. Each file ends with a trailer record that has a null
``source_row`` and either the file's ``headers`` and ``data_rows`` or a parse error in ``problem``.
An unreadable file produces no data rows.

Only the first sheet is read. Text cells in row 1 are the headers, and the leftmost column is used
for duplicate headers. Error cells and empty strings count as empty, and empty rows are skipped.
"""

import marshal
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierwise.sources import compact, storage, xlsx
from tierwise.sources.files import resolve_filesystem
from tierwise.sources.listing import Workbooks
from tierwise.tasks import register_pickle_by_value

BYTES_PER_TASK = 32 * 2**20
RECORDS_PER_BATCH = 1024

_RowFormatter = Callable[[Mapping[str, int], xlsx.Cells], list]

# A columnar batch of records from one file. Omitted columns are null.
_Chunk = dict[str, Sequence]


def read_cells_by_header(
    workbooks: Workbooks, column_names: Sequence[str]
) -> DataFrame:
    """Return records whose ``cells`` are the raw string values of ``column_names``, in order."""

    def format_row(headers: Mapping[str, int], cells: xlsx.Cells) -> list:
        return [
            cell and cell[1] for cell in map(cells.get, map(headers.get, column_names))
        ]

    return _read_records(workbooks, format_row, pa.string(), column_names)


def read_all_cells(workbooks: Workbooks) -> DataFrame:
    """Return records whose ``cells`` hold every cell with a header as (column_name, kind, text)."""

    def format_row(headers: Mapping[str, int], cells: xlsx.Cells) -> list:
        return [
            (name, *cells[column])
            for name, column in headers.items()
            if column in cells
        ]

    cell_type = pa.struct(dict.fromkeys(("column_name", "kind", "text"), pa.string()))
    return _read_records(workbooks, format_row, cell_type)


def _read_records(
    workbooks: Workbooks,
    format_row: _RowFormatter,
    cell_type: pa.DataType,
    column_names: Sequence[str] | None = None,
) -> DataFrame:
    """Parse the workbooks. If ``column_names`` is given, compact ones use the vectorized reader."""
    uri = workbooks.folder and storage.to_absolute_uri(
        workbooks.files.sparkSession, workbooks.folder
    )
    schema = pa.schema(
        {
            "file_name": pa.string(),
            "source_row": pa.int64(),
            "cells": pa.list_(cell_type),
            "task_row": pa.int64(),
            "headers": pa.list_(pa.string()),
            "data_rows": pa.int64(),
            "problem": pa.string(),
        }
    )

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row = 1
        for name, content in _fetch_files(batches, uri):
            use_fast_path = column_names is not None and compact.is_compact(content)
            chunks = (
                _parse_compact_workbook(content, column_names)
                if use_fast_path
                else _parse_workbook(content, format_row)
            )
            for chunk in chunks:
                size = 1
                if "source_row" in chunk:
                    size = len(chunk["source_row"])
                    chunk["task_row"] = np.arange(next_row, next_row + size)
                    next_row += size
                null_columns = {
                    field.name: pa.nulls(size, field.type) for field in schema
                }
                yield pa.record_batch(
                    null_columns | chunk | {"file_name": pa.repeat(name, size)}, schema
                )

    files_df = (
        _distribute_files(workbooks.files)
        if uri
        else workbooks.files.select("file_name", "content")
    )
    return files_df.mapInArrow(parse_files, from_arrow_schema(schema))


def _distribute_files(files_df: DataFrame) -> DataFrame:
    """Range-partition the file names and sort them within each partition."""
    total_bytes = files_df.agg(F.sum("size_bytes")).first()[0] or 0
    num_partitions = max(
        1 + total_bytes // BYTES_PER_TASK,
        files_df.sparkSession.sparkContext.defaultParallelism,
    )
    names_df = files_df.select("file_name")
    return names_df.repartitionByRange(
        num_partitions, "file_name"
    ).sortWithinPartitions("file_name")


def _fetch_files(
    batches: Iterator[pa.RecordBatch], uri: str | None
) -> Iterator[tuple[str, bytes]]:
    """Yield each file's name and content, from ``uri`` if set or else from the ``content`` column.

    A storage error does not mean the file is corrupt, so it fails the task and Spark retries it.
    """
    files = (file for batch in batches for file in batch.to_pylist())
    if uri is None:
        yield from ((file["file_name"], file["content"]) for file in files)
        return
    file_system, root = resolve_filesystem(uri)
    for file in files:
        with file_system.open_input_file(f"{root}/{file['file_name']}") as source:
            content = source.read()
        yield file["file_name"], content


def _parse_workbook(content: bytes, format_row: _RowFormatter) -> Iterator[_Chunk]:
    headers: dict[str, int] = {}

    def iter_data_rows() -> Iterator[tuple]:
        for row_number, cells in xlsx.read_rows(content):
            if row_number == 1:
                headers.update(_parse_headers(cells))
            elif cells:
                yield row_number, format_row(headers, cells)

    # Corruption may only surface at the end, so buffer the rows, compressed to about the file size.
    try:
        chunks = batched(iter_data_rows(), RECORDS_PER_BATCH)
        buffered = [
            (len(chunk), zlib.compress(marshal.dumps(chunk), 1)) for chunk in chunks
        ]
    except xlsx.DAMAGE as error:
        yield {"problem": [f"{type(error).__name__}: {error}"]}
        return
    for _, compressed in buffered:
        source_rows, cells = zip(*marshal.loads(zlib.decompress(compressed)))
        yield {"source_row": source_rows, "cells": cells}
    yield {
        "headers": [list(headers)],
        "data_rows": [sum(row_count for row_count, _ in buffered)],
    }


def _parse_compact_workbook(
    content: bytes, column_names: Sequence[str]
) -> Iterator[_Chunk]:
    _, first_row = next(xlsx.read_rows(content))
    headers, row_count = _parse_headers(first_row), 0
    for source_rows, cells in compact.read_rows(
        content, [headers.get(name, 0) for name in column_names]
    ):
        if len(source_rows):
            row_count += len(source_rows)
            yield {"source_row": source_rows, "cells": cells}
    yield {"headers": [list(headers)], "data_rows": [row_count]}


def _parse_headers(first_row: xlsx.Cells) -> dict[str, int]:
    headers: dict[str, int] = {}
    for column, (kind, text) in sorted(first_row.items()):
        if kind == "text":
            headers.setdefault(text, column)
    return headers


register_pickle_by_value(__name__, compact.__name__, xlsx.__name__)
