"""Export a DataFrame of any size as XLSX workbooks.

Spark serializes each row to XML, and each task zips its rows into as many workbooks as needed.
Every task attempt writes to unique temporary files, and only those from successful attempts are
renamed to ".xlsx", so retries and interruptions never leave partial or duplicate workbooks. An
export is a ``Published``: it replaces the previous export once complete.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    FractionalType,
    NumericType,
    StructField,
)

from tierwise.functions import sqltext
from tierwise.sources import storage, xlsx
from tierwise.sources.files import resolve_filesystem
from tierwise.sources.listing import Workbooks
from tierwise.sources.published import Published
from tierwise.sources.workbooks import read_strict
from tierwise.sources.xlsx import TEXT_CLOSE, TEXT_OPEN
from tierwise.tasks import register_pickle_by_value

log = logging.getLogger(__name__)

ROWS_PER_WORKBOOK = 250_000
# Keeps sheets with very long strings under the size limit of a non-ZIP64 entry.
XML_BYTES_PER_WORKBOOK = 2**30
MANIFEST = "_manifest"
MANIFEST_SCHEMA = "file_name string, size_bytes bigint, row_count bigint"

# Characters that must be escaped as _xHHHH_: those that XML forbids or normalizes to line feeds,
# and any underscore that could be mistaken for the start of an escape sequence.
_NEEDS_ESCAPE = r"[\x00-\x08\x0B-\x1F\x{FFFE}\x{FFFF}]|_(?=x[0-9A-Fa-f]{4})"


@dataclass(frozen=True)
class Export:
    """The result of a completed export.

    Attributes:
        folder: Folder containing the workbooks.
        manifest: The ``file_name``, ``size_bytes`` and ``row_count`` of each workbook.
        types: The original SQL type of each column.
    """

    folder: str
    manifest: DataFrame
    types: Mapping[str, str]

    def row_count(self) -> int:
        """Count the exported rows."""
        return self.manifest.agg(F.sum("row_count")).first()[0]

    def read(self) -> DataFrame:
        """Read the rows back from the workbooks."""
        return read_strict(Workbooks(self.folder, self.manifest), self.types)


def export_workbooks(
    df: DataFrame, folder: str, rows_per_workbook: int = ROWS_PER_WORKBOOK
) -> Export:
    """Write ``df`` as workbooks with a header row, logging per-file and total row counts.

    Each non-empty partition produces at least one workbook, and file names sort in row order. Null,
    NaN, infinity and empty strings become empty cells, and text is truncated to the cell limit.
    """
    if not 0 < rows_per_workbook <= xlsx.MAX_DATA_ROWS:
        raise ValueError(f"a workbook holds 1 to {xlsx.MAX_DATA_ROWS} data rows")
    spark = df.sparkSession
    xml_df = df.selectExpr(
        f"binary(concat({', '.join(map(_cell_xml, df.schema))})) AS cells"
    )
    header = "".join(
        TEXT_OPEN + escape(column) + TEXT_CLOSE for column in df.columns
    ).encode()

    with Published(spark, folder).writing() as version:
        uri = storage.to_absolute_uri(spark, version.staging)
        staged_df = _commit_temp_files(
            _write_temp_files(xml_df, uri, header, rows_per_workbook), uri
        )
        published_name = F.concat(F.lit(version.published_name("")), "file_name")
        manifest_df = storage.checkpoint(
            staged_df.withColumn("file_name", published_name)
        )
        manifest_df.write.json(f"{version.staging}/{MANIFEST}")

    result = Export(folder, manifest_df, dict(df.dtypes))
    if log.isEnabledFor(logging.INFO):
        for file in manifest_df.toLocalIterator():
            log.info("%s: %d rows", file.file_name, file.row_count)
        log.info("exported %d rows to %s", result.row_count(), folder)
    return result


def _cell_xml(field: StructField) -> str:
    """Build a SQL expression that serializes a column to cell XML."""
    value = sqltext.name(field.name)
    if not isinstance(field.dataType, AtomicType):
        raise TypeError(
            f"a cell cannot hold {field.name}, of type {field.dataType.simpleString()}"
        )
    if isinstance(field.dataType, BooleanType):
        cell = f"""concat('<c t="b"><v>', int({value}), '</v></c>')"""
    elif isinstance(field.dataType, NumericType):
        if isinstance(field.dataType, FractionalType):
            value = f"if(abs({value}) < double('inf'), {value}, NULL)"
        cell = f"concat('<c><v>', {value}, '</v></c>')"
    else:
        text = f"left(nullif(string({value}), ''), {xlsx.MAX_TEXT_LENGTH})"
        cell = f"concat('{TEXT_OPEN}', {_escape_xml_sql(text)}, '{TEXT_CLOSE}')"
    return f"coalesce({cell}, '<c/>')"


def _escape_xml_sql(text: str) -> str:
    """Build SQL that escapes cell text. The slower ``_xHHHH_`` step runs only where needed."""
    search_regex, split_regex, prefix_regex = (
        sqltext.text(pattern % _NEEDS_ESCAPE)
        for pattern in ("%s", "(?=%s)", r"\A(?:%s)")
    )
    hex_escaped = "concat('_x', lpad(hex(ascii(run)), 4, '0'), '_', substring(run, 2))"
    segments = f"transform(split({text}, {split_regex}), run -> if(run RLIKE {prefix_regex}, {hex_escaped}, run))"
    escaped = f"if({text} RLIKE {search_regex}, array_join({segments}, ''), {text})"
    return (
        f"replace(replace(replace({escaped}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    )


def _write_temp_files(
    xml_df: DataFrame, uri: str, header: bytes, max_rows: int
) -> DataFrame:
    """Write rows to temporary workbook files. Empty input produces one header-only file."""

    def iter_sheet_rows(rows: Iterator[bytes]) -> Iterator[bytes]:
        yield header
        size = 0
        for count, row in enumerate(rows, 1):
            yield row
            size += len(row)
            if count == max_rows or size >= XML_BYTES_PER_WORKBOOK:
                return

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(uri)
        rows = chain.from_iterable(batch["cells"].to_pylist() for batch in batches)
        for file_index, first_row in enumerate(rows):
            temp_name = f".{uuid.uuid4().hex}.pending"
            with file_system.open_output_stream(
                f"{root}/{temp_name}", compression=None
            ) as sink:
                rows_written = xlsx.write_rows(
                    sink, iter_sheet_rows(filter(None, chain([first_row], rows)))
                )
                size = sink.tell()
            name = f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.xlsx"
            entry = {
                "file_name": name,
                "size_bytes": size,
                "row_count": rows_written - 1,
            }
            yield pa.RecordBatch.from_pylist([{**entry, "pending": temp_name}])

    schema = f"{MANIFEST_SCHEMA}, pending string"
    files_df = storage.checkpoint(xml_df.mapInArrow(write_partition, schema))
    if files_df.isEmpty():
        placeholder_df = xml_df.sparkSession.range(0, 1, 1, 1).selectExpr(
            "binary('') AS cells"
        )
        files_df = storage.checkpoint(
            placeholder_df.mapInArrow(write_partition, schema)
        )
    return files_df


def _commit_temp_files(files_df: DataFrame, uri: str) -> DataFrame:
    """Rename temporary files to their final names. Task retries skip files already renamed."""

    def rename_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(uri)
        for batch in batches:
            for file in batch.to_pylist():
                final_path = f"{root}/{file['file_name']}"
                if not file_system.get_file_info(final_path).is_file:
                    file_system.move(f"{root}/{file['pending']}", final_path)
            yield batch.drop_columns("pending")

    return files_df.mapInArrow(rename_files, files_df.drop("pending").schema)


register_pickle_by_value(__name__, xlsx.__name__)
