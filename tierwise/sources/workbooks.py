"""Load, validate and infer schemas for XLSX workbooks from their extracted records."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions import sqltext
from tierwise.functions.flags import join_sorted_names
from tierwise.functions.parsing import parse_double, parse_integer
from tierwise.operators.ranking import get_partition_offset
from tierwise.sources import storage
from tierwise.sources.listing import Workbooks
from tierwise.sources.records import read_all_cells, read_cells_by_header

MAX_COLUMNS = 16_384
LINEAGE_COLUMNS = ("file_name", "source_row")

_SUMMARY_COLUMNS = ("headers", "data_rows", "problem")

# Cell text parser for each supported SQL type.
_PARSERS = {
    "string": lambda text: text,
    "double": parse_double,
    "bigint": lambda text: parse_integer(text, "bigint"),
    "int": lambda text: parse_integer(text, "int"),
    "boolean": lambda text: parse_double(text) != 0,
}


@dataclass(frozen=True)
class LoadResult:
    """The rows and per-file summaries produced by a workbook load.

    Attributes:
        sheet: ``sheet_row``, ``file_name``, ``source_row`` and the cells of every row in the
            readable files. ``sheet_row`` is consecutive from 1, with files ordered by name.
        files: ``file_name``, ``headers``, ``data_rows`` and ``problem`` (null for readable files).
    """

    sheet: DataFrame
    files: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The loaded rows without the ``sheet_row`` column."""
        return self.sheet.drop("sheet_row")


def load(workbooks: Workbooks, types: Mapping[str, str] | None = None) -> LoadResult:
    """Read workbooks once and checkpoint the typed rows to the shared folder.

    ``types`` maps headers to SQL types and is inferred if omitted. Headers are matched exactly, in
    any order, and undeclared headers are ignored. Missing columns and cells of the wrong type are
    null. Unreadable files produce no rows.
    """
    types = infer_types(workbooks) if types is None else types
    records = read_cells_by_header(workbooks, list(types)).withColumn(
        "task", F.spark_partition_id()
    )
    cell_columns = [f"cell_{position}" for position in range(len(types))]
    typed_df = _parse_typed_columns(
        records,
        dict(zip(cell_columns, types.values())),
        [*LINEAGE_COLUMNS, *_SUMMARY_COLUMNS, "task", "task_row"],
    )
    checkpointed_df = storage.checkpoint_to_parquet(typed_df, "load")

    # Partitions follow file order, so their row counts are enough to assign global row numbers.
    rows_df = checkpointed_df.filter("source_row IS NOT NULL")
    partition_sizes = dict(rows_df.groupBy("task").count().collect())
    sheet = rows_df.select(
        get_partition_offset(partition_sizes, "task") + F.col("task_row"),
        *LINEAGE_COLUMNS,
        *cell_columns,
    )
    reserved = ("sheet_row", *LINEAGE_COLUMNS)
    return LoadResult(
        sheet.toDF(*reserved, *_deduplicate_column_names(types, reserved)),
        _select_file_summaries(checkpointed_df),
    )


def read_strict(workbooks: Workbooks, types: Mapping[str, str]) -> DataFrame:
    """Lazily read only the declared columns, failing on any unreadable file."""
    read_error = F.raise_error(F.concat_ws(": ", "file_name", "problem"))
    is_data_row = F.when(
        F.expr("problem IS NULL"), F.expr("source_row IS NOT NULL")
    ).otherwise(read_error)
    records = read_cells_by_header(workbooks, list(types))
    return _parse_typed_columns(
        records.filter(is_data_row),
        dict(zip(_deduplicate_column_names(types, ()), types.values())),
        [],
    )


def check_headers(workbooks: Workbooks, expected: Sequence[str]) -> DataFrame:
    """Return each file's ``status`` ("ok", "differs" or "unreadable") and header mismatches."""
    return compare_headers(
        _select_file_summaries(read_cells_by_header(workbooks, [])), expected
    )


def compare_headers(files: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Return the ``check_headers`` report for an existing ``LoadResult.files``."""
    expected_headers = F.expr(sqltext.array(map(sqltext.text, expected)))
    missing = F.array_except(expected_headers, "headers")
    extra = F.array_except("headers", expected_headers)
    status = F.when(F.col("problem").isNotNull(), "unreadable")
    status = status.when(F.size(missing) + F.size(extra) == 0, "ok").otherwise(
        "differs"
    )
    return files.select(
        "file_name",
        status.alias("status"),
        join_sorted_names(missing).alias("missing_columns"),
        join_sorted_names(extra).alias("extra_columns"),
        "data_rows",
    )


def infer_schema(workbooks: Workbooks) -> DataFrame:
    """Return the file count, cell counts by kind and inferred type for each header."""
    return _compute_header_stats(workbooks).drop("first_seen")


def infer_types(workbooks: Workbooks) -> dict[str, str]:
    """Return the inferred SQL type for each header. Empty columns default to string.

    Headers are ordered by first appearance: by file name, then by position within that file.
    """
    columns = (
        _compute_header_stats(workbooks).orderBy("first_seen").take(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"the workbooks have more than {MAX_COLUMNS} different headers"
        )
    return {c.column_name: c.inferred_type.replace("empty", "string") for c in columns}


def _compute_header_stats(workbooks: Workbooks) -> DataFrame:
    kind_conditions = {
        f"{kind}_cells": F.col("kind") == kind for kind in ("number", "boolean", "text")
    }
    metrics = {"file_count": F.col("kind") == "header", **kind_conditions}
    is_fractional = (
        kind_conditions["number_cells"] & parse_integer(F.col("text")).isNull()
    )
    inferred_type = """
        CASE WHEN number_cells + boolean_cells + text_cells = 0 THEN 'empty'
             WHEN text_cells > 0 THEN 'string'
             WHEN number_cells = 0 THEN 'boolean'
             WHEN fractions = 0 THEN 'bigint'
             ELSE 'double' END"""
    header_cells = "transform(headers, h -> struct(h AS column_name, 'header' AS kind, '' AS text))"
    return (
        read_all_cells(workbooks)
        .selectExpr(
            "file_name", f"posexplode(coalesce(cells, {header_cells})) AS (place, cell)"
        )
        .select("file_name", "place", "cell.*")
        .groupBy("file_name", "column_name")
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in metrics.items()),
            F.count_if(is_fractional).alias("fractions"),
            F.min(F.when(metrics["file_count"], F.col("place"))).alias("place"),
        )
        .groupBy("column_name")
        .agg(
            *(F.sum(name).alias(name) for name in (*metrics, "fractions")),
            F.min(F.struct("file_name", "place")).alias("first_seen"),
        )
        .selectExpr(
            "column_name", *metrics, f"{inferred_type} AS inferred_type", "first_seen"
        )
    )


def _select_file_summaries(records: DataFrame) -> DataFrame:
    return records.filter("source_row IS NULL").select("file_name", *_SUMMARY_COLUMNS)


def _parse_typed_columns(
    df: DataFrame, types: Mapping[str, str], passthrough_columns: Sequence[str]
) -> DataFrame:
    """Parse ``cells`` into typed columns, using one array per type to keep the query plan small."""
    if unsupported_types := set(types.values()) - set(_PARSERS):
        raise ValueError(
            f"cells cannot be read as {', '.join(sorted(unsupported_types))}"
        )
    cells_by_type: dict[str, list[str]] = {}
    column_exprs = []
    for position, (column, sql_type) in enumerate(types.items()):
        cell_exprs = cells_by_type.setdefault(sql_type, [])
        column_exprs.append(f"_{sql_type}[{len(cell_exprs)}] AS {sqltext.name(column)}")
        cell_exprs.append(f"cells[{position}]")
    parsed_arrays = (
        F.transform(F.expr(sqltext.array(cell_exprs)), _PARSERS[sql_type]).alias(
            f"_{sql_type}"
        )
        for sql_type, cell_exprs in cells_by_type.items()
    )
    return df.select(*passthrough_columns, *parsed_arrays).selectExpr(
        *passthrough_columns, *column_exprs
    )


def _deduplicate_column_names(
    headers: Iterable[str], reserved: Sequence[str]
) -> Iterator[str]:
    """Yield a column name per header, appending underscores on case-insensitive collisions."""
    used_names = {name.lower() for name in reserved}
    for name in headers:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        yield name
