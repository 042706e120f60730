"""Jobs that ingest and process a folder of source workbooks."""

import logging
import math
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tierwise.jobs import reports
from tierwise.jobs.controls import reconcile_row_counts
from tierwise.jobs.portfolio import log_audit, quarantine_non_customers
from tierwise.operators.columns import SchemaError, require_columns
from tierwise.plans.enrichment import enrich
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import CATALOG_TYPES, SHEET_COLUMNS, SHEET_TYPES
from tierwise.sources import workbooks
from tierwise.sources.export import ROWS_PER_WORKBOOK, Export, export_workbooks
from tierwise.sources.inputs import SHEET_TABLE, get_table_path
from tierwise.sources.listing import Workbooks, find_workbooks
from tierwise.sources.published import Published
from tierwise.sources.storage import checkpoint, checkpoint_to_parquet
from tierwise.tasks import run_concurrently

log = logging.getLogger(__name__)


def check_workbook_headers(listing: Workbooks) -> DataFrame:
    """Check each workbook's headers against the sheet schema, warning about missing columns."""
    report_df = checkpoint(workbooks.check_headers(listing, SHEET_COLUMNS))
    _warn_missing_columns(report_df)
    return report_df


def load_sheets(
    listing: Workbooks, headers: Mapping[str, str] | None = None
) -> workbooks.LoadResult:
    """Load workbooks using the sheet schema, warning about missing columns.

    ``headers`` maps sheet column names to workbook headers where the two differ.
    """
    types = _get_types_by_header(headers or {})
    load_result = workbooks.load(listing, types)
    _warn_missing_columns(workbooks.compare_headers(load_result.files, list(types)))
    sheet = load_result.sheet.toDF(
        "sheet_row", *workbooks.LINEAGE_COLUMNS, *SHEET_COLUMNS
    )
    return workbooks.LoadResult(sheet, load_result.files)


def ingest(
    listing: Workbooks, output: str, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Load workbooks into the ``loaded_rows`` table and return the rows with their ``sheet_row``.

    Files that cannot be read are listed in ``unreadable_files``.
    """
    spark = listing.files.sparkSession
    load_result = load_sheets(listing, headers)
    run_concurrently(
        spark,
        lambda: Published(spark, f"{output}/loaded_rows").replace(load_result.rows),
        lambda: _quarantine_unreadable_files(load_result.files, output),
    )
    return load_result.sheet


def convert_workbooks(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Publish and return ``converted``: all source columns, in order, with inferred types."""
    load_result = workbooks.load(find_workbooks(spark, folder))
    _quarantine_unreadable_files(load_result.files, output)
    converted_df = Published(spark, f"{output}/converted").replace(load_result.rows)
    for column, sql_type in converted_df.dtypes:
        log.info("%s: %s", column, sql_type)
    return converted_df


def run_workbook_reports(
    folder: str,
    catalog: DataFrame,
    output: str,
    rules: Rules = DEFAULT_RULES,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a folder as one sheet, write the thirteen reports, and return their control totals.

    The sheet is published as ``portfolio_rows.parquet``, so ``output`` can be used as the input
    folder for other jobs.
    """
    require_columns(catalog, CATALOG_TYPES)
    spark = catalog.sparkSession
    load_result = load_sheets(find_workbooks(spark, folder), headers)
    _quarantine_unreadable_files(load_result.files, output)
    sheet = Published(spark, get_table_path(output, SHEET_TABLE)).replace(
        load_result.sheet.drop(*workbooks.LINEAGE_COLUMNS)
    )
    tables = reports.write_reports(sheet, catalog, output, uuid.uuid4().hex, rules)
    return reports.compute_control_totals(tables)


def enrich_workbooks(
    spark: SparkSession,
    folder: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
    *,
    first_only: bool = False,
    in_order: bool = False,
    headers: Mapping[str, str] | None = None,
) -> Export:
    """Load a folder of workbooks as one portfolio, enrich it, and export it as workbooks.

    In addition to ``export``, this writes the ``loaded_rows``, ``unreadable_files`` and
    ``non_customers`` tables to the output folder.

    Args:
        first_only: Load only the first workbook in name order.
        in_order: Restore the input row order and write a small number of large workbooks.
        headers: See ``load_sheets``.
    """
    listing = find_workbooks(spark, folder)
    if first_only:
        listing = listing.first()
    loaded_df = ingest(listing, output, headers)
    loaded_count = loaded_df.count()
    enriched_df = checkpoint_to_parquet(enrich(loaded_df, rules), "enriched")
    export_df = enriched_df
    if in_order:
        num_files = max(1, math.ceil(loaded_count / ROWS_PER_WORKBOOK))
        export_df = enriched_df.repartitionByRange(
            num_files, "sheet_row"
        ).sortWithinPartitions("sheet_row")
    export_result, removed_count, _ = run_concurrently(
        spark,
        lambda: export_workbooks(export_df.drop("sheet_row"), f"{output}/export"),
        lambda: quarantine_non_customers(loaded_df, output, rules),
        lambda: log_audit(enriched_df, rules),
    )
    reconcile_row_counts(
        loaded_count, exported=export_result.row_count(), removed=removed_count
    )
    return export_result


def _get_types_by_header(headers: Mapping[str, str]) -> dict[str, str]:
    if unknown_columns := set(headers) - set(SHEET_COLUMNS):
        raise SchemaError(f"not sheet columns: {', '.join(sorted(unknown_columns))}")
    types = {
        headers.get(column, column): sql_type
        for column, sql_type in SHEET_TYPES.items()
    }
    if len(types) < len(SHEET_TYPES):
        raise SchemaError("two sheet columns are given the same header")
    return types


def _quarantine_unreadable_files(files_df: DataFrame, output: str) -> None:
    table = Published(files_df.sparkSession, f"{output}/unreadable_files")
    unreadable_df = files_df.filter("problem IS NOT NULL").select(
        "file_name", "problem"
    )
    if count := table.replace(unreadable_df).count():
        log.warning("skipped %d unreadable files, listed in %s", count, table.folder)


def _warn_missing_columns(report_df: DataFrame) -> None:
    missing_df = report_df.selectExpr(
        "explode(split(nullif(missing_columns, ''), ',')) AS column"
    )
    for column, file_count in sorted(missing_df.groupBy("column").count().collect()):
        log.warning(
            "%s is absent from %d workbooks, where it is read as null",
            column,
            file_count,
        )
