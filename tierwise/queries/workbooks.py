"""Queries on workbooks. Jobs that read a directory first restore the archived files to one."""

import math

from pyspark.sql import DataFrame, SparkSession

from tierwise.jobs import workbooks as jobs
from tierwise.operators.profiling import count_nulls
from tierwise.plans.layout import pack_columns, pack_columns_by_type
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources import export, listing, workbooks
from tierwise.sources.files import restore_archive
from tierwise.sources.inputs import read_archive, read_catalog, read_sheet
from tierwise.sources.storage import fresh_folder
from tierwise.streaming import workbooks as arrivals
from tierwise.streaming.feed import FileSource

ROWS_TO_OPEN_QUICKLY = 12_500


def workbooks_to_enriched_export(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Ingest, enrich and export the source workbooks, then read the export back."""
    input_dir, _ = _restore_input_folder(spark, data_dir)
    return pack_columns(
        jobs.enrich_workbooks(
            spark, input_dir, fresh_folder(spark, "enriched"), rules
        ).read()
    )


def workbooks_to_reports(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build all 13 report tables from the source workbooks and return a total for each."""
    input_dir, _ = _restore_input_folder(spark, data_dir)
    catalog_df = read_catalog(spark, data_dir)
    output_dir = fresh_folder(spark, "reports")
    return jobs.run_workbook_reports(input_dir, catalog_df, output_dir, rules)


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all workbooks into one typed table, with each row's source file and position."""
    ingested_df = jobs.ingest(
        _restore_and_list_workbooks(spark, data_dir), fresh_folder(spark, "ingest")
    )
    return pack_columns(ingested_df.drop("sheet_row"))


def convert_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all workbooks, packing every source column into one array per inferred type."""
    input_dir, _ = _restore_input_folder(spark, data_dir)
    converted_df = jobs.convert_workbooks(
        spark, input_dir, fresh_folder(spark, "convert")
    )
    return pack_columns_by_type(converted_df, keep=workbooks.LINEAGE_COLUMNS)


def export_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw sheet as workbooks and read them back."""
    sheet_df = read_sheet(spark, data_dir)
    output_dir = fresh_folder(spark, "export")
    return pack_columns(
        export.export_workbooks(sheet_df, output_dir, ROWS_TO_OPEN_QUICKLY).read()
    )


def discover_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workbooks in the input directory in name order, flagging the first one."""
    return _restore_and_list_workbooks(spark, data_dir).numbered()


def infer_workbook_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's data type from the cell values of all workbooks."""
    return workbooks.infer_schema(_load_archived_workbooks(spark, data_dir))


def workbook_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's missing and extra columns for validation before loading."""
    return jobs.check_workbook_headers(_load_archived_workbooks(spark, data_dir))


def workbook_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source column's type and null count, loading without a declared schema."""
    raw_df = workbooks.load(_load_archived_workbooks(spark, data_dir)).rows.drop(
        *workbooks.LINEAGE_COLUMNS
    )
    return count_nulls(raw_df).select(
        "column_name", "data_type", "null_count", "row_count"
    )


def stream_ingest_workbooks(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Ingest the workbooks as a stream in three micro-batches and return the load log."""
    input_dir, n_files = _restore_input_folder(spark, data_dir)
    file_source = FileSource(input_dir, files_per_batch=math.ceil(n_files / 3))
    return arrivals.run(
        spark, file_source, fresh_folder(spark, "arrivals"), rules
    ).read()


def _load_archived_workbooks(spark: SparkSession, data_dir: str) -> listing.Workbooks:
    return listing.list_archived_workbooks(read_archive(spark, data_dir))


def _restore_input_folder(spark: SparkSession, data_dir: str) -> tuple[str, int]:
    """Restore the archive to a new directory and return its path and file count."""
    input_dir = fresh_folder(spark, "delivery")
    return input_dir, restore_archive(read_archive(spark, data_dir), input_dir)


def _restore_and_list_workbooks(
    spark: SparkSession, data_dir: str
) -> listing.Workbooks:
    input_dir, _ = _restore_input_folder(spark, data_dir)
    return listing.find_workbooks(spark, input_dir)
