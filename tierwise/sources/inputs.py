"""Readers for the input tables, each a ``<name>.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.sources.storage import count_glob_matches, escape_glob

SHEET_TABLE = "portfolio_rows"
UPDATES_TABLE = "portfolio_updates"
CATALOG_TABLE = "product_catalog"
ARCHIVE_TABLE = "workbook_files"


def read_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw customer sheet, with each row's position in ``sheet_row``."""
    return _read(spark, data_dir, SHEET_TABLE)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer updates, which are full rows resent after a change."""
    return _read(spark, data_dir, UPDATES_TABLE)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the products, their families and whether the penetration report includes them."""
    return _read(spark, data_dir, CATALOG_TABLE)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of source files, which has one row of binary content per file."""
    return _read(spark, data_dir, ARCHIVE_TABLE)


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    path = escape_glob(get_table_path(data_dir, table))
    if not count_glob_matches(spark, path):
        raise FileNotFoundError(f"no table {table}.parquet in {data_dir}")
    return spark.read.parquet(path)
