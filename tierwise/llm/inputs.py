"""Corpus table readers. Each table is a ``<name>.parquet`` file or directory in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.sources.inputs import get_table_path
from tierwise.sources.storage import escape_glob


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return _read(spark, data_dir, "documents")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: ``doc_id``, ``quality`` and ``toxic``. Not all documents have one."""
    return _read(spark, data_dir, "labels")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return _read(spark, data_dir, "embeddings")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return _read(spark, data_dir, "conversations")


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(escape_glob(get_table_path(data_dir, table)))
