"""Tests for versioned, keyed and published tables, and for shared storage configuration."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tierwise.operators.frames import create_small_df
from tierwise.operators.rows import get_latest_per_key
from tierwise.sources import storage
from tierwise.sources.keyed import KeyedTable
from tierwise.sources.published import Published
from tierwise.sources.tables import VersionedTable


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "odd [name] {1}"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "stopped").isNull())
        )
    assert_rows_equal(table.read(), [(0,), (1,)])

    table.replace(spark.range(5, 6))
    assert_rows_equal(table.read(), [(5,)])
    superseded = {Path(folder).name for folder in table.superseded()}
    assert "00000001-full" in superseded
    assert Path(table.current_writes()[0].folder).name not in superseded


@pytest.mark.parametrize("kind", [VersionedTable, Published])
def test_replace_preserves_unrelated_files(spark, tmp_path, kind):
    unrelated_file = tmp_path / "part-of-a-note.txt"
    unrelated_file.write_text("keep")
    for num_rows in (1, 2):
        kind(spark, str(tmp_path)).replace(spark.range(num_rows))
    assert unrelated_file.read_text() == "keep"


def test_published_version_survives_failed_write_and_is_archived_on_replace(
    spark, tmp_path
):
    dataset = Published(spark, str(tmp_path / "odd [name] {1} %20"))
    dataset.replace(spark.range(0, 2, 1, 1), "first")
    with pytest.raises(Exception, match="stopped"):
        dataset.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "stopped").isNull())
        )
    assert dataset.has("first")
    assert_rows_equal(dataset.read(), [(0,), (1,)])

    dataset.replace(spark.range(5, 6), "second")
    assert not dataset.has("first")
    assert_rows_equal(dataset.read(), [(5,)])
    archived = [
        pq.ParquetFile(file).read()
        for file in tmp_path.rglob("edition-*.parquet.*.old")
    ]
    assert [table["id"].to_pylist() for table in archived] == [[0, 1]]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", compact_after=2)
    table.replace(spark.range(50_000))
    for key in range(3):
        table.upsert(spark.range(key, key + 1))
    assert not table.superseded()


def test_append_is_idempotent_per_tag(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for batch_id in (11, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
    assert_rows_equal(table.read(), [(1,), (11,)])


def test_compaction_preserves_upserts(spark, tmp_path):
    def deduplicate(df):
        return get_latest_per_key(df, "id", ["version"], seen=F.sum("seen"))

    table = KeyedTable(spark, str(tmp_path), "id", deduplicate, compact_after=2)
    for version in (2, 5, 5, 1, 1, 4, 2):
        rows = [(0, version, 1), (version, version, 1)]
        table.upsert(
            create_small_df(spark, rows, "id int, version int, seen bigint"),
            f"v{version}",
        )
        assert len(table.current_writes()) <= 2
    assert_rows_equal(
        table.rows(), [(0, 5, 4), (1, 1, 1), (2, 2, 1), (4, 4, 1), (5, 5, 1)]
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(mock_spark)

    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert storage.fresh_folder(mock_spark, "job").startswith(
        "hdfs:///shared/tierwise/job-"
    )
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")
