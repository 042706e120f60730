"""Tests for running Spark actions concurrently and serializing code for executors."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from tests.books import header_row, sheet, build_workbook
from tierwise.sources import records
from tierwise.tasks import run_concurrently


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "monthly run")
    try:
        results = run_concurrently(
            spark, lambda: 1, lambda: sc.getLocalProperty("owner")
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [1, "monthly run"]


def test_run_concurrently_raises_after_other_actions_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]


def test_pickled_task_code_runs_without_package_installed():
    reader = records.xlsx.read_rows
    content = build_workbook(sheet(header_row("id")))
    script = (
        "import pickle, sys; sys.modules['tierwise'] = None;"
        "reader, content = pickle.load(sys.stdin.buffer); print(list(reader(content)))"
    )
    payload = cloudpickle.dumps((reader, content))
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, timeout=60
    )
    assert output.strip() == b"[(1, {1: ('text', 'id')})]"
