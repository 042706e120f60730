"""Tests that every query with a reference SQL statement matches the DuckDB result."""

from functools import partial

import pytest

from tests.compare import assert_table_equal, run_sql
from tierwise.queries import (
    cleaning,
    cleaning_sql,
    products,
    products_sql,
    profiles,
    profiles_sql,
    segments,
    segments_sql,
    tiers,
    tiers_sql,
    updates,
    updates_sql,
    young,
    young_sql,
)
from tierwise.queries.index import get_module_queries
from tierwise.tasks import run_concurrently

SQL_MODULES = {
    cleaning: cleaning_sql,
    products: products_sql,
    profiles: profiles_sql,
    segments: segments_sql,
    tiers: tiers_sql,
    updates: updates_sql,
    young: young_sql,
}
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in SQL_MODULES.items()
    for name, query in get_module_queries(module).items()
    if hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_sql(
    spark, query, sql, data_dir, awkward_dir, blank_dir, empty_dir
):
    def assert_matches_sql(input_dir):
        try:
            assert_table_equal(query(spark, input_dir), run_sql(sql, input_dir))
        except Exception as error:
            error.add_note(f"input folder: {input_dir}")
            raise

    input_dirs = (data_dir, awkward_dir, blank_dir, empty_dir)
    run_concurrently(
        spark, *(partial(assert_matches_sql, input_dir) for input_dir in input_dirs)
    )
