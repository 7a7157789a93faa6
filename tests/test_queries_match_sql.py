"""Check that each query matches its DuckDB reference SQL, where one exists."""

import importlib
import importlib.util

import pytest

from sensorcast.queries.catalog import QUERIES
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    collect_dicts,
    write_snapshot,
)


def get_sql_statement(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), query_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_sql_statement(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_duckdb_query(get_sql_statement(name), data_dir)
    assert expected
    assert_same_rows(collect_dicts(QUERIES[name](spark, data_dir)), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    assert QUERIES[name](spark, write_snapshot(tmp_path)).collect() == []
