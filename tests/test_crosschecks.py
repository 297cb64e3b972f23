"""Check that every query expressible in SQL returns the same rows as its independent DuckDB implementation."""

import inspect
from importlib import import_module

import pytest

from fundsight import crosscheck
from tests.compare import assert_matches_sql

_PACKAGES = (
    "plans",
    "dashboard",
    "audits",
    "incremental",
    "streaming",
    "analysis",
    "models",
)
QUERIES = {
    name: function
    for module in (
        import_module(f"fundsight.{package}.queries") for package in _PACKAGES
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
QUERIES_WITH_SQL = sorted(QUERIES.keys() & crosscheck.find_sql_files().keys())


@pytest.mark.parametrize("data", ["typical_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), crosscheck.statement(name), data_dir
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - set(QUERIES_WITH_SQL)))
def test_estimates_and_models_return_no_rows_and_preserve_schema_on_empty_input(
    spark, awkward_data, empty_data, name
):
    result_df = QUERIES[name](spark, empty_data)
    assert result_df.collect() == []
    assert result_df.dtypes == QUERIES[name](spark, awkward_data).dtypes
