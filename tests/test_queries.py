"""Check each built-in query's physical plan and compare its result with the DuckDB reference, if there is one."""

import importlib
import importlib.util

import pytest

from forecourt.cli import discover_queries
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES = discover_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def run_and_verify_query(spark, name: str, data_dir: str) -> None:
    result = QUERIES[name](spark, data_dir)
    plan = get_physical_plan(result)
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in plan
    if sql := get_reference_sql(name):
        assert_matches_sql(result, sql, data_dir)
    else:
        result.collect()


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_edge_case_tables(spark, awkward_dir, name):
    run_and_verify_query(spark, name, awkward_dir)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", QUERIES)
def test_query_on_sample_tables_without_broadcasts(
    spark, sample_dir, no_broadcast, name
):
    run_and_verify_query(spark, name, sample_dir)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_dir, name):
    run_and_verify_query(spark, name, empty_dir)
