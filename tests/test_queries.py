"""Compare catalog queries with their SQL definitions on sample, edge-case and empty tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from pagetide.plans.catalog import QUERIES
from pagetide.plans.definitions import list_defined_queries, load_sql_definition
from pagetide.workspace import materialize
from tests.comparing import assert_same_rows, collect_dicts, run_sql
from tests.watching import watched

UNWANTED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize("name", list_defined_queries())
def test_sample_tables(spark, sample_dir, name):
    with watched(spark) as metrics:
        result = collect_dicts(QUERIES[name](spark, sample_dir))
    expected = run_sql(load_sql_definition(name), sample_dir)
    assert expected
    assert_same_rows(result, expected)
    assert not [
        op for op in UNWANTED_OPERATORS if any(op in plan for plan in metrics.plans)
    ]


def test_plans_of_materialized_tables_are_captured(spark):
    with watched(spark) as metrics:
        collect_dicts(
            materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
        )
    assert any("BroadcastNestedLoopJoin" in plan for plan in metrics.plans)


@pytest.mark.parametrize("name", list_defined_queries())
def test_edge_case_tables_without_broadcasts(spark, odd_dir, as_if_large, name):
    expected = run_sql(load_sql_definition(name), odd_dir)
    assert expected
    assert_same_rows(collect_dicts(QUERIES[name](spark, odd_dir)), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    expected = (
        run_sql(load_sql_definition(name), empty_dir)
        if name in list_defined_queries()
        else []
    )
    assert_same_rows(collect_dicts(QUERIES[name](spark, empty_dir)), expected)


def test_readme_documents_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert not [
        name
        for name, query in QUERIES.items()
        if f"`{name}`: {query.__doc__}" not in readme
    ]
