"""Tests that each query with reference SQL matches DuckDB's result and avoids unscalable plan operators."""

import pytest

from riskflow.plans.catalog import all_queries, exact_statements
from tests.support import (
    SMALL_BLOCK_CONF,
    assert_same_rows,
    connect_duckdb,
    get_current_plan,
    prefetch_results,
    get_selected_cases,
)

QUERIES = all_queries()
STATEMENTS = exact_statements()
SETTINGS = {"data_dir": {}, "awkward_dir": SMALL_BLOCK_CONF}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def rows_and_plan(request, spark):
    data_dirs = {dataset: request.getfixturevalue(dataset) for dataset in SETTINGS}

    def run_query(tables, name):
        session = spark.newSession()
        for key, value in SETTINGS[tables].items():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, data_dirs[tables])
        return result_df.toArrow(), get_current_plan(result_df)

    yield from prefetch_results(
        run_query, get_selected_cases(request, "tables", "name")
    )


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", SETTINGS)
def test_query(request, rows_and_plan, tables, name):
    with connect_duckdb(request.getfixturevalue(tables)) as conn:
        expected = conn.sql(STATEMENTS[name]).to_arrow_table()
    actual, plan = rows_and_plan(tables, name)
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
