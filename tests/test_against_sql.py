"""Check that every query with reference SQL returns the same result as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from retail_marts.catalog import QUERIES
from retail_marts.crosscheck import get_reference_sql
from tests.support import assert_rows_equal, connect_duckdb, physical_plan, rows

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
UNSCALABLE_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"]


class QueryResult(NamedTuple):
    folder: str
    columns: list[str]
    plan: str
    rows: list[tuple]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since one query on tiny tables leaves cores idle."""

    def run_query(name: str, folder: str) -> QueryResult:
        df = QUERIES[name](spark, folder)
        return QueryResult(folder, df.columns, physical_plan(df), rows(df))

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_query, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["small_shop", "odd_shop", "empty_shop"])
def test_query_matches_reference_sql(outcomes, tables, name):
    actual = outcomes[name, tables].result()
    expected = connect_duckdb(actual.folder).execute(get_reference_sql(QUERIES[name]))

    assert actual.columns == [column[0] for column in expected.description]
    assert_rows_equal(actual.rows, expected.fetchall())
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in actual.plan
    ]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("tables", ["empty_shop"])
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    outcomes, tables, name
):
    assert outcomes[name, tables].result().rows == []


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_for_edge_case_dataset(odd_shop, name):
    assert connect_duckdb(odd_shop).execute(get_reference_sql(QUERIES[name])).fetchall()
