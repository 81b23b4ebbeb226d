"""Check queries that have reference SQL against it, and against a Python reference where one exists."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from segue.queries import all_queries
from tests import plain_results
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    TIGHT_LIMITS,
    assert_matches_sql,
    sort_rows,
    get_executed_plan,
    settings,
)

QUERIES = all_queries()
STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}
CASES = {
    "plans for huge tables": list(STATEMENTS),
    "odd rows": list(STATEMENTS),
}
FORBIDDEN_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


def compare(spark, data_dir: str, name: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    plan = get_executed_plan(result_df)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
    arrow_table = result_df.toArrow()
    assert_matches_sql(arrow_table, STATEMENTS[name], data_dir)
    if reference_impl := getattr(plain_results, name, None):
        expected = [
            tuple(map(roughly, row)) for row in sort_rows(reference_impl(data_dir))
        ]
        assert sort_rows(row.values() for row in arrow_table.to_pylist()) == expected


def roughly(value: object) -> object:
    return pytest.approx(value) if isinstance(value, float) else value


@pytest.fixture(scope="module")
def comparisons(
    request, spark, odd_dir, sample_dir, tmp_path_factory
) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases in a thread pool, since queries on such small tables are latency-bound."""
    tight_limits_session = spark.newSession()
    inputs = {
        "plans for huge tables": (tight_limits_session, odd_dir),
        "odd rows": (spark, odd_dir),
        "full lists, shards and pool": (spark, sample_dir),
        "empty tables": (
            spark,
            write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True),
        ),
    }
    selected_cases = [
        (item.callspec.params["setting"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    thread_pool = ThreadPoolExecutor(8)
    with settings(tight_limits_session, TIGHT_LIMITS):
        yield {
            (setting, name): thread_pool.submit(compare, *inputs[setting], name)
            for setting, name in selected_cases
        }
        thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("setting", "name"), [(key, name) for key, names in CASES.items() for name in names]
)
def test_query_matches_reference_sql(comparisons, setting, name):
    comparisons[setting, name].result()
