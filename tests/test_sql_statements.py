"""Test that each query matches its reference SQL statement, where one exists."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tastemill import queries
from tastemill.session import configured
from tests.support import TINY_LIMITS, assert_matches_sql, data_dir

QUERIES = queries.catalog()


def statement_of(name: str) -> str | None:
    sql_module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(sql_module), name.upper(), None)
        if find_spec(sql_module)
        else None
    )


@pytest.fixture(scope="module", params=["sample", "awkward"])
def comparisons(request, spark, awkward_dir) -> dict[str, Future]:
    """Run the selected comparisons concurrently, since each one alone leaves most cores idle."""
    input_dir, limits = (
        (data_dir("sf0.01"), {})
        if request.param == "sample"
        else (awkward_dir, TINY_LIMITS)
    )
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        case["name"] for case in selected_cases if case["comparisons"] == request.param
    ]

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, input_dir), statement_of(name), input_dir
        )

    with configured(spark, limits), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", list(filter(statement_of, QUERIES)))
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
