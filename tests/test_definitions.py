"""Tests that each query with a SQL definition returns the same rows as that SQL run on DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from gridmart.queries.catalog import all_queries
from gridmart.queries.definitions import NAMES, get_definition
from tests.support.compare import assert_same_rows, run_sql
from tests.support.session import get_shared_tables_path


@pytest.fixture(scope="module")
def folders(odd_dir):
    return {"shared": get_shared_tables_path("sf0.01"), "odd": odd_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since each uses only one core at this data size."""

    def run_query(name, tables):
        return all_queries()[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(NAMES & all_queries().keys()))
@pytest.mark.parametrize("tables", ["shared", "odd"])
def test_query_matches_sql_definition(results, folders, name, tables):
    assert_same_rows(
        results[name, tables].result(), run_sql(get_definition(name), folders[tables])
    )
