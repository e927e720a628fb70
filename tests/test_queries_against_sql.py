"""Check named queries against their DuckDB reference SQL on sample and edge-case tables, and test empty input."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from sensorlake.queries import named_queries
from tests.support import (
    assert_same_rows,
    run_sql,
    collect_sorted_tuples,
    collect_tuples,
)


def get_reference_sql(query):
    """Return the SQL constant named after the query from its sibling ``_sql`` module, or None if absent."""
    module_name = f"{query.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query.__name__.upper(), None
    )


QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
COLUMN_PROFILE_QUERIES = ("device_null_profile", "fusion_missing_report")


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently and yield their futures, since each query uses only one core at this size."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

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


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_result_matches_reference_sql(results, folders, name, tables):
    expected = run_sql(folders[tables], get_reference_sql(QUERIES[name]))
    actual = results[name, tables].result()
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows_or_zero_counts(results, name, tables):
    actual = results[name, tables].result()
    if name in COLUMN_PROFILE_QUERIES:
        assert set(collect_sorted_tuples(actual, "total_rows", "missing_pct")) == {
            (0, None)
        }
    else:
        assert actual.num_rows == 0
