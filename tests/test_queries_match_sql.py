"""Tests that queries match their reference SQL, where defined, on sample, edge-case and empty tables."""

import pytest

from marketspark.queries.index import QUERIES
from tests.support import (
    assert_results_equal,
    get_reference_sql,
    run_cases_together,
    run_sql,
)

QUERIES_WITH_REFERENCE_SQL = [
    name for name, query in QUERIES.items() if get_reference_sql(query)
]


@pytest.fixture(scope="module")
def result_of(spark, folders, request):
    with run_cases_together(
        request, lambda name, data: QUERIES[name](spark, folders[data]).toArrow()
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(result_of, folders, name, data):
    assert_results_equal(
        result_of(name=name, data=data),
        run_sql(folders[data], get_reference_sql(QUERIES[name])),
    )
