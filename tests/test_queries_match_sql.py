"""Compare each query with its reference SQL, where one exists, on sample, edge-case and empty tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from quaydesk.queries.catalog import get_default_queries
from tests.comparing import assert_results_equal, run_sql
from tests.running import scattering, started_together


def _queries_with_reference_sql():
    for name, query in get_default_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        if find_spec(sql_module_name) and (
            sql := getattr(import_module(sql_module_name), name.upper(), None)
        ):
            yield pytest.param(query, sql, id=name)


pytestmark = pytest.mark.parametrize(
    ("query", "sql"), list(_queries_with_reference_sql())
)


def _selected_queries(request):
    return [
        item.callspec.params["query"]
        for item in request.session.items
        if item.cls is request.cls
    ]


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, sample_dir):
        with started_together(_selected_queries(request), spark, sample_dir) as futures:
            yield futures

    def test_query_matches_sql(self, results, sample_dir, query, sql):
        assert_results_equal(results[query].result(), run_sql(sql, sample_dir))


class TestOnAwkwardTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, awkward_dir):
        with scattering(spark), started_together(
            _selected_queries(request), spark, awkward_dir
        ) as futures:
            yield futures

    def test_query_matches_sql(self, results, awkward_dir, query, sql):
        expected = run_sql(sql, awkward_dir)
        assert expected.num_rows > 0
        assert_results_equal(results[query].result(), expected)


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, empty_dir):
        with started_together(_selected_queries(request), spark, empty_dir) as futures:
            yield futures

    def test_query_matches_sql(self, results, empty_dir, query, sql):
        assert_results_equal(results[query].result(), run_sql(sql, empty_dir))
