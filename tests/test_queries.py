"""Compare each exact query with its SQL or brute-force reference on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from meterworks.queries import catalog, sql
from tests import brute_force
from tests.result_columns import RESULT_COLUMNS
from tests.support import assert_same_rows, run_sql

QUERIES = catalog()
BRUTE_FORCE_QUERIES = [name for name in QUERIES if hasattr(brute_force, name)]
# These have no single correct result; test_estimates, test_models and test_incidents check their guarantees.
INEXACT_QUERIES = [
    "account_usage_segments",
    "approx_active_servers",
    "approx_arrival_delays",
    "approx_frequent_identifiers",
    "findings_incident_grouping",
    "job_failure_risk",
    "log_template_mining",
]


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Yield a function that returns a query's columns and rows after validating its schema.

    The selected queries are submitted up front and run concurrently to use idle cores.
    """
    cases = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    selected_queries = dict.fromkeys(case.callspec.params["name"] for case in cases)

    def run_query(name: str, data_dir: str) -> tuple[list[str], list]:
        result_df = QUERIES[name](spark, data_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)) == " ".join(
            RESULT_COLUMNS[name].split()
        )
        return result_df.columns, result_df.collect()

    with ThreadPoolExecutor(4) as pool:

        @cache
        def submit_queries(data_dir: str) -> dict:
            return {
                name: pool.submit(run_query, name, data_dir)
                for name in selected_queries
            }

        yield lambda name, data_dir: submit_queries(data_dir)[name].result()


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_query_matches_reference_sql(result_of, data_dir, name):
    expected_columns, expected_rows = run_sql(data_dir, sql.build_statement(name))
    columns, rows = result_of(name, data_dir)
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_query_matches_brute_force(result_of, data_dir, name):
    assert_same_rows(result_of(name, data_dir)[1], getattr(brute_force, name)(data_dir))
