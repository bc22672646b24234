"""Tests that each query with a SQL specification matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from docketry.cli import get_named_queries
from docketry.specifications import load_specifications
from tests.comparison import assert_matches_sql
from tests.rows import get_physical_plan

QUERIES = get_named_queries()
SQL = load_specifications()

# Approximation, sampling, prediction and clustering queries are tested separately.
WITHOUT_SQL = {
    "approx_distinct_cases",
    "approx_hot_keys",
    "approx_resolution_percentiles",
    "forecast_monthly_charges",
    "offence_member_merges",
    "offence_spelling_clusters",
    "predict_case_outcome",
    "predict_resolution_days",
    "stratified_audit_sample",
    "stream_dimension_growth",
}


@pytest.fixture(scope="module")
def outcomes() -> dict:
    return {}


@pytest.fixture
def run_check(request, outcomes, name):
    """Return a function that runs a check against the query ``name``.

    These small jobs are mostly idle, so a test's first case checks all selected queries concurrently.
    """

    def run(check) -> None:
        test_func = request.function
        if test_func not in outcomes:
            callspecs = [
                item.callspec
                for item in request.session.items
                if item.function is test_func
            ]
            query_names = [callspec.params["name"] for callspec in callspecs]
            with ThreadPoolExecutor(max_workers=5) as pool:
                outcomes[test_func] = {
                    query_name: pool.submit(check, query_name)
                    for query_name in query_names
                }
        outcomes[test_func][name].result()

    return run


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_sample_tables(spark, small_tables, run_check):
    def check(name):
        result_df = QUERIES[name](spark, small_tables)
        plan = get_physical_plan(result_df)
        assert not any(
            operator in plan
            for operator in ("Cartesian", "NestedLoopJoin", "EvalPython")
        )
        assert_matches_sql(result_df, SQL[name], small_tables)

    run_check(check)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", SQL)
def test_large_data_code_paths_match_sql_on_edge_cases(
    spark, odd_tables, configure, run_check
):
    def check(name):
        assert_matches_sql(QUERIES[name](spark, odd_tables), SQL[name], odd_tables)

    configure("spark.sql.session.timeZone", "America/Sao_Paulo")
    run_check(check)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_tables, run_check):
    def check(name):
        result_df = QUERIES[name](spark, empty_tables)
        if name in SQL:
            assert_matches_sql(result_df, SQL[name], empty_tables)
        else:
            assert result_df.collect() == []

    run_check(check)
