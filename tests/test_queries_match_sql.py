"""Tests that every query with reference SQL returns the same rows as DuckDB."""

import math
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from importlib import import_module

import pytest

from reelfit.plans import all_queries
from reelfit.session import BROADCAST_BYTES_KEY, temporary_settings
from tests.support import assert_same_rows, run_duckdb_query


def get_reference_sql(query):
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = [
    name for name, query in all_queries().items() if get_reference_sql(query)
]
MAX_CONCURRENT_QUERIES = 4


def compare(spark, name, folder):
    query = all_queries()[name]
    assert_same_rows(
        query(spark, folder), run_duckdb_query(folder, get_reference_sql(query))
    )


@pytest.fixture(params=QUERIES_WITH_SQL)
def check(request, spark):
    return partial(compare, spark, request.param)


@pytest.fixture(scope="module")
def check_ahead(spark):
    """Yield a function that checks one query and starts the next few checks in the background.

    Checks run concurrently because a single small query leaves most cores idle.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        submit_once = cache(partial(pool.submit, compare, spark))

        def submit_and_wait(name, folder):
            current_future, *_ = (
                submit_once(query_name, folder)
                for query_name in QUERIES_WITH_SQL[QUERIES_WITH_SQL.index(name) :][
                    : 3 * MAX_CONCURRENT_QUERIES
                ]
            )
            current_future.result()

        yield submit_and_wait


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_rows(check_ahead, name, odd_dir):
    check_ahead(name, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(check_ahead, name, small_dir):
    check_ahead(name, small_dir)


@pytest.mark.exhaustive
def test_matches_sql_with_salted_joins_and_split_groups(check, odd_dir, as_if_large):
    check(odd_dir)


@pytest.mark.exhaustive
def test_matches_sql_with_only_hot_items_broadcast(spark, check, small_dir):
    with temporary_settings(spark, {BROADCAST_BYTES_KEY: "70000"}):
        check(small_dir)


@pytest.mark.exhaustive
def test_matches_sql_with_aqe_and_ansi_mode_disabled(spark, check, odd_dir):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
    }
    with temporary_settings(spark, settings):
        check(odd_dir)


@pytest.mark.exhaustive
def test_matches_sql_on_empty_tables(check, empty_dir):
    check(empty_dir)


@pytest.mark.exhaustive
def test_matches_sql_without_rating_history(check, no_history_dir):
    check(no_history_dir)


@pytest.mark.exhaustive
def test_matches_sql_on_constant_ratings(check, constant_dir):
    check(constant_dir)


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    "folder", ["empty_dir", "no_history_dir", "constant_dir", "odd_dir"]
)
@pytest.mark.parametrize(
    "query", [q for q in all_queries().values() if not get_reference_sql(q)]
)
def test_queries_without_reference_sql_return_finite_values(
    spark, request, query, folder
):
    if folder == "odd_dir":
        request.getfixturevalue("as_if_large")
    rows = query(spark, request.getfixturevalue(folder)).collect()
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
