"""Test that every query with reference SQL returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from termtide.plans import all_queries, get_reference_sql
from termtide.plans.loading import LOAD_DOCUMENTS_SQL, load_documents_offloaded
from tests.support import NO_BROADCAST, assert_same_table, data_dir, run_sql

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if get_reference_sql(query)
]


def run_selected_queries(request, session, input_dir):
    """Submit the queries of all selected tests that use the fixture. Small queries finish sooner run concurrently."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    selected_queries = [test.callspec.params["query"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(lambda fn: fn(session, input_dir).toArrow(), query)
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def results(request, spark):
    yield from run_selected_queries(request, spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    session = spark.newSession()
    for key, value in NO_BROADCAST.items():
        session.conf.set(key, value)
    yield from run_selected_queries(request, session, odd_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, query):
    assert_same_table(
        results[query].result(), run_sql(data_dir("sf0.001"), get_reference_sql(query))
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_cases_without_broadcasts(
    odd_results, odd_dir, query
):
    assert_same_table(
        odd_results[query].result(), run_sql(odd_dir, get_reference_sql(query))
    )


def test_offloaded_records_round_trip_through_payload_store(spark, odd_dir):
    loaded_table = load_documents_offloaded(spark, odd_dir).toArrow()
    assert_same_table(
        loaded_table.drop_columns("payload_key"), run_sql(odd_dir, LOAD_DOCUMENTS_SQL)
    )

    key_text_pairs = {
        (row["payload_key"], row["document"]["text"])
        for row in loaded_table.to_pylist()
    }
    assert all(key.startswith("documents/") for key, _ in key_text_pairs)
    assert len(dict(key_text_pairs)) == len(key_text_pairs)
