"""Tests that each query with an equivalent SQL statement returns exactly the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from corpusmill.plans import (
    documents,
    embeddings,
    plots,
    releases,
    reviews,
    sql,
    topics,
)
from corpusmill.plans.catalog import all_queries
from tests.support import assert_equals_sql

QUERIES_WITH_SQL = [
    query for name, query in all_queries().items() if sql.has_statement(name)
]

# Together, these cover every code path where table size determines the join or row-numbering strategy.
SIZE_DEPENDENT_QUERIES = [
    documents.text_vectorizing_job,
    embeddings.similarity_spearman,
    embeddings.subword_vectors,
    plots.clean_letters_only,
    plots.detect_key_phrases,
    releases.detect_events,
    releases.release_doclines_scan,
    reviews.filter_tokens,
    reviews.score_reviews,
    topics.infer_topics,
]


def compare(spark, query, tables):
    assert assert_equals_sql(query(spark, tables), query.__name__, tables) > 0


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_tables):
    """Run the selected comparisons concurrently, since query planning dominates the runtime on tiny tables."""
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(compare, spark, query, awkward_tables)
            for query in queries
        }


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_rows(comparisons, query):
    comparisons[query].result()


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_when_tables_exceed_memory_thresholds(
    spark, awkward_tables, query
):
    compare(spark, query, awkward_tables)
