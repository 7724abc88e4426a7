"""Tests for built-in queries on edge-case data: those without DuckDB reference SQL must return unique keys."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from costmill.model import FACTORY_MONTH, PRODUCT_MONTH
from costmill.plans import get_builtin_queries

QUERIES = get_builtin_queries()

# Key columns of queries that cannot be expressed in SQL. Other modules test their logic on hand-built rows.
KEYS = {
    "learn_question_conditions": ["case_id"],
    "learn_unsupported_questions": ["case_id"],
    "propose_metric_synonyms": ["term", "metric"],
    "publish_monthly_reports": FACTORY_MONTH,
    "questions_to_conditions": ["log_id"],
    "report_data_needs": [*PRODUCT_MONTH, "need"],
    "unsupported_question_topics": ["reason", "topic"],
    "withdraw_alerts": PRODUCT_MONTH,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since each spends most of its time waiting on tables this small."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda query=QUERIES[name]: query(spark, data_dir).toArrow())
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", KEYS)
def test_query_has_one_row_per_key(name, results):
    result = results[name].result()
    assert 0 < result.num_rows == result.group_by(KEYS[name]).aggregate([]).num_rows
