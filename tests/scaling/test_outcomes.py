"""Scaling tests for request outcomes on a large request log."""

from shelfscore.operators.author_index import AuthorIndex
from shelfscore.operators.request_log import request_outcomes
from tests.scaling import shared_names
from tests.scaling.searches import (
    BOOKS,
    MAX_ROWS_MOVED,
    catalog,
    requests,
    disable_text_broadcast,
)
from tests.support import assert_same_rows, collect_rows


@disable_text_broadcast
def test_outcomes_shuffle_only_queried_ngrams(spark, movement):
    with movement() as metrics:
        outcomes = request_outcomes(AuthorIndex(catalog(spark)), requests(spark))
        actual = collect_rows(outcomes.select("request_id", "status", "match_count"))
    assert_same_rows(actual, [(book, "ok", 1) for book in range(BOOKS)])
    assert metrics.rows < MAX_ROWS_MOVED


def test_outcomes_do_not_shuffle_book_query_pairs(spark, movement):
    with movement() as metrics:
        outcomes = request_outcomes(
            AuthorIndex(shared_names.catalog(spark)), shared_names.requests(spark)
        )
        actual = collect_rows(outcomes.select("request_id", "status", "match_count"))
    request_ids = range(2 * len(shared_names.FRAGMENTS))
    assert_same_rows(
        actual,
        [
            (request_id, "ok", shared_names.BOOKS // (1 + request_id % 2))
            for request_id in request_ids
        ],
    )
    assert metrics.rows < shared_names.MAX_ROWS_MOVED
