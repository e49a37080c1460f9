"""Scaling tests for the traffic report on a large request log."""

from shelfscore.operators.author_index import AuthorIndex
from shelfscore.operators.request_log import request_outcomes, request_traffic
from tests.scaling import shared_names
from tests.scaling.searches import (
    BOOKS,
    MAX_ROWS_MOVED,
    catalog,
    requests,
    disable_text_broadcast,
)
from tests.support import assert_same_rows, utc_time, collect_rows


@disable_text_broadcast
def test_traffic_shuffles_only_queried_ngrams(spark, movement):
    with movement() as metrics:
        actual = collect_rows(
            request_traffic(
                request_outcomes(AuthorIndex(catalog(spark)), requests(spark))
            )
        )
    assert_same_rows(
        actual, [(utc_time().date(), "get_book", BOOKS, 7, BOOKS, 0, 0, BOOKS)]
    )
    assert metrics.rows < MAX_ROWS_MOVED


def test_traffic_does_not_shuffle_book_query_pairs(spark, movement):
    with movement() as metrics:
        outcomes = request_outcomes(
            AuthorIndex(shared_names.catalog(spark)), shared_names.requests(spark)
        )
        actual = collect_rows(request_traffic(outcomes))
    request_count = 2 * len(shared_names.FRAGMENTS)
    assert_same_rows(
        actual,
        [
            (
                utc_time().date(),
                "get_book",
                request_count,
                7,
                request_count,
                0,
                0,
                request_count * shared_names.BOOKS * 3 // 4,
            )
        ],
    )
    assert metrics.rows < shared_names.MAX_ROWS_MOVED
