"""Scaling tests for per-book search exposure on a large request log."""

from shelfscore.operators.author_index import AuthorIndex
from shelfscore.operators.request_log import book_search_exposure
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
def test_exposure_includes_unmatched_books_without_shuffling_their_ngrams(
    spark, movement
):
    with movement() as metrics:
        actual = collect_rows(
            book_search_exposure(
                AuthorIndex(catalog(spark)),
                requests(spark).filter("request_id % 3 = 0"),
            )
        )
    assert_same_rows(
        actual, [(str(book), *[int(book % 3 == 0)] * 2) for book in range(BOOKS)]
    )
    assert metrics.rows < MAX_ROWS_MOVED


def test_exposure_does_not_shuffle_book_query_pairs(spark, movement):
    with movement() as metrics:
        actual = collect_rows(
            book_search_exposure(
                AuthorIndex(shared_names.catalog(spark)), shared_names.requests(spark)
            )
        )
    query_count = len(shared_names.FRAGMENTS)
    assert_same_rows(
        actual,
        [
            (str(book), *[query_count * (1 + book % 2)] * 2)
            for book in range(shared_names.BOOKS)
        ],
    )
    assert metrics.rows < shared_names.MAX_ROWS_MOVED
