"""Scaling tests for first-page search results on a large request log."""

from shelfscore.operators.author_index import AuthorIndex
from shelfscore.operators.request_log import request_first_page
from tests.scaling.searches import (
    BOOKS,
    MAX_ROWS_MOVED,
    catalog,
    requests,
    disable_text_broadcast,
)
from tests.support import assert_same_rows, collect_rows


@disable_text_broadcast
def test_first_page_shuffles_only_queried_ngrams(spark, movement):
    with movement() as metrics:
        actual = collect_rows(
            request_first_page(AuthorIndex(catalog(spark)), requests(spark))
        )
    assert_same_rows(
        actual, [(book, 1, str(book), 4.0, f"Title {book}") for book in range(BOOKS)]
    )
    assert metrics.rows < MAX_ROWS_MOVED
