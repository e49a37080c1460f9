"""Synthetic catalog where all books share an author name, and a request log that searches for its every substring."""

from shelfscore.sources.tables import SEARCH_REQUESTS
from tests.support import CATALOG_SCHEMA, utc_time, make_df

BOOKS = 600
_NAME = "quenby-walthorp-fitzcravendom"
FRAGMENTS = sorted(
    {_NAME[start:end] for end in range(len(_NAME) + 1) for start in range(end)}
)
# Every book matches every substring, so shuffling or materializing the matches even once far exceeds this limit.
MAX_ROWS_MOVED = BOOKS * len(FRAGMENTS) // 4


def catalog(spark):
    """Build a catalog where even IDs have year 2000 and rating 3, and odd IDs have year 2001 and rating 4."""
    books = [
        (str(book), 3.0 + book % 2, 1, None, f"{_NAME}, {book}", 2000 + book % 2)
        for book in range(BOOKS)
    ]
    return make_df(spark, books, CATALOG_SCHEMA)


def requests(spark):
    """Build two requests per substring: even request IDs match all books, odd ones match only odd book IDs."""
    odd_book_filters = [("2001", None), (None, "3.5")]
    searches = [
        (text, *filters)
        for n, text in enumerate(FRAGMENTS)
        for filters in ((None, None), odd_book_filters[n % 2])
    ]
    rows = [
        (n, utc_time(), n % 7, "get_book", year, text, min_rating, None)
        for n, (text, year, min_rating) in enumerate(searches)
    ]
    return make_df(spark, rows, SEARCH_REQUESTS.schema)
