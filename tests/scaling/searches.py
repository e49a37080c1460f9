"""Synthetic catalog with long author strings, and a request log with one author search per book."""

import random
from string import ascii_lowercase
from unittest import mock

from shelfscore.operators import author_index
from shelfscore.sources.tables import SEARCH_REQUESTS
from tests.support import CATALOG_SCHEMA, utc_time, make_df

BOOKS = 1200
# Each author string has hundreds of n-grams, so shuffling or materializing all of them far exceeds this limit.
MAX_ROWS_MOVED = 60 * BOOKS

disable_text_broadcast = mock.patch.object(author_index, "MAX_BROADCAST_BYTES", 0)


def _random_names(book):
    rng = random.Random(book)
    return [
        "".join(rng.choices(ascii_lowercase, k=length)) for length in (7, 11, 15, 30)
    ]


def catalog(spark):
    books = [
        (str(book), 4.0, 1, f"Title {book}", ", ".join(_random_names(book)), 2000)
        for book in range(BOOKS)
    ]
    return make_df(spark, books, CATALOG_SCHEMA)


def requests(spark):
    rows = [
        (
            book,
            utc_time(),
            book % 7,
            "get_book",
            None,
            _random_names(book)[book % 4],
            None,
            None,
        )
        for book in range(BOOKS)
    ]
    return make_df(spark, rows, SEARCH_REQUESTS.schema)
