"""Check reports against hand-calculated results on small synthetic datasets."""

from datetime import date

import pytest

from shelfscore.queries.index import REPORTS
from shelfscore.sources.tables import ALL_TABLES
from tests.support import assert_same_rows, utc_time, write_table


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **rows_by_table):
        for table in ALL_TABLES:
            write_table(
                table, rows_by_table.get(table.name, []), table.path_in(tmp_path)
            )
        return REPORTS[name](spark, str(tmp_path))

    return run_report


def _make_ratings(*votes):
    return [
        (i, book, reader, stars, timestamp, timestamp)
        for i, (book, reader, stars, timestamp) in enumerate(votes)
    ]


def _make_requests(*search_params):
    return [
        (i, utc_time(), None, "get_book", *params)
        for i, params in enumerate(search_params)
    ]


# Record 2 is a no-op update, and record 3 arrives out of order, after the newer record 4.
RECORD_VERSIONS = [
    (1, "a", "Salt", "Ana", "2004", utc_time(days=1)),
    (2, "a", "Salt", "Ana", "2004", utc_time(days=2)),
    (4, "a", "Salt", None, "2004", utc_time(days=3)),
    (3, "a", "Stale", "Ana", "2004", utc_time(days=4)),
]
# Resulting catalog (average rating, year): a (4.5, 2004), b (3.0, 2009) and c (4.0, -5).
THREE_BOOKS = {
    "ratings": _make_ratings(
        ("a", 1, 4, utc_time()),
        ("a", 2, 5, utc_time()),
        ("b", 1, 3, utc_time()),
        ("c", 1, 4, utc_time()),
    ),
    "book_records": [
        (1, "a", "A", "Ana Ruiz, Bo Lin", "2004", utc_time()),
        (2, "b", "B", "Bo Lin", "2009", utc_time()),
        (3, "c", "C", "Bo Lim", "-5", utc_time()),
    ],
}


def test_book_record_history(report):
    assert_same_rows(
        report("book_record_history", book_records=RECORD_VERSIONS),
        [
            ("a", 1, 1, "Salt", "Ana", "2004", utc_time(days=1), utc_time(days=3)),
            ("a", 2, 4, "Salt", None, "2004", utc_time(days=3), None),
        ],
    )


def test_ratings_with_record_as_of(report):
    ratings = _make_ratings(
        ("a", 1, 1, utc_time()),
        ("a", 1, 2, utc_time(days=2)),
        ("a", 1, 3, utc_time(days=5)),
        (None, 1, 4, utc_time(days=5)),
    )
    assert_same_rows(
        report(
            "ratings_with_record_as_of",
            ratings=ratings * 2,
            book_records=RECORD_VERSIONS,
        ),
        [
            (0, "a", 1, None, None, None, None),
            (1, "a", 2, 2, "Salt", "Ana", "2004"),
            (2, "a", 3, 4, "Salt", None, "2004"),
            (3, None, 4, None, None, None, None),
        ],
    )


def test_book_bundles(report):
    liked_books = ["abc"] * 15 + ["abd"] * 14 + ["e"]
    ratings = _make_ratings(
        *(
            (book, reader, 4, utc_time())
            for reader, books in enumerate(liked_books)
            for book in books
        )
    )
    assert_same_rows(
        report("book_bundles", ratings=ratings),
        [("a", "b", "c", 15, 15 * 30 * 30 / (29 * 29 * 15))],
    )


def test_book_search_exposure(report):
    by_author = (None, "BO LIN", None, None)
    by_year = ("2.004", None, None, None)
    by_rating = (None, "", "4", None)
    requests = _make_requests(
        by_author, by_author, by_year, by_rating, (None, "bo", "9", None)
    )
    exposure_df = report(
        "book_search_exposure", search_requests=requests, **THREE_BOOKS
    )
    assert_same_rows(exposure_df, [("a", 4, 2), ("b", 2, 2), ("c", 1, 0)])


def test_search_facets(report):
    searches = [(1, None, "bo li", None, None), (2, "1999", None, None, None)]
    assert_same_rows(
        report("search_facets", saved_searches=searches, **THREE_BOOKS),
        [
            (1, "all", 0, 3),
            (1, "decade", 2000, 2),
            (1, "decade", -10, 1),
            (1, "stars", 4, 2),
            (1, "stars", 3, 1),
        ],
    )


def test_suggest_authors(report):
    search_terms = ["Bo Lix", " bo lix", "bo limb", "naa ruiz", "zed", "ruiz"]
    requests = _make_requests(*((None, term, None, None) for term in search_terms))
    assert_same_rows(
        report("suggest_authors", search_requests=requests, **THREE_BOOKS),
        [
            ("bo lix", 2, "bo lin", 1),
            ("bo limb", 1, "bo lim", 1),
            ("naa ruiz", 1, "ana ruiz", 2),
            ("zed", 1, None, None),
        ],
    )


def test_trending_books(report):
    first_week = [
        (book, 1, 3, utc_time(days=7, microseconds=-1))
        for book in ["3", "10", "7", "7"]
    ]
    second_week = [(book, 1, 3, utc_time(days=7)) for book in ["3", "3", "7", "7"]]
    week1_start = date(2024, 1, 1)
    week2_start = date(2024, 1, 8)
    assert_same_rows(
        report("trending_books", ratings=_make_ratings(*first_week, *second_week)),
        [
            (week1_start, 1, "7", 2, 0),
            (week1_start, 2, "10", 1, 0),
            (week1_start, 3, "3", 1, 0),
            (week2_start, 1, "3", 2, 1),
        ],
    )
