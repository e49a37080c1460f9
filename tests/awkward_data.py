"""Generate a small synthetic data folder covering the edge cases that the schemas allow.

Every nullable column has nulls, and values include ties and boundary cases. The data is skewed: one book,
one user, one author string, one search and one group of duplicates each make up a large share of their
table. The malformed lines are intentional.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from shelfscore.sources import tables
from tests.support import utc_time, write_table

BOOKS = ["7", "007", '"7"', "", " 7", "10", "3", "é", *map(str, range(100, 132))]
NAMES = [
    *(
        "John Alder",
        "john  alder",
        "Jon Alder",
        "J. Alder",
        "Johna Alder",
        "ohn Alder",
        "Mary Johnson",
    ),
    *(
        "Inés García",
        "Ine\u0301s García",
        "Ines García",
        "Иван Ольха",
        "Иван Олха",
        "ナキク・シソ",
        "a",
        "b",
        "ab",
    ),
    *(
        "📚 Club",
        "📕 Club",
        "O'Neil (ed.)",
        "100% Anon",
        "The Committee " + "for Long Names " * 12,
    ),
]
YEARS = [
    "2004",
    "2004",
    "2004",
    " 1999\xa0",
    "+2011",
    "02004",
    "-5",
    "0",
    "2004.9",
    "",
    "n.d.",
    "2147483648",
    None,
]
YEAR_ARGUMENTS = ["2004", "2.004", "1,999", " 2011 ", "-5", "0", "2004.0", "200x", ""]
RATING_BOUNDS = [
    "0",
    "5",
    "3",
    "4",
    "3,5",
    "4.",
    ".5",
    "4e0",
    "3.333",
    "3.67",
    "-0",
    "5.01",
    "nan",
    "-inf",
    "4d",
    "",
]
# Arrival times around both delivery cutoffs, a month boundary and a week boundary.
TIMESTAMPS = [
    utc_time(days=day, microseconds=offset)
    for day in (-40, -1, 0, 7, 31, 182, 274, 300)
    for offset in (-1, 0, 1_800_000_000)
]


def _maybe_null(rng: random.Random, value: object, null_rate: float = 0.05) -> object:
    return None if rng.random() < null_rate else value


def _skewed_choice(rng: random.Random, hot_value: object, other_values: list) -> object:
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _random_authors(rng: random.Random) -> str:
    names = rng.choices(NAMES + ["", "\u3000"], k=rng.choice([1, 1, 1, 1, 2, 3]))
    return _skewed_choice(
        rng, "John Alder", [rng.choice([",", ", ", " ,\t"]).join(names)]
    )


def _random_title(rng: random.Random) -> str | None:
    return _maybe_null(
        rng,
        _skewed_choice(
            rng,
            "Salt",
            [" SALT\u3000", "Two  Rivers", "two rivers", "", " ", 'A "B" \\ 📚'],
        ),
    )


def _random_arguments(rng: random.Random) -> tuple:
    name = rng.choice(NAMES)
    start = rng.randrange(len(name))
    variants = [
        name,
        name.upper(),
        name[start : start + rng.randint(1, 30)],
        name[:start] + "q" + name[start + 1 :],
    ]
    author = _skewed_choice(
        rng,
        " John",
        [*variants, *variants[2:], rng.choice(["", "\xa0", "%", ".*", "x" * 300])],
    )
    values = (
        rng.choice(YEAR_ARGUMENTS),
        author,
        rng.choice(RATING_BOUNDS),
        rng.choice(RATING_BOUNDS),
    )
    return tuple(
        _maybe_null(rng, value, null_rate)
        for value, null_rate in zip(values, (0.7, 0.25, 0.7, 0.7))
    )


def _generate_ratings(rng: random.Random) -> list[tuple]:
    delays = [timedelta(0)] * 12 + [
        timedelta(hours=h, microseconds=us) for h in (-48, 48) for us in (-1, 0, 1)
    ]
    random_ratings = [
        (
            _maybe_null(rng, _skewed_choice(rng, "7", [*BOOKS[:-3], "orphan"])),
            _maybe_null(rng, _skewed_choice(rng, 2**40, list(range(-2, 28)))),
            _maybe_null(rng, rng.choice([1, 2, 3, 4, 4, 5, 5, 5, 0, -1, 10])),
        )
        for _ in range(1100)
    ]
    dense_ratings = [
        (book, user_id, 5)
        for user_id in range(30, 50)
        for book in BOOKS[8:20]
        if rng.random() < 0.93
    ]
    edge_cases = [
        (BOOKS[-3], 1, 2**31 - 1),
        (BOOKS[-3], 2, 2**31 - 1),
        (BOOKS[-2], 1, -3),
        (BOOKS[-1], 1, None),
    ]
    rows = []
    for rating_id, values in zip(
        rng.sample(range(-100, 2**33), 1500),
        random_ratings + dense_ratings + edge_cases,
    ):
        received_at = rng.choice(TIMESTAMPS)
        rows.append(
            (
                rating_id,
                *values,
                _maybe_null(rng, received_at - rng.choice(delays)),
                received_at,
            )
        )
    return (
        rows
        + rng.choices(rows, k=50)
        + [(2**34, "3", 5, 4, utc_time(), utc_time())] * 500
    )


def _generate_book_records(rng: random.Random) -> list[tuple]:
    books = [_maybe_null(rng, _skewed_choice(rng, "7", BOOKS[:-3])) for _ in range(150)]
    rows = [
        (
            record_id,
            book,
            _random_title(rng),
            _maybe_null(rng, _random_authors(rng)),
            rng.choice(YEARS),
            rng.choice(TIMESTAMPS),
        )
        for record_id, book in zip(rng.sample(range(2**33), len(books)), books)
    ]
    return rows + [
        (2**34 + n, book, "Edge", "Mary Johnson", "2004", utc_time())
        for n, book in enumerate(BOOKS[-3:])
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    routes = [
        "book_by_rating",
        "book_by_author",
        "book_by_year",
        "get_book",
        "get_book",
        "get_book",
        "other",
    ]
    return [
        (
            request_id,
            rng.choice(TIMESTAMPS)
            - timedelta(minutes=rng.choice([0, 0, 10, 30, 60, 61, 200])),
            _maybe_null(rng, _skewed_choice(rng, 2**40, list(range(8))), 0.2),
            rng.choice(routes),
            *_random_arguments(rng),
        )
        for request_id in rng.sample(range(2**33), 1200)
    ]


def _generate_rating_lines(rng: random.Random) -> list[str]:
    templates = [
        *['{{"item_id": {0}, "user_id": 1, "rating": {1}}}'] * 8,
        '{{"a":\xa0{0} ,"b":1,"c":\t+0{1}}}}}',
        '{{"user_id": 7, "item_id": {0}, "rating": {1}}}',
        '{{"item_id": {0}, "user_id": "app:1", "rating": {1}}}',
        '{{"item_id": {0}, "user_id": 1, "rating": {1}.0}}',
        '{{"item_id": {0}, "rating": {1}}}',
        "",
    ]
    return [
        rng.choice(templates).format(
            _skewed_choice(rng, "7", BOOKS), rng.choice([2, 3, 4, 4, 5, 5, 6])
        )
        for _ in range(700)
    ]


def _generate_metadata_lines(rng: random.Random) -> list[str]:
    lines = []
    for _ in range(150):
        fields = {
            "item_id": _maybe_null(
                rng, _skewed_choice(rng, 7, [*BOOKS[:8], *range(100, 130), 7.5, True])
            ),
            "title": rng.choice([_random_title(rng)] * 5 + [12]),
            "authors": rng.choice([_random_authors(rng)] * 8 + [None, ["a"]]),
            "year": rng.choice([*YEARS, 2004, 2004, 2004, 2004.9, -0.5, 2**31, False]),
            "edition": {"year": 1, "title": "Reprint"},
        }
        line = json.dumps(
            dict(rng.sample(list(fields.items()), 5)), ensure_ascii=rng.random() < 0.5
        )
        lines.append(
            rng.choice(
                [line] * 20
                + [line[:-5], line + line, f"[{line}]", line.replace('"', "'"), ""]
            )
        )
    return lines


def write_data_folder(folder: Path) -> str:
    """Write all six tables, each as several files, and return the data folder."""
    rng = random.Random(7)
    rows_by_table = {
        tables.RATINGS: _generate_ratings(rng),
        tables.BOOK_RECORDS: _generate_book_records(rng),
        tables.SEARCH_REQUESTS: _generate_requests(rng),
        tables.SAVED_SEARCHES: [(3 * i, *_random_arguments(rng)) for i in range(80)],
        tables.RATING_LINES: [
            (3 * i, line) for i, line in enumerate(_generate_rating_lines(rng))
        ],
        tables.METADATA_LINES: [
            (3 * i, line) for i, line in enumerate(_generate_metadata_lines(rng))
        ],
    }
    for table, rows in rows_by_table.items():
        rng.shuffle(rows)
        for part in range(3):
            write_table(table, rows[part::3], table.path_in(str(folder)))
    return str(folder)
