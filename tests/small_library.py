"""Test data for ten synthetic books, with a hand-computed expected catalog."""

METADATA_LINES = [
    '{"item_id": 1, "title": "Harbor Lights", "authors": "Jonas Everly", "year": 2011}',
    '{"item_id": 2, "title": "Salt: A Diary", "authors": "John Alder", "year": 2004, "lang": "en"}',
    '{"item_id": "3", "title": "Two Rivers", "authors": "Mary Johnson, Ana Ruiz", "year": "2004"}',
    '{"item_id": 4, "title": "Early \\"Frost\\" \\\\ 📚", "authors": "JOHN ALDER", "year": 1999}',
    '{"item_id": 5, "title": "La Orilla", "authors": "Inés GARCÍA", "year": 2004}',
    '{"item_id": 6, "title": "Unsigned", "authors": "", "year": 2004}',
    '{"item_id": 7, "title": "First Draft", "authors": "Old Name", "year": 2004}',
    '{"item_id": 7, "title": "Final Draft", "authors": "Lee Park", "year": 2011}',
    '{"item_id": 8, "title": "One Reader", "authors": "John Alder", "year": 2004}',
    '{"item_id": 9, "title": "Never Rated", "authors": "Nobody", "year": ""}',
    '{"item_id": 10, "title": null, "authors": " Lee Park", "year": 1999}',
]

# Rating histogram per book: {item_id: {stars: count}}.
STAR_COUNTS = {
    1: {5: 2, 4: 1},
    2: {4: 3, 3: 2},
    3: {4: 1, 3: 1},
    4: {5: 1, 4: 7},
    5: {5: 3, 4: 7},
    6: {3: 27, 2: 13},
    7: {3: 9, 2: 31},
    8: {5: 1},
    10: {4: 1, 3: 1},
}

RATING_LINES = [
    f'{{"item_id": {book}, "user_id": {reader}, "rating": {stars}}}'
    for book, counts in STAR_COUNTS.items()
    for stars, count in counts.items()
    for reader in range(count)
]

# Sorted by average rating, descending.
CATALOG = [
    ("8", 5.0, 1, "One Reader", "john alder", 2004),
    ("1", 4.67, 3, "Harbor Lights", "jonas everly", 2011),
    ("5", 4.3, 10, "La Orilla", "inés garcía", 2004),
    ("4", 4.12, 8, 'Early "Frost" \\ 📚', "john alder", 1999),
    ("2", 3.6, 5, "Salt: A Diary", "john alder", 2004),
    ("10", 3.5, 2, None, " lee park", 1999),
    ("3", 3.5, 2, "Two Rivers", "mary johnson, ana ruiz", 2004),
    ("6", 2.67, 40, "Unsigned", "", 2004),
    ("7", 2.23, 40, "Final Draft", "lee park", 2011),
]
