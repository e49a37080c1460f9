"""Scaling tests for book bundles, using synthetic readers who each like many books."""

import uuid
from itertools import combinations

from shelfscore.operators.affinity import book_bundles
from tests.support import assert_same_rows, make_df, collect_rows

SCHEMA = "user_id bigint, item_id string, rating int"


def test_does_not_shuffle_readers_per_candidate_bundle(spark, movement):
    books = [f"{i:02}" for i in range(40)]
    reader_count = 60
    rows = [(reader, book, 5) for reader in range(reader_count) for book in books]
    with movement() as metrics:
        actual = collect_rows(book_bundles(make_df(spark, rows, SCHEMA)))
    assert_same_rows(
        actual, [(*triple, reader_count, 1.0) for triple in combinations(books, 3)]
    )
    assert metrics.rows < reader_count * len(actual)


def test_infrequent_pairs_are_shuffled_without_item_ids(spark, movement):
    # Each reader likes one row, column or diagonal of a grid of books, so any two books share at most one reader.
    grid = {
        (a, b): uuid.uuid5(uuid.NAMESPACE_OID, f"{a} {b}").hex
        for a in range(50)
        for b in range(50)
    }
    rows = [
        (reader, book, 5)
        for (a, b), book in grid.items()
        for reader in (a, 50 + b, 100 + (a + b) % 50)
    ]
    with movement() as metrics:
        assert book_bundles(make_df(spark, rows, SCHEMA), min_readers=2).isEmpty()
    pair_count = 150 * 50 * 49 // 2
    assert metrics.shuffled_bytes < 20 * pair_count
