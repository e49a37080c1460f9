"""Scaling tests for book similarity with readers who each like many books."""

from itertools import permutations

from shelfscore.operators.affinity import similar_books
from tests.support import assert_same_rows, make_df, collect_rows


def test_pairs_with_too_few_readers_are_never_shuffled(spark, movement):
    # Each reader likes one row, column or diagonal of a grid of books, so any two grid books share at most one reader.
    grid = [(row, column) for row in range(50) for column in range(50)]
    rows = [
        (reader, f"{a} {b}", 5)
        for a, b in grid
        for reader in (a, 50 + b, 100 + (a + b) % 50)
    ]
    rows += [(reader, book, 5) for reader in range(3) for book in "xyz"]
    with movement() as metrics:
        actual = collect_rows(
            similar_books(
                make_df(spark, rows, "user_id bigint, item_id string, rating int")
            ).drop("place")
        )
    assert_same_rows(actual, [(*pair, 3, 1.0) for pair in permutations("xyz", 2)])
    assert metrics.rows < 15 * len(rows)
