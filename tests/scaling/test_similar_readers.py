"""Scaling tests for reader similarity search."""

from shelfscore.operators import readers
from tests.support import assert_same_rows, make_df, collect_rows


def test_each_lsh_band_is_shuffled_once_per_reader(spark, movement):
    rows = [
        (reader, str(10 * (reader % 499) + book), 5)
        for reader in range(500)
        for book in range(10)
    ]
    with movement() as metrics:
        actual = collect_rows(
            readers.similar_readers(
                make_df(spark, rows, "user_id bigint, item_id string, rating int")
            )
        )
    assert_same_rows(actual, [(0, 499, 10, 1.0)])
    band_count, _ = readers._choose_lsh_params(0.5, 0.005)
    assert metrics.rows < 2 * 500 * band_count
