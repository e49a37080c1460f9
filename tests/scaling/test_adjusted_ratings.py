"""Scaling tests for bias-adjusted book ratings with many readers."""

from shelfscore.models.offsets import bias_adjusted_ratings
from shelfscore.sources.tables import RATINGS
from tests.support import assert_same_rows, utc_time, make_df, collect_rows


def test_deduplicates_and_aggregates_ratings_in_one_shuffle(spark, movement):
    rows = [(i, str(i % 20), i // 20, 4, None, utc_time()) for i in range(4000)]
    with movement() as metrics:
        actual = collect_rows(
            bias_adjusted_ratings(make_df(spark, rows + rows[:5], RATINGS.schema))
        )
    assert_same_rows(actual, [(str(book), 200, 4.0) for book in range(20)])
    assert metrics.rows < 4 * len(rows)
