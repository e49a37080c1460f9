"""Scaling tests for the data quality report on a large ratings feed."""

from shelfscore.operators.trends import rating_feed_quality
from shelfscore.sources.tables import RATINGS
from tests.support import utc_time, make_df, collect_rows, settings


def test_rows_per_task_are_bounded_with_skewed_item_id(spark, movement):
    rows = [
        (i, str(i // 40) if i % 4 else "best", 1, 4, utc_time(), utc_time())
        for i in range(20_000)
    ]
    ratings = make_df(spark, rows + rows[:8], RATINGS.schema)
    metadata = make_df(spark, [("best",), ("best",), ("9",), (None,)], "item_id string")
    limits = {"spark.shelfscore.rowsPerTask": 500, "spark.shelfscore.rowsPerShard": 200}
    with settings(spark, limits), movement() as metrics:
        actual = collect_rows(rating_feed_quality(ratings, metadata))
    assert actual == [(utc_time().date(), 20_008, 8, 0, 0, 0, 0, 0, 0, 14_976)]
    assert metrics.largest_task < 1500
