"""Scaling tests for joining a backlog of synthetic searches and ratings."""

from shelfscore.sources.tables import RATINGS, SEARCH_REQUESTS
from shelfscore.streaming.ledger import DeduplicationStore
from shelfscore.streaming.searches import stream_search_to_rating
from tests.support import assert_same_rows, utc_time, make_df, write_table


def test_batch_scans_are_bounded_and_older_periods_are_scanned_at_most_once(
    spark, movement, tmp_path
):
    def run_batch(hours):
        requests = [
            (hour, utc_time(hours=hour), hour, "get_book", None, None, None, None)
            for hour in hours
        ]
        ratings = [
            (hour, "a", hour, 4, utc_time(hours=hour, seconds=5), utc_time(hours=hour))
            for hour in hours
        ]
        input_dirs = write_table(
            SEARCH_REQUESTS, requests, tmp_path / "s"
        ), write_table(RATINGS, ratings, tmp_path / "r")
        return stream_search_to_rating(spark, *input_dirs, str(tmp_path / "output"))

    run_batch(range(2000))
    with movement() as metrics:
        pairs = run_batch(range(3000, 5000))
    assert_same_rows(
        pairs,
        [(hour, hour, hour, "a", 4, 5) for hour in [*range(2000), *range(3000, 5000)]],
    )
    rows_per_batch = 2 * 2000
    assert metrics.scanned_rows < 9 * rows_per_batch


def test_backlog_loads_only_prior_rows_within_its_period_range(spark, tmp_path):
    def make_batch(event_ids):
        return make_df(
            spark, zip(event_ids, event_ids), "event_id bigint, period bigint"
        )

    store = DeduplicationStore(spark, str(tmp_path), key=["event_id"])
    store.admit(make_batch([*range(2000), 4000, 4001]), 0)
    new_rows, prior_rows = store.admit(make_batch(range(1999, 4000)), 1, reach=1)
    assert_same_rows(new_rows, make_batch(range(2000, 4000)))
    assert_same_rows(prior_rows, make_batch([1998, 1999, 4000]))
