"""Scaling tests for large and small request batches against a prepared catalog."""

from shelfscore.operators.request_log import PreparedCatalog
from shelfscore.plans.scratch import scratch_scope
from tests.scaling.searches import BOOKS, MAX_ROWS_MOVED, catalog, requests
from tests.support import assert_same_rows


def test_ngrams_are_not_materialized_for_backlog_and_are_reused_across_later_batches(
    spark, movement
):
    def assert_batch_results(batch_size):
        with scratch_scope(spark):
            results = prepared.answer(
                requests(spark).filter(f"request_id < {batch_size}")
            )
            results = results.select("request_id", "match_count", "best_item_id")
            assert_same_rows(
                results, [(book, 1, str(book)) for book in range(batch_size)]
            )

    with movement() as metrics:
        prepared = PreparedCatalog(catalog(spark))
        assert_batch_results(BOOKS)
    assert metrics.rows < MAX_ROWS_MOVED
    assert_batch_results(2)
    with movement() as metrics:
        assert_batch_results(4)
    assert metrics.rows < BOOKS
