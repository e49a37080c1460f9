"""Scaling tests for fitting the offset model on synthetic ratings from many readers."""

import numpy as np
import pytest

from shelfscore.models.offsets import OffsetModel
from tests.support import make_df, collect_rows


def test_fit_iterations_do_not_shuffle_per_reader_rows(spark, movement):
    rng = np.random.default_rng(0)
    reader_ids = np.arange(10_000) // 2
    book_ids = rng.integers(5, size=10_000)
    ratings = rng.integers(1, 6, size=10_000)
    rows = zip(reader_ids.tolist(), map(str, book_ids), ratings.tolist())
    with movement() as metrics:
        model = OffsetModel.fit(
            make_df(spark, rows, "user_id bigint, item_id string, rating int"),
            penalty=3,
        )
    reader_offsets, book_offsets = (
        np.array([row[-1] for row in sorted(collect_rows(df))])
        for df in (model.readers, model.books)
    )
    residuals = (
        ratings - model.mean - reader_offsets[reader_ids] - book_offsets[book_ids]
    )
    assert np.bincount(reader_ids, residuals) == pytest.approx(
        3 * reader_offsets, abs=1e-9
    )
    assert np.bincount(book_ids, residuals) == pytest.approx(3 * book_offsets, abs=1e-3)
    assert metrics.rows < 5 * len(ratings)
