"""Tests comparing approximate aggregations with exact results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfscore.jobs import live
from shelfscore.operators import estimates
from shelfscore.queries.common import (
    CATALOG_SQL,
    COUNTED_SQL,
    CURRENT_SQL,
    day_sql,
    author_names_sql,
    strip_sql,
)
from shelfscore.queries.index import REPORTS
from shelfscore.sources.stored import read_table
from shelfscore.sources.tables import RATINGS
from tests.support import data_folder, collect_rows, sql_rows

HALF_YEAR = date(2024, 1, 1), date(2024, 6, 30)


@pytest.fixture(params=["generated", "awkward"])
def folder(request, awkward_folder):
    return awkward_folder if request.param == "awkward" else data_folder("sf0.1")


def _is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_readers_per_author(spark, folder):
    sql = f"""SELECT author_name, count(DISTINCT user_id) FROM {author_names_sql(CURRENT_SQL)}
        JOIN {COUNTED_SQL} USING (item_id) WHERE user_id IS NOT NULL GROUP BY ALL"""
    exact = dict(sql_rows(sql, folder))
    estimated = dict(collect_rows(REPORTS["approx_author_readers"](spark, folder)))
    assert estimated.keys() == exact.keys()
    assert all(
        _is_close(estimated[name], reader_count) for name, reader_count in exact.items()
    )


def test_reader_reach_from_stored_sketches(spark, folder, tmp_path):
    sql = f"""SELECT {day_sql("rated_at")}, list(user_id) FROM ratings
        WHERE user_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY ALL"""
    readers_by_day = dict(sql_rows(sql, folder))

    def count_readers(end_day, window_days):
        return len(
            {
                reader
                for day, readers in readers_by_day.items()
                if 0 <= (end_day - day).days < window_days
                for reader in readers
            }
        )

    reach = collect_rows(
        live.approx_reader_reach(spark, RATINGS.path_in(folder), str(tmp_path))
    )
    assert sorted((day, count) for day, count, *_ in reach) == sorted(
        (day, len(readers)) for day, readers in readers_by_day.items()
    )
    assert all(
        _is_close(daily, count_readers(day, 1))
        and _is_close(monthly, count_readers(day, 30))
        for day, _, daily, monthly in reach
    )
    half_year_df = estimates.readers_between(
        read_table(spark, f"{tmp_path}/daily_readers"), *HALF_YEAR
    )
    assert _is_close(half_year_df.first().readers, count_readers(HALF_YEAR[1], 182))


def test_percentiles_per_decade(spark, folder):
    sql = f"SELECT floor(year / 10) * 10, [list(avg_rating), list(rating_count)] FROM {CATALOG_SQL} GROUP BY ALL"
    values_by_decade = dict(sql_rows(sql, folder))
    rows = sorted(collect_rows(REPORTS["approx_rating_quantiles"](spark, folder)))
    assert [row[:2] for row in rows] == [
        (decade, pct)
        for decade in sorted(values_by_decade)
        for pct in estimates.PERCENTILES
    ]
    for decade, pct, book_count, *estimated in rows:
        for estimate, values in zip(estimated, values_by_decade[decade], strict=True):
            assert estimate in values and book_count == len(values)
            assert (
                100 * sum(value < estimate for value in values)
                <= (pct + 1) * book_count
            )
            assert (
                100 * sum(value <= estimate for value in values)
                >= (pct - 1) * book_count
            )


def _assert_frequent(estimated, exact):
    total = sum(exact.values())
    assert {
        text for text, count in exact.items() if count >= 0.002 * total
    } <= estimated.keys()
    for text, estimate in estimated.items():
        assert (
            exact[text] >= 0.001 * total
            and abs(estimate - exact[text]) <= 0.001 * total
        )


def test_frequent_searches(spark, folder):
    sql = f"SELECT {strip_sql('lower(author)')} AS text, count(*) FROM search_requests WHERE text <> '' GROUP BY ALL"
    _assert_frequent(
        dict(collect_rows(REPORTS["approx_frequent_searches"](spark, folder))),
        dict(sql_rows(sql, folder)),
    )


def test_frequent_searches_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    author = (
        F.when(row_id % 500 == 0, "frequent")
        .when(row_id % 1001 == 1, "too rare")
        .when(row_id % 3 == 0, "hot")
    )
    requests_df = spark.range(600_000, numPartitions=4).select(
        author.otherwise(row_id.cast("string")).alias("author")
    )
    estimated = dict(collect_rows(estimates.approx_frequent_searches(requests_df)))
    assert estimated.keys() == {"hot", "frequent"}
    _assert_frequent(
        estimated, dict(collect_rows(requests_df.groupBy("author").count()))
    )
