"""Backfills of the streaming jobs from a data directory.

An archived table is copied into a job's input directory batch by batch, in arrival order. The job resumes from
its checkpoint for each batch, just as a scheduled run does, and its final output table is the report.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfscore.plans.scratch import scratch_path
from shelfscore.queries.catalog import CATALOG_FROM_TABLES_SQL
from shelfscore.queries.common import (
    COUNTED_SQL,
    day_sql,
    new_output_path,
    store_live_catalog,
    summary_sql,
)
from shelfscore.queries.dump import PARSE_RATING_LINES_SQL
from shelfscore.queries.requests import REQUEST_ANSWERS_SQL
from shelfscore.sources.replay import split_evenly
from shelfscore.sources.tables import (
    BOOK_RECORDS,
    RATING_LINES,
    RATINGS,
    SEARCH_REQUESTS,
    InputTable,
)
from shelfscore.streaming import ratings, searches

BATCHES = 2

_ARRIVAL_ORDER = {
    RATING_LINES: "line_no",
    RATINGS: "received_at",
    BOOK_RECORDS: "received_at",
    SEARCH_REQUESTS: "requested_at",
}

_TIMELY_SQL = f"""(
    SELECT DISTINCT * FROM {COUNTED_SQL}
    WHERE rated_at BETWEEN received_at - INTERVAL 48 HOUR AND received_at + INTERVAL 48 HOUR)"""


def _backfill(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataFrame],
    **inputs: InputTable,
) -> DataFrame:
    """Replay archived tables through a job. ``inputs`` maps the job's parameter names to those tables."""
    input_dirs = {name: scratch_path(spark, f"inbox-{name}") for name in inputs}
    batches = {
        name: split_evenly(table.load(spark, data_dir), _ARRIVAL_ORDER[table], BATCHES)
        for name, table in inputs.items()
    }
    output_path = new_output_path(spark)
    for batch_index in range(BATCHES):
        for name, table in inputs.items():
            batch_df = batches[name][batch_index]
            if table is RATING_LINES:
                batch_df.select("raw_line").write.mode("append").text(input_dirs[name])
            else:
                batch_df.write.mode("append").parquet(input_dirs[name])
        result_df = job(spark, output=output_path, **input_dirs)
    return result_df


def stream_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all rating lines and return each book's rating sum, count and mean."""
    return _backfill(
        spark, data_dir, ratings.stream_rating_summary, rating_lines=RATING_LINES
    )


STREAM_RATING_SUMMARY_SQL = (
    f"SELECT * FROM {summary_sql(f'({PARSE_RATING_LINES_SQL})')}"
)


def stream_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ratings and metadata versions and return the stored catalog."""
    return _backfill(
        spark, data_dir, ratings.stream_catalog, ratings=RATINGS, records=BOOK_RECORDS
    )


STREAM_CATALOG_SQL = CATALOG_FROM_TABLES_SQL


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's daily count and mean over the stream's deduplicated, on-time ratings."""
    return _backfill(spark, data_dir, ratings.stream_daily_ratings, ratings=RATINGS)


STREAM_DAILY_RATINGS_SQL = f"""
SELECT item_id, {day_sql("rated_at")} AS rated_on, count(*) AS rating_count, avg(rating) AS mean_rating
FROM {_TIMELY_SQL} GROUP BY ALL
"""


def stream_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalog, then evaluate each streamed request against it."""
    job = partial(
        searches.stream_request_answers, catalog=store_live_catalog(spark, data_dir)
    )
    return _backfill(spark, data_dir, job, requests=SEARCH_REQUESTS)


STREAM_REQUEST_ANSWERS_SQL = REQUEST_ANSWERS_SQL


def stream_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reader's search sessions, including open sessions."""
    return _backfill(
        spark, data_dir, searches.stream_search_sessions, requests=SEARCH_REQUESTS
    )


STREAM_SEARCH_SESSIONS_SQL = """
WITH gaps AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY user_id ORDER BY requested_at, request_id)
        + INTERVAL 30 MINUTE AS after_gap
    FROM search_requests WHERE user_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY requested_at, request_id) AS session_no
    FROM gaps)
SELECT user_id, min(requested_at) AS session_start, max(requested_at) AS session_end, count(*) AS requests,
    count(DISTINCT route) AS routes, last(request_id ORDER BY requested_at, request_id) AS last_request_id
FROM numbered GROUP BY user_id, session_no
"""


def stream_search_to_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each search to the ratings the same reader gave within the following hour."""
    return _backfill(
        spark,
        data_dir,
        searches.stream_search_to_rating,
        requests=SEARCH_REQUESTS,
        ratings=RATINGS,
    )


STREAM_SEARCH_TO_RATING_SQL = f"""
SELECT request_id, rating_id, user_id, item_id, rating,
    (epoch_us(rated_at) - epoch_us(requested_at)) // 1000000 AS seconds_after
FROM search_requests JOIN {_TIMELY_SQL} USING (user_id)
WHERE rated_at BETWEEN requested_at AND requested_at + INTERVAL 60 MINUTE
"""
