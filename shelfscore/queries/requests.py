"""Reports on logged and saved searches against the live catalog."""

from pyspark.sql import DataFrame, SparkSession

from shelfscore.jobs import search as jobs
from shelfscore.operators import estimates, request_log, requests, saved_searches
from shelfscore.operators.author_index import AuthorIndex
from shelfscore.plans.scratch import materialize
from shelfscore.queries.common import (
    BOOK_COLUMNS_SQL,
    CATALOG_SQL,
    EARLIER_CATALOG_SQL,
    day_sql,
    int_sql,
    build_live_catalog,
    new_output_path,
    join_catalog_snapshots,
    store_live_catalog,
    strip_sql,
)
from shelfscore.sources.tables import SAVED_SEARCHES, SEARCH_REQUESTS


def _materialize_searchable_books(
    spark: SparkSession, data_dir: str, *extra: str
) -> DataFrame:
    books_df = build_live_catalog(spark, data_dir).select(
        "item_id", "avg_rating", "authors", "year", *extra
    )
    return materialize(books_df, "books")


def _load_validated_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_requests(SAVED_SEARCHES.load(spark, data_dir))


def _bound_sql(text: str) -> str:
    number_sql = strip_sql(f"replace({text}, ',', '.')")
    pattern = (
        "(?i)^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$"
    )
    return f"try_cast(regexp_extract({number_sql}, '{pattern}') AS DOUBLE)"


def _validated_requests_sql(table: str, key: str) -> str:
    return f"""(
    WITH as_read AS (
        SELECT {key},
            CASE WHEN route NOT IN ('book_by_rating', 'book_by_author') THEN year_text END AS raw_year,
            CASE WHEN route NOT IN ('book_by_rating', 'book_by_year') THEN author END AS raw_author,
            CASE WHEN route NOT IN ('book_by_author', 'book_by_year') THEN rating_min END AS raw_min,
            CASE WHEN route NOT IN ('book_by_author', 'book_by_year') THEN rating_max END AS raw_max
        FROM {table}),
    typed AS (
        SELECT *, {int_sql("replace(replace(raw_year, ',', ''), '.', '')")} AS yr,
            {_bound_sql("raw_min")} AS lo, {_bound_sql("raw_max")} AS hi
        FROM as_read)
    SELECT {key},
        CASE WHEN coalesce(raw_year, raw_author, raw_min, raw_max) IS NULL THEN 'no_arguments'
            WHEN raw_year IS NOT NULL AND yr IS NULL THEN 'bad_year'
            WHEN raw_max IS NOT NULL AND hi IS NULL THEN 'bad_rating_max'
            WHEN raw_min IS NOT NULL AND lo IS NULL THEN 'bad_rating_min'
            WHEN lo > hi AND NOT isnan(lo) THEN 'inverted_range'
            WHEN lo NOT BETWEEN 0 AND 5 OR hi NOT BETWEEN 0 AND 5 THEN 'out_of_range'
            ELSE 'ok' END AS status,
        CASE status WHEN 'ok' THEN yr END AS year,
        CASE status WHEN 'ok' THEN {strip_sql("lower(raw_author)")} END AS author,
        CASE status WHEN 'ok' THEN lo END AS rating_min, CASE status WHEN 'ok' THEN hi END AS rating_max
    FROM typed)"""


def _matches_sql(validated_requests: str, catalog: str) -> str:
    return f"""(
    WITH s AS MATERIALIZED {validated_requests}, b AS MATERIALIZED {catalog}
    SELECT s.* EXCLUDE (year), b.* FROM s JOIN b ON s.status = 'ok' AND coalesce(b.year = s.year, true)
        AND coalesce(b.avg_rating >= s.rating_min, true) AND coalesce(b.avg_rating <= s.rating_max, true)
        AND coalesce(contains(b.authors, s.author), true))"""


_REQUESTS_SQL = _validated_requests_sql("search_requests", "request_id")
_SEARCHES_SQL = _validated_requests_sql(
    "(SELECT *, 'get_book' AS route FROM saved_searches)", "search_id"
)
_REQUEST_MATCHES_SQL = _matches_sql(_REQUESTS_SQL, CATALOG_SQL)
_SEARCH_MATCHES_SQL = _matches_sql(_SEARCHES_SQL, CATALOG_SQL)

REQUEST_ANSWERS_SQL = f"""
SELECT request_id, CASE WHEN status = 'ok' AND books IS NULL THEN 'no_match' ELSE status END AS status,
    coalesce(books, 0) AS match_count, best_item_id
FROM {_REQUESTS_SQL} LEFT JOIN (
    SELECT request_id, count(*) AS books, min((-avg_rating, item_id))[2] AS best_item_id
    FROM {_REQUEST_MATCHES_SQL} GROUP BY request_id) USING (request_id)
"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request's validation status and normalized arguments."""
    validated_df = requests.validate_requests(SEARCH_REQUESTS.load(spark, data_dir))
    return validated_df.select("request_id", "status", *requests.CRITERIA_COLUMNS)


VALIDATE_REQUESTS_SQL = f"SELECT * FROM {_REQUESTS_SQL}"


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request's status and number of matching books."""
    catalog = store_live_catalog(spark, data_dir)
    return jobs.request_outcomes(
        spark, catalog, SEARCH_REQUESTS.path_in(data_dir), new_output_path(spark)
    )


REQUEST_OUTCOMES_SQL = (
    f"SELECT request_id, status, match_count FROM ({REQUEST_ANSWERS_SQL})"
)


def request_first_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated matches for each logged request."""
    index = AuthorIndex(_materialize_searchable_books(spark, data_dir, "title"))
    return request_log.request_first_page(index, SEARCH_REQUESTS.load(spark, data_dir))


REQUEST_FIRST_PAGE_SQL = f"""
SELECT request_id, place::INTEGER AS place, item_id, avg_rating, title
FROM (
    SELECT request_id, item_id, row_number() OVER (PARTITION BY request_id ORDER BY avg_rating DESC, item_id) AS place
    FROM {_REQUEST_MATCHES_SQL} QUALIFY place <= 10)
JOIN {CATALOG_SQL} USING (item_id)
"""


def book_search_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged requests that match each catalog book."""
    index = AuthorIndex(_materialize_searchable_books(spark, data_dir))
    return request_log.book_search_exposure(
        index, SEARCH_REQUESTS.load(spark, data_dir)
    )


BOOK_SEARCH_EXPOSURE_SQL = f"""
SELECT item_id, coalesce(total, 0) AS matching_requests, coalesce(by_author, 0) AS author_requests
FROM {CATALOG_SQL} LEFT JOIN (
    SELECT item_id, count(*) AS total, count(*) FILTER (author <> '') AS by_author
    FROM {_REQUEST_MATCHES_SQL} GROUP BY item_id) USING (item_id)
"""


def request_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily search traffic per route, including rejected and zero-result requests and result volume."""
    index = AuthorIndex(_materialize_searchable_books(spark, data_dir))
    return request_log.request_traffic(
        request_log.request_outcomes(index, SEARCH_REQUESTS.load(spark, data_dir))
    )


REQUEST_TRAFFIC_SQL = f"""
SELECT {day_sql("requested_at")} AS requested_on, route, count(*) AS requests, count(DISTINCT user_id) AS readers,
    count(*) FILTER (status = 'ok') AS answered, count(*) FILTER (status = 'no_match') AS no_match,
    count(*) FILTER (status NOT IN ('ok', 'no_match')) AS rejected, sum(match_count)::BIGINT AS books_returned
FROM search_requests JOIN ({REQUEST_OUTCOMES_SQL}) USING (request_id) GROUP BY ALL
"""


def approx_frequent_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent author search terms with approximate request counts."""
    return estimates.approx_frequent_searches(SEARCH_REQUESTS.load(spark, data_dir))


def batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches for each saved search."""
    catalog = store_live_catalog(spark, data_dir)
    return jobs.batch_search(
        spark, catalog, SAVED_SEARCHES.path_in(data_dir), new_output_path(spark)
    )


BATCH_SEARCH_SQL = f"SELECT search_id, {BOOK_COLUMNS_SQL} FROM {_SEARCH_MATCHES_SQL}"


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each saved search's matches by decade and by star rating bucket."""
    return saved_searches.search_facets(
        _materialize_searchable_books(spark, data_dir),
        _load_validated_searches(spark, data_dir),
    )


SEARCH_FACETS_SQL = f"""
SELECT search_id, facet, facet_value::INTEGER AS facet_value, count(*) AS books
FROM (
    SELECT search_id, unnest(['decade', 'stars', 'all']) AS facet,
        unnest([floor(year / 10) * 10, floor(avg_rating), 0]) AS facet_value
    FROM {_SEARCH_MATCHES_SQL})
GROUP BY ALL
"""


def saved_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books that entered or left each saved search's results since the earlier catalog snapshot."""
    return saved_searches.saved_search_alerts(
        join_catalog_snapshots(spark, data_dir),
        _load_validated_searches(spark, data_dir),
    )


SAVED_SEARCH_ALERTS_SQL = f"""
SELECT search_id, item_id, CASE WHEN o.item_id IS NULL THEN 'entered' ELSE 'left' END AS change_type
FROM {_matches_sql(_SEARCHES_SQL, EARLIER_CATALOG_SQL)} o FULL JOIN {_SEARCH_MATCHES_SQL} n USING (search_id, item_id)
WHERE o.item_id IS NULL OR n.item_id IS NULL
"""
