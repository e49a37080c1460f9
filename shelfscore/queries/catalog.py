"""Reports on the live catalog: full builds, incremental updates and book rankings."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.functions.dates import parse_utc_datetime
from shelfscore.jobs import deliveries, live, search
from shelfscore.operators import catalog, changes, estimates, rankings, records
from shelfscore.operators.ratings import rating_totals
from shelfscore.plans.overlap import run_concurrently
from shelfscore.queries.common import (
    AUTHOR,
    BOOK_COLUMNS_SQL,
    CATALOG_SQL,
    COUNTED_SQL,
    CURRENT_SQL,
    EARLIER_CATALOG_SQL,
    SPACE_SQL,
    int_sql,
    build_live_catalog,
    load_live_tables,
    new_output_path,
    join_catalog_snapshots,
    received_before_sql,
    strip_sql,
    summary_sql,
)
from shelfscore.sources.json_export import read_json_export
from shelfscore.sources.replay import split_at
from shelfscore.sources.tables import BOOK_RECORDS, RATINGS

# Start dates of the second and third deliveries.
DELIVERY_STARTS = ("2024-01-01", "2024-07-01")
# Example searches by name, with their raw arguments.
SEARCHES = {
    "min": {"rating_min": "4.3"},
    "max": {"rating_max": "4.3"},
    "min_max": {"rating_min": "3.5", "rating_max": "4.3"},
    "author": {"author": AUTHOR},
    "year": {"year": "2004"},
    "year_author": {"year": "2004", "author": AUTHOR},
    "year_min": {"year": "2004", "rating_min": "3.6"},
    "year_author_min": {"year": "2004", "author": AUTHOR, "rating_min": "3.6"},
}


def _split_into_deliveries(df: DataFrame) -> list[tuple[int, DataFrame]]:
    cutoffs = [parse_utc_datetime(start) for start in DELIVERY_STARTS]
    return list(enumerate(split_at(df, F.col("received_at"), cutoffs), start=1))


_DELIVERY_SQL = "CASE WHEN {} THEN 1 WHEN {} THEN 2 ELSE 3 END".format(
    *map(received_before_sql, DELIVERY_STARTS)
)


def catalog_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live catalog and store it partitioned by publication year."""
    input_paths = RATINGS.path_in(data_dir), BOOK_RECORDS.path_in(data_dir)
    return live.catalog_from_tables(spark, *input_paths, new_output_path(spark))


CATALOG_FROM_TABLES_SQL = f"SELECT {BOOK_COLUMNS_SQL} FROM {CATALOG_SQL}"


def _store_catalog_by_year(spark: SparkSession, data_dir: str) -> str:
    output_path = new_output_path(spark)
    live.catalog_from_tables(
        spark, RATINGS.path_in(data_dir), BOOK_RECORDS.path_in(data_dir), output_path
    )
    return f"{output_path}/catalog"


def search_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the stored catalog's 2004 partition for an author's books averaging at least 3, highest rated first."""
    catalog_path = _store_catalog_by_year(spark, data_dir)
    return search.search_catalog(
        spark,
        catalog_path,
        new_output_path(spark),
        year="2004",
        author=AUTHOR,
        rating_min="3",
    ).books


SEARCH_CATALOG_SQL = f"""
SELECT {BOOK_COLUMNS_SQL} FROM {CATALOG_SQL}
WHERE year = 2004 AND contains(authors, lower('{AUTHOR}')) AND avg_rating >= 3
"""


def list_catalog_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct author strings in the stored catalog."""
    return search.list_catalog_authors(
        spark, _store_catalog_by_year(spark, data_dir), new_output_path(spark)
    )


LIST_CATALOG_AUTHORS_SQL = f"SELECT DISTINCT authors FROM {CATALOG_SQL}"


def serve_stored_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalog once, then serve all ``SEARCHES`` and the author list from the stored copy only.

    ``request`` is the search name and ``place`` is the book's rank in it. ``author_list`` rows have only authors.
    """
    catalog_path = _store_catalog_by_year(spark, data_dir)
    output_path = new_output_path(spark)

    def run_search(name: str) -> DataFrame:
        search.search_catalog(
            spark, catalog_path, f"{output_path}/{name}", **SEARCHES[name]
        )
        return read_json_export(spark, f"{output_path}/{name}/books").drop("json_line")

    requests = {name: partial(run_search, name) for name in SEARCHES}
    requests["author_list"] = partial(
        search.list_catalog_authors, spark, catalog_path, output_path
    )
    results = zip(requests, run_concurrently(spark, *requests.values()), strict=True)
    labelled_dfs = (
        df.select(F.lit(name).alias("request"), "*") for name, df in results
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


SERVE_STORED_CATALOG_SQL = f"""
WITH books AS (SELECT {BOOK_COLUMNS_SQL} FROM {CATALOG_SQL}),
searches(request, wanted_year, author, low, high) AS (VALUES
    ('min', NULL, '', 4.3::DOUBLE, NULL), ('max', NULL, '', NULL, 4.3::DOUBLE), ('min_max', NULL, '', 3.5, 4.3),
    ('author', NULL, '{AUTHOR}', NULL, NULL), ('year', 2004, '', NULL, NULL),
    ('year_author', 2004, '{AUTHOR}', NULL, NULL), ('year_min', 2004, '', 3.6, NULL),
    ('year_author_min', 2004, '{AUTHOR}', 3.6, NULL))
SELECT request, row_number() OVER (PARTITION BY request ORDER BY avg_rating DESC, item_id) AS place, books.*
FROM searches JOIN books
    ON (year = wanted_year AND contains(authors, lower(author)) AND avg_rating BETWEEN low AND high) IS NOT FALSE
UNION ALL BY NAME SELECT DISTINCT 'author_list' AS request, authors FROM books
"""


def dropped_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated books excluded from the live catalog, with the reason for each."""
    ratings_df, records_df = load_live_tables(spark, data_dir)
    return catalog.dropped_books(
        catalog.join_metadata(
            rating_totals(ratings_df), records.current_metadata(records_df)
        )
    )


DROPPED_BOOKS_SQL = f"""
SELECT item_id, rating_count,
    CASE WHEN record_id IS NULL THEN 'orphan' WHEN authors IS NULL THEN 'bad_authors' ELSE 'bad_year' END AS reason
FROM {summary_sql("ratings")} LEFT JOIN {CURRENT_SQL} USING (item_id)
WHERE authors IS NULL OR {int_sql("year_text")} IS NULL
"""


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item IDs that have ratings but no metadata."""
    return catalog.orphan_ratings(*load_live_tables(spark, data_dir))


ORPHAN_RATINGS_SQL = f"""
SELECT item_id, avg_rating, rating_count FROM {summary_sql("ratings")} ANTI JOIN book_records USING (item_id)
"""


def unrated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books that have metadata but no ratings."""
    return catalog.unrated_books(*load_live_tables(spark, data_dir))


UNRATED_BOOKS_SQL = f"""
SELECT item_id, title, authors, year_text FROM {CURRENT_SQL} ANTI JOIN {COUNTED_SQL} USING (item_id)
"""


def merge_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rating deliveries incrementally and return the stored totals per book."""
    output_path = new_output_path(spark)
    for delivery_number, delivery_df in _split_into_deliveries(
        RATINGS.load(spark, data_dir)
    ):
        totals_df = deliveries.apply_rating_delivery(
            delivery_df, delivery_number, output_path
        )
    return totals_df


MERGE_RATING_TOTALS_SQL = f"""
SELECT * FROM {summary_sql("ratings")}
JOIN (SELECT item_id, max({_DELIVERY_SQL}) AS last_delivery FROM {COUNTED_SQL} GROUP BY item_id) USING (item_id)
"""


def upsert_book_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the metadata deliveries in order and return the stored current records."""
    output_path = new_output_path(spark)
    for delivery_number, delivery_df in _split_into_deliveries(
        BOOK_RECORDS.load(spark, data_dir)
    ):
        current_df = deliveries.apply_record_delivery(
            delivery_df, delivery_number, output_path
        )
    return current_df


UPSERT_BOOK_RECORDS_SQL = f"""
SELECT item_id, record_id, title, authors, year_text,
    min({_DELIVERY_SQL}) OVER (PARTITION BY item_id) AS first_delivery, {_DELIVERY_SQL} AS current_delivery
FROM book_records WHERE item_id IS NOT NULL
QUALIFY record_id = max(record_id) OVER (PARTITION BY item_id)
"""


def book_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's metadata versions with their validity intervals (SCD Type 2)."""
    return records.book_record_history(BOOK_RECORDS.load(spark, data_dir))


BOOK_RECORD_HISTORY_SQL = """
WITH in_order AS (
    SELECT * FROM book_records WHERE item_id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY item_id ORDER BY received_at, record_id)),
openers AS (
    SELECT * FROM in_order
    QUALIFY [title, authors, year_text] IS DISTINCT FROM
        lag([title, authors, year_text]) OVER (PARTITION BY item_id ORDER BY record_id))
SELECT item_id, (row_number() OVER book)::INTEGER AS version, record_id, title, authors, year_text,
    received_at AS valid_from, lead(received_at) OVER book AS valid_to
FROM openers WINDOW book AS (PARTITION BY item_id ORDER BY record_id)
"""


def ratings_with_record_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating to the metadata that was current when it was received (as-of join)."""
    return records.ratings_with_record_as_of(*load_live_tables(spark, data_dir))


RATINGS_WITH_RECORD_AS_OF_SQL = """
SELECT rating_id, found.item_id, rating, record_id, title, authors, year_text
FROM (
    SELECT rating_id, r.item_id, rating, max(record_id) AS record_id
    FROM ratings r LEFT JOIN book_records b ON b.item_id = r.item_id AND b.received_at <= r.received_at
    GROUP BY ALL) found
LEFT JOIN book_records USING (record_id)
"""


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between the earlier and current catalog snapshots."""
    return changes.catalog_changes(join_catalog_snapshots(spark, data_dir))


CATALOG_CHANGES_SQL = f"""
SELECT item_id,
    CASE WHEN o.item_id IS NULL THEN 'added' WHEN n.item_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    o.avg_rating AS old_avg_rating, n.avg_rating AS new_avg_rating,
    o.rating_count AS old_rating_count, n.rating_count AS new_rating_count,
    CASE WHEN change_type = 'changed'
        THEN (o.title IS DISTINCT FROM n.title) OR o.authors <> n.authors OR o.year <> n.year END AS metadata_changed
FROM {EARLIER_CATALOG_SQL} o FULL JOIN {CATALOG_SQL} n USING (item_id)
WHERE change_type <> 'changed' OR metadata_changed OR o.rating_count <> n.rating_count OR o.avg_rating <> n.avg_rating
"""


def duplicate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find editions of the same work under different IDs and aggregate their ratings."""
    return rankings.duplicate_books(build_live_catalog(spark, data_dir, with_sum=True))


DUPLICATE_BOOKS_SQL = f"""
WITH books AS (
    SELECT *, regexp_replace({strip_sql("lower(title)")}, '{SPACE_SQL}+', ' ', 'g') AS work_title,
        regexp_replace({strip_sql("authors")}, '{SPACE_SQL}+', ' ', 'g') AS work_authors
    FROM {CATALOG_SQL})
SELECT item_id, min(item_id) OVER w AS work_id, count(*) OVER w AS editions,
    (sum(rating_count) OVER w)::BIGINT AS work_rating_count,
    sum(rating_sum) OVER w / sum(rating_count) OVER w AS work_mean_rating
FROM books WHERE work_title <> '' AND work_authors <> ''
WINDOW w AS (PARTITION BY work_title, work_authors) QUALIFY editions > 1
"""


def top_books_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated books per publication year."""
    return rankings.top_books_per_year(build_live_catalog(spark, data_dir))


TOP_BOOKS_PER_YEAR_SQL = f"""
SELECT row_number() OVER (PARTITION BY year ORDER BY avg_rating DESC, rating_count DESC, item_id)::INTEGER AS place,
    {BOOK_COLUMNS_SQL}
FROM {CATALOG_SQL} QUALIFY place <= 10
"""


def weighted_book_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the whole catalog by Bayesian average rating."""
    return rankings.weighted_book_ranking(
        build_live_catalog(spark, data_dir, with_sum=True)
    )


WEIGHTED_BOOK_RANKING_SQL = f"""
SELECT *, row_number() OVER (ORDER BY weighted_rating DESC, item_id) AS place
FROM (
    SELECT item_id, rating_count, (rating_sum + 25 * overall) / (rating_count + 25) AS weighted_rating
    FROM (SELECT *, sum(rating_sum) OVER () / sum(rating_count) OVER () AS overall FROM {CATALOG_SQL}))
"""


def publication_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up book counts and ratings per year, per decade and overall."""
    return rankings.publication_year_rollup(
        build_live_catalog(spark, data_dir, with_sum=True)
    )


PUBLICATION_YEAR_ROLLUP_SQL = f"""
SELECT CASE WHEN year IS NOT NULL THEN 'year' WHEN decade IS NOT NULL THEN 'decade' ELSE 'all' END AS level,
    coalesce(year, decade, 0) AS period_start, count(*) AS books, count(DISTINCT authors) AS author_strings,
    sum(rating_count)::BIGINT AS rating_count, sum(rating_sum) / sum(rating_count) AS mean_rating,
    avg(avg_rating) AS mean_book_rating
FROM (SELECT *, (floor(year / 10) * 10)::INTEGER AS decade FROM {CATALOG_SQL})
GROUP BY ROLLUP (decade, year) HAVING count(*) > 0
"""


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of mean rating and rating count per decade."""
    return estimates.approx_rating_quantiles(build_live_catalog(spark, data_dir))
