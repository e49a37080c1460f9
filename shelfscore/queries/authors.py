"""Reports on individual authors."""

from pyspark.sql import DataFrame, SparkSession

from shelfscore.jobs import live
from shelfscore.jobs import search as search_jobs
from shelfscore.operators import authors, estimates, identities
from shelfscore.queries.common import (
    AUTHOR,
    CATALOG_SQL,
    CURRENT_SQL,
    load_current_book_records,
    build_live_catalog,
    author_names_sql,
    new_output_path,
    store_live_catalog,
    strip_sql,
)
from shelfscore.sources.tables import BOOK_RECORDS, RATINGS, SEARCH_REQUESTS


def _edit_distance_sql(first: str, second: str) -> str:
    """Return SQL for the edit distance in code points. DuckDB counts bytes, so each pair is first mapped to ASCII."""
    alphabet = f"array_to_string(list_sort(list_distinct(string_split({first} || {second}, ''))), '')"
    ascii_codes = "array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '')"
    return f"levenshtein({', '.join(f'translate({text}, {alphabet}, {ascii_codes})' for text in (first, second))})"


def _edit_distance_prefilter_sql(first: str, second: str, edits: int) -> str:
    """Return a cheap SQL prefilter that keeps all pairs within ``edits`` edits. Each edit changes up to four bytes."""
    similar_length = f"abs(length({first}) - length({second})) <= {edits}"
    return f"CASE WHEN {similar_length} THEN levenshtein({first}, {second}) <= {4 * edits} END"


def author_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's book count, ratings, publication years and top-rated book."""
    return authors.author_summary(build_live_catalog(spark, data_dir, with_sum=True))


AUTHOR_SUMMARY_SQL = f"""
SELECT author_name, count(*) AS books, sum(rating_count)::BIGINT AS rating_count,
    sum(rating_sum) / sum(rating_count) AS mean_rating, min(year) AS first_year, max(year) AS last_year,
    first(item_id ORDER BY avg_rating DESC, item_id) AS best_item_id
FROM {author_names_sql(CATALOG_SQL)} GROUP BY author_name
"""


def author_autocomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-rated author names for each prefix of up to six characters."""
    return search_jobs.author_autocomplete(
        spark, store_live_catalog(spark, data_dir), new_output_path(spark)
    )


AUTHOR_AUTOCOMPLETE_SQL = f"""
SELECT typed_text,
    row_number() OVER (PARTITION BY typed_text ORDER BY rating_count DESC, author_name)::INTEGER AS place,
    author_name, rating_count
FROM (
    SELECT DISTINCT left(author_name, unnest(range(1, 7))) AS typed_text, author_name, rating_count
    FROM ({AUTHOR_SUMMARY_SQL}))
QUALIFY place <= 5
"""


def author_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of author names with an edit distance of 1."""
    return authors.author_spelling_variants(load_current_book_records(spark, data_dir))


AUTHOR_SPELLING_VARIANTS_SQL = f"""
WITH counted AS MATERIALIZED (SELECT author_name, count(*) AS books FROM {author_names_sql(CURRENT_SQL)} GROUP BY ALL),
pairs AS MATERIALIZED (
    SELECT a.author_name AS name_a, b.author_name AS name_b, a.books AS books_a, b.books AS books_b
    FROM counted a JOIN counted b ON a.author_name < b.author_name)
SELECT * FROM pairs
WHERE CASE WHEN {_edit_distance_prefilter_sql("name_a", "name_b", 1)} THEN {_edit_distance_sql("name_a", "name_b")} = 1 END
"""


def suggest_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalog author name for each author search with no results."""
    return authors.suggest_authors(
        build_live_catalog(spark, data_dir), SEARCH_REQUESTS.load(spark, data_dir)
    )


SUGGEST_AUTHORS_SQL = f"""
WITH fruitless AS MATERIALIZED (
    SELECT * FROM (
        SELECT {strip_sql("lower(author)")} AS search_text, count(*) AS requests FROM search_requests GROUP BY 1)
    ANTI JOIN {CATALOG_SQL} ON contains(authors, search_text) WHERE search_text <> ''),
measured AS (
    SELECT search_text, author_name, books, {_edit_distance_sql("search_text", "author_name")}::INTEGER AS edits
    FROM fruitless JOIN ({AUTHOR_SUMMARY_SQL}) ON {_edit_distance_prefilter_sql("search_text", "author_name", 2)}
    QUALIFY row_number() OVER (PARTITION BY search_text ORDER BY edits, books DESC, author_name) = 1)
SELECT f.search_text, requests, author_name AS suggestion, edits
FROM fruitless f LEFT JOIN measured m ON m.search_text = f.search_text AND edits <= 2
"""


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-authorship graph."""
    return authors.coauthor_groups(load_current_book_records(spark, data_dir))


COAUTHOR_GROUPS_SQL = f"""
WITH RECURSIVE named AS {author_names_sql(CURRENT_SQL)},
links AS (SELECT DISTINCT a.author_name AS one, b.author_name AS other FROM named a JOIN named b USING (item_id)),
reached(author_name, origin) AS (
    SELECT one, one FROM links GROUP BY one HAVING one = min(other)
    UNION SELECT other, origin FROM reached JOIN links ON one = author_name AND other > origin)
SELECT author_name, min(origin) AS group_name, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY author_name
"""


def approx_author_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct readers per author."""
    return estimates.approx_author_readers(
        RATINGS.load(spark, data_dir), load_current_book_records(spark, data_dir)
    )


def resolve_author_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run entity resolution to map each author name to an author identity."""
    return live.resolve_author_identities(
        spark, BOOK_RECORDS.path_in(data_dir), new_output_path(spark)
    )


def books_by_author_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search books by author, including spelling variants of the name, highest rated first."""
    identities_df = resolve_author_identities(spark, data_dir)
    return identities.books_by_author_identity(
        build_live_catalog(spark, data_dir), identities_df, AUTHOR
    )
