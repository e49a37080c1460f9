"""Reports on the file dump: parsing, catalog builds and catalog searches."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.jobs import dump as jobs
from shelfscore.operators import dump, parsing, search
from shelfscore.plans.overlap import run_concurrently
from shelfscore.plans.partitioning import repartition_small_scan
from shelfscore.plans.scratch import scratch_path
from shelfscore.queries.common import (
    AUTHOR,
    int_sql,
    new_output_path,
    strip_sql,
    summary_sql,
)
from shelfscore.sources.lines import read_lines_repartitioned, unpack_lines
from shelfscore.sources.tables import METADATA_LINES, RATING_LINES

# Raw search arguments used by these reports.
YEAR = "2004"
COMBINED_SEARCH = {
    "year": YEAR,
    "author": AUTHOR,
    "rating_min": "3.6",
    "rating_max": "4.3",
}
RATING_SEARCHES = {
    "min": {"rating_min": "4.3"},
    "max": {"rating_max": "4.3"},
    "min_max": {"rating_min": "3.5", "rating_max": "4.3"},
}


def _input_paths(data_dir: str) -> tuple[str, str]:
    return RATING_LINES.path_in(data_dir), METADATA_LINES.path_in(data_dir)


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each rating line by field position into a status, item ID and rating."""
    return parsing.parse_rating_lines(
        repartition_small_scan(RATING_LINES.load(spark, data_dir))
    ).drop("raw_line")


PARSE_RATING_LINES_SQL = f"""
SELECT line_no,
    CASE WHEN len(pieces) < 4 THEN 'too_few_fields' WHEN rating IS NULL THEN 'bad_rating' ELSE 'ok' END AS status,
    CASE WHEN rating IS NOT NULL THEN {strip_sql("split_part(pieces[2], ',', 1)")} END AS item_id, rating
FROM (
    SELECT line_no, string_split(raw_line, ':') AS pieces, {int_sql("replace(pieces[4], '}', '')")} AS rating
    FROM rating_lines)
"""


def _json_objects_sql(lines_table: str) -> str:
    return f"""(
    SELECT line_no, doc, CASE WHEN json_type(doc, '$.item_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        THEN doc ->> '$.item_id' END AS item_id
    FROM (
        SELECT line_no,
            CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\\s*[{{]') THEN raw_line END AS doc
        FROM {lines_table}))"""


def parse_metadata_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each metadata line into a status and typed fields."""
    return parsing.parse_metadata_lines(
        repartition_small_scan(METADATA_LINES.load(spark, data_dir))
    ).drop("raw_line")


PARSE_METADATA_LINES_SQL = f"""
SELECT line_no, CASE WHEN doc IS NULL THEN 'bad_json' WHEN item_id IS NULL THEN 'bad_id' ELSE 'ok' END AS status,
    item_id,
    CASE WHEN json_type(good, '$.title') = 'VARCHAR' THEN good ->> '$.title' END AS title,
    CASE WHEN json_type(good, '$.authors') = 'VARCHAR' THEN good ->> '$.authors' END AS authors,
    CASE WHEN json_type(good, '$.year') = 'VARCHAR' THEN {int_sql("good ->> '$.year'")}
        WHEN json_type(good, '$.year') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(trunc(try_cast(good ->> '$.year' AS DOUBLE)) AS INTEGER) END AS year
FROM (SELECT *, CASE WHEN item_id IS NOT NULL THEN doc END AS good FROM {_json_objects_sql("metadata_lines")})
"""


def recover_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rating lines that the positional parser rejects or misreads by parsing them as JSON."""
    return parsing.recover_rating_lines(
        repartition_small_scan(RATING_LINES.load(spark, data_dir))
    )


RECOVER_RATING_LINES_SQL = f"""
WITH keyed AS (
    SELECT line_no, item_id, CASE WHEN json_type(doc, '$.rating') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.rating' AS INTEGER) END AS rating
    FROM {_json_objects_sql("rating_lines")})
SELECT line_no, k.item_id, k.rating, CASE p.status WHEN 'ok' THEN 'misread' ELSE 'rejected' END AS problem
FROM keyed k JOIN ({PARSE_RATING_LINES_SQL}) p USING (line_no)
WHERE k.item_id IS NOT NULL AND k.rating IS NOT NULL
    AND (p.status <> 'ok' OR p.item_id <> k.item_id OR p.rating <> k.rating)
"""


def latest_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate metadata records, keeping the last valid line for each book."""
    return dump.latest_metadata(
        read_lines_repartitioned(spark, METADATA_LINES.path_in(data_dir))
    )


LATEST_METADATA_SQL = f"""
SELECT item_id, line_no, count(*) OVER (PARTITION BY item_id) AS versions, title, authors, year
FROM ({PARSE_METADATA_LINES_SQL}) WHERE status = 'ok'
QUALIFY line_no = max(line_no) OVER (PARTITION BY item_id)
"""


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the dump's text files from their archives, then build and store the catalog from them."""
    unpack_tasks = (
        partial(
            unpack_lines,
            archive.load(spark, data_dir),
            scratch_path(spark, archive.name),
        )
        for archive in (RATING_LINES, METADATA_LINES)
    )
    return jobs.build_catalog(
        spark, *run_concurrently(spark, *unpack_tasks), new_output_path(spark)
    )


BUILD_CATALOG_SQL = f"""
SELECT item_id, avg_rating, rating_count, title, lower(authors) AS authors, year
FROM {summary_sql(f"({PARSE_RATING_LINES_SQL})")} JOIN ({LATEST_METADATA_SQL}) USING (item_id)
WHERE authors IS NOT NULL AND year IS NOT NULL
"""


def build_catalog_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors that prevent a strict build from publishing the catalog."""
    return jobs.build_catalog_strict(
        spark, *_input_paths(data_dir), new_output_path(spark)
    ).faults


BUILD_CATALOG_STRICT_SQL = f"""
WITH parsed AS ({PARSE_RATING_LINES_SQL}),
books AS (
    SELECT * FROM (SELECT item_id, min(line_no) AS first_line_no FROM parsed WHERE status = 'ok' GROUP BY item_id)
    LEFT JOIN ({LATEST_METADATA_SQL}) USING (item_id))
SELECT 'bad_rating_line' AS fault, line_no, NULL::VARCHAR AS item_id FROM parsed WHERE status <> 'ok'
UNION ALL SELECT 'bad_metadata_line', line_no, NULL FROM ({PARSE_METADATA_LINES_SQL}) WHERE status <> 'ok'
UNION ALL SELECT 'orphan', first_line_no, item_id FROM books WHERE line_no IS NULL
UNION ALL SELECT 'bad_authors', line_no, item_id FROM books WHERE line_no IS NOT NULL AND authors IS NULL
UNION ALL SELECT 'bad_year', line_no, item_id FROM books WHERE line_no IS NOT NULL AND year IS NULL
"""


def books_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run minimum, maximum and range searches on mean rating, highest rated first; ``bounds`` names the search."""
    results = jobs.run_searches(
        spark, *_input_paths(data_dir), new_output_path(spark), RATING_SEARCHES
    )
    labelled_dfs = (
        result.books.select(F.lit(bounds).alias("bounds"), "*")
        for bounds, result in results.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs).orderBy(
        "bounds", *search.search_result_order()
    )


BOOKS_BY_RATING_SQL = f"""
WITH books AS ({BUILD_CATALOG_SQL})
SELECT 'min' AS bounds, * FROM books WHERE avg_rating >= 4.3
UNION ALL SELECT 'max', * FROM books WHERE avg_rating <= 4.3
UNION ALL SELECT 'min_max', * FROM books WHERE avg_rating BETWEEN 3.5 AND 4.3
"""


def books_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search books by author substring, highest rated first."""
    return jobs.books_by_author(
        spark, *_input_paths(data_dir), new_output_path(spark), AUTHOR
    ).books


BOOKS_BY_AUTHOR_SQL = (
    f"SELECT * FROM ({BUILD_CATALOG_SQL}) WHERE contains(authors, 'john')"
)


def books_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search books by publication year, highest rated first."""
    return jobs.books_by_year(
        spark, *_input_paths(data_dir), new_output_path(spark), YEAR
    ).books


BOOKS_BY_YEAR_SQL = f"SELECT * FROM ({BUILD_CATALOG_SQL}) WHERE year = 2004"


def search_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books matching all of the year, author and rating range filters, highest rated first."""
    return jobs.search_books(
        spark, *_input_paths(data_dir), new_output_path(spark), **COMBINED_SEARCH
    ).books


SEARCH_BOOKS_SQL = f"""
SELECT * FROM ({BUILD_CATALOG_SQL})
WHERE year = 2004 AND contains(authors, 'john') AND avg_rating BETWEEN 3.6 AND 4.3
"""


def search_every_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the combined search for each of the 15 non-empty subsets of its four criteria."""
    criteria = search.SearchCriteria.parse(spark, **COMBINED_SEARCH)
    return search.search_every_combination(
        jobs.catalog_from_dump(spark, *_input_paths(data_dir)), criteria
    )


SEARCH_EVERY_COMBINATION_SQL = f"""
SELECT concat_ws('_', by_year, by_author, by_min, by_max) AS criteria, books.*
FROM ({BUILD_CATALOG_SQL}) books
JOIN (VALUES ('year'), (NULL)) y(by_year) ON by_year IS NULL OR year = 2004
JOIN (VALUES ('author'), (NULL)) a(by_author) ON by_author IS NULL OR contains(authors, 'john')
JOIN (VALUES ('min'), (NULL)) lo(by_min) ON by_min IS NULL OR avg_rating >= 3.6
JOIN (VALUES ('max'), (NULL)) hi(by_max) ON by_max IS NULL OR avg_rating <= 4.3
WHERE criteria <> ''
"""


def list_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct author strings of all rated books."""
    return jobs.list_authors(spark, *_input_paths(data_dir), new_output_path(spark))


LIST_AUTHORS_SQL = f"SELECT DISTINCT authors FROM ({BUILD_CATALOG_SQL})"


def export_catalog_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole catalog as positional JSON arrays, highest rated first, and read the export back."""
    return jobs.export_catalog_json(
        spark, *_input_paths(data_dir), new_output_path(spark)
    )


EXPORT_CATALOG_JSON_SQL = f"""
SELECT row_number() OVER (ORDER BY avg_rating DESC, item_id) AS place,
    json_array(item_id, avg_rating, rating_count, title, authors, year)::VARCHAR AS json_line, *
FROM ({BUILD_CATALOG_SQL})
"""
