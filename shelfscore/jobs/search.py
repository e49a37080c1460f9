"""Jobs that search a stored catalog. ``catalog`` is the path to a table published by a catalog job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.operators import authors, changes, request_log, saved_searches
from shelfscore.operators.author_index import AuthorIndex
from shelfscore.operators.requests import (
    ARGUMENT_COLUMNS,
    NO_MATCH,
    OK,
    validate_requests,
)
from shelfscore.operators.search import (
    SearchCriteria,
    search_result_order,
    distinct_authors,
    find_matching_books,
)
from shelfscore.sources.json_export import (
    export_json,
    export_json_values,
    read_json_rows,
    read_json_values,
)
from shelfscore.sources.lines import has_lines
from shelfscore.sources.stored import publish_table, read_table
from shelfscore.sources.tables import SAVED_SEARCHES, SEARCH_REQUESTS


@dataclass(frozen=True)
class SearchResult:
    """Result of a search: its status (``ok`` or ``no_match``), the ranked books and the JSON output directory."""

    status: str
    books: DataFrame
    folder: str


def answer(catalog: DataFrame, criteria: SearchCriteria, output: str) -> SearchResult:
    """Run one search and publish ``books`` as positional JSON arrays in ranked order."""
    spark = catalog.sparkSession
    path = f"{output}/books"
    export_dir = export_json(find_matching_books(catalog, criteria), path)
    books = read_json_rows(spark, path).orderBy(*search_result_order())
    return SearchResult(
        OK if has_lines(spark, export_dir) else NO_MATCH, books, export_dir
    )


def publish_authors(catalog: DataFrame, output: str) -> DataFrame:
    """Publish a catalog's distinct ``authors`` as one JSON string per line."""
    export_json_values(distinct_authors(catalog), f"{output}/authors")
    return read_json_values(catalog.sparkSession, f"{output}/authors")


def search_catalog(
    spark: SparkSession,
    catalog: str,
    output: str,
    year: str | None = None,
    author: str | None = None,
    rating_min: str | None = None,
    rating_max: str | None = None,
) -> SearchResult:
    """Search a stored catalog by any combination of year, author substring and rating bounds.

    Publishes ``books``. If the catalog is partitioned by year, a year filter prunes all other partitions.
    """
    criteria = SearchCriteria.parse(spark, year, author, rating_min, rating_max)
    return answer(read_table(spark, catalog), criteria, output)


def list_catalog_authors(spark: SparkSession, catalog: str, output: str) -> DataFrame:
    """List the distinct author strings in a stored catalog, reading only that column.

    Publishes ``authors`` as one JSON string per line.
    """
    return publish_authors(read_table(spark, catalog), output)


def request_outcomes(
    spark: SparkSession, catalog: str, requests: str, output: str
) -> DataFrame:
    """Compute the status and number of matching books for each request in a search log.

    Publishes ``request_outcomes``. An invalid request gets an error status and does not fail the job.
    """
    search_log = SEARCH_REQUESTS.read(spark, requests).select(
        "request_id", "route", *ARGUMENT_COLUMNS
    )
    outcomes = request_log.request_outcomes(
        AuthorIndex(read_table(spark, catalog)), search_log
    )
    return publish_table(outcomes.drop("route"), f"{output}/request_outcomes")


def batch_search(
    spark: SparkSession, catalog: str, searches: str, output: str
) -> DataFrame:
    """Run a table of saved searches and list every match.

    Publishes ``rejected_searches``, with their status and raw arguments, and ``matches``.
    """
    validated = validate_requests(
        SAVED_SEARCHES.read(spark, searches).withColumn(
            "raw", F.struct(*ARGUMENT_COLUMNS)
        )
    )
    rejected = validated.filter(F.col("status") != OK).select(
        "search_id", "status", "raw.*"
    )
    publish_table(rejected, f"{output}/rejected_searches")
    return publish_table(
        saved_searches.batch_search(read_table(spark, catalog), validated),
        f"{output}/matches",
    )


def compare_catalogs(
    spark: SparkSession,
    old_catalog: str,
    catalog: str,
    output: str,
    searches: str | None = None,
) -> DataFrame:
    """List the inserts, updates and deletes between two stored catalogs.

    Publishes ``catalog_changes`` and, given a table of saved searches, ``saved_search_alerts``.
    """
    paired = changes.pair_catalogs(
        read_table(spark, old_catalog), read_table(spark, catalog)
    )
    if searches is not None:
        alerts = saved_searches.saved_search_alerts(
            paired, validate_requests(SAVED_SEARCHES.read(spark, searches))
        )
        publish_table(alerts, f"{output}/saved_search_alerts")
    return publish_table(changes.catalog_changes(paired), f"{output}/catalog_changes")


def author_autocomplete(spark: SparkSession, catalog: str, output: str) -> DataFrame:
    """Build the autocomplete table for author search.

    Publishes ``author_autocomplete``, sorted so that a lookup by ``typed_text`` skips nearly all files.
    """
    completions = authors.author_autocomplete(read_table(spark, catalog))
    return publish_table(
        completions.orderBy("typed_text", "place"), f"{output}/author_autocomplete"
    )
