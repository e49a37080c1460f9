"""Jobs that build the catalog from a file dump or search the dump directly.

``rating_lines`` and ``metadata_lines`` are paths in any form accepted by :func:`shelfscore.sources.lines.read_lines`.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfscore.jobs.search import SearchResult, answer, publish_authors
from shelfscore.operators.dump import (
    DumpSummary,
    catalog_from_lines,
    summarize_metadata_lines,
    summarize_rating_lines,
)
from shelfscore.operators.search import SearchCriteria, search_result_order
from shelfscore.plans.overlap import run_concurrently
from shelfscore.plans.scratch import materialize
from shelfscore.sources.json_export import export_json, read_json_export
from shelfscore.sources.lines import read_lines_repartitioned
from shelfscore.sources.stored import publish_table


@dataclass(frozen=True)
class StrictBuild:
    """Result of a strict build: the validation errors, and the new catalog if there were none."""

    faults: DataFrame
    catalog: DataFrame | None

    @property
    def succeeded(self) -> bool:
        """Whether a catalog was published."""
        return self.catalog is not None


def catalog_from_dump(
    spark: SparkSession, rating_lines: str, metadata_lines: str
) -> DataFrame:
    """Build the catalog from a file dump without writing it."""
    return catalog_from_lines(
        read_lines_repartitioned(spark, rating_lines),
        read_lines_repartitioned(spark, metadata_lines),
    )


def _summarize_dump(
    spark: SparkSession, rating_lines: str, metadata_lines: str, locate: bool
) -> DumpSummary:
    ratings, metadata = run_concurrently(
        spark,
        lambda: summarize_rating_lines(
            read_lines_repartitioned(spark, rating_lines), locate
        ),
        lambda: summarize_metadata_lines(
            read_lines_repartitioned(spark, metadata_lines), locate
        ),
    )
    return DumpSummary(ratings, metadata)


def build_catalog(
    spark: SparkSession, rating_lines: str, metadata_lines: str, output: str
) -> DataFrame:
    """Build the catalog from a file dump, quarantining invalid data.

    Reads each input once. Publishes ``bad_lines`` and ``dropped_books`` first, then ``catalog``.
    """
    summary = _summarize_dump(spark, rating_lines, metadata_lines, locate=False)
    run_concurrently(
        spark,
        lambda: publish_table(summary.bad_lines(), f"{output}/bad_lines"),
        lambda: publish_table(summary.dropped_books(), f"{output}/dropped_books"),
    )
    return publish_table(summary.catalog(), f"{output}/catalog")


def build_catalog_strict(
    spark: SparkSession, rating_lines: str, metadata_lines: str, output: str
) -> StrictBuild:
    """Build the catalog only if the file dump has no validation errors.

    Always publishes ``faults``. If it is not empty, the build fails and any existing ``catalog`` stays current.
    """
    summary = _summarize_dump(spark, rating_lines, metadata_lines, locate=True)
    faults = publish_table(summary.faults(), f"{output}/faults")
    return StrictBuild(
        faults,
        (
            publish_table(summary.catalog(), f"{output}/catalog")
            if faults.isEmpty()
            else None
        ),
    )


def search_books(
    spark: SparkSession,
    rating_lines: str,
    metadata_lines: str,
    output: str,
    year: str | None = None,
    author: str | None = None,
    rating_min: str | None = None,
    rating_max: str | None = None,
) -> SearchResult:
    """Search a file dump by any combination of year, author substring and rating bounds.

    Publishes ``books`` as JSON arrays in ranked order. Invalid arguments raise
    :class:`shelfscore.operators.search.RejectedRequest` before any input is read.
    """
    criteria = SearchCriteria.parse(spark, year, author, rating_min, rating_max)
    return answer(
        catalog_from_dump(spark, rating_lines, metadata_lines), criteria, output
    )


def run_searches(
    spark: SparkSession,
    rating_lines: str,
    metadata_lines: str,
    output: str,
    searches: Mapping[str, Mapping[str, str]],
) -> dict[str, SearchResult]:
    """Run a few named searches with the same raw arguments as :func:`search_books`, reading the dump only once.

    Publishes ``<name>/books`` for each search. If any search fails validation, none are run.
    """
    criteria_by_name = {
        name: SearchCriteria.parse(spark, **arguments)
        for name, arguments in searches.items()
    }
    catalog = materialize(
        catalog_from_dump(spark, rating_lines, metadata_lines), "catalog"
    )
    tasks = (
        partial(answer, catalog, criteria, f"{output}/{name}")
        for name, criteria in criteria_by_name.items()
    )
    return dict(zip(criteria_by_name, run_concurrently(spark, *tasks), strict=True))


def books_by_rating(
    spark: SparkSession,
    rating_lines: str,
    metadata_lines: str,
    output: str,
    rating_min: str | None = None,
    rating_max: str | None = None,
) -> SearchResult:
    """Search a file dump by minimum and/or maximum mean rating."""
    return search_books(
        spark,
        rating_lines,
        metadata_lines,
        output,
        rating_min=rating_min,
        rating_max=rating_max,
    )


def books_by_author(
    spark: SparkSession,
    rating_lines: str,
    metadata_lines: str,
    output: str,
    author: str | None = None,
) -> SearchResult:
    """Search a file dump by author substring."""
    return search_books(spark, rating_lines, metadata_lines, output, author=author)


def books_by_year(
    spark: SparkSession,
    rating_lines: str,
    metadata_lines: str,
    output: str,
    year: str | None = None,
) -> SearchResult:
    """Search a file dump by publication year."""
    return search_books(spark, rating_lines, metadata_lines, output, year=year)


def list_authors(
    spark: SparkSession, rating_lines: str, metadata_lines: str, output: str
) -> DataFrame:
    """List the distinct author strings in a file dump's catalog.

    Publishes ``authors`` as one JSON string per line.
    """
    return publish_authors(
        catalog_from_dump(spark, rating_lines, metadata_lines), output
    )


def export_catalog_json(
    spark: SparkSession, rating_lines: str, metadata_lines: str, output: str
) -> DataFrame:
    """Export a file dump's full catalog in ranked order.

    Publishes ``catalog_json`` as JSON arrays, and returns its lines with their ``place`` and parsed values.
    """
    export_json(
        catalog_from_dump(spark, rating_lines, metadata_lines).orderBy(
            *search_result_order()
        ),
        f"{output}/catalog_json",
    )
    return read_json_export(spark, f"{output}/catalog_json")
