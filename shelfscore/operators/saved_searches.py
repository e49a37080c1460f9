"""Batch evaluation of saved searches: matches, facet counts and change alerts.

All functions expect searches validated by :func:`shelfscore.operators.requests.validate_requests`.
The catalog is scanned twice, so it should be a materialized table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.functions.numbers import decade
from shelfscore.operators.author_index import AuthorIndex
from shelfscore.operators.requests import CRITERIA_COLUMNS, filter_valid_requests
from shelfscore.operators.shelves import (
    SEARCH_KEY_COLUMNS,
    in_rating_range,
    key_books_for_search,
    with_search_key,
)
from shelfscore.plans.scratch import materialize, materialize_with_metrics
from shelfscore.plans.skew import salted_join

# Broadcast threshold for the searches, measured after exploding by rating band. Above it, the books are shuffled.
MAX_BROADCAST_BYTES = 64 * 2**20

# The rating band is part of the join key, so a search joins only to books in the bands that its range overlaps.
_GRADES_PER_BAND = 25
_BYTES_PER_SEARCH = 128


def _rating_band(scaled_rating_col: str) -> Column:
    return F.floor(F.col(scaled_rating_col) / _GRADES_PER_BAND)


def _matches(books: DataFrame, validated_searches: DataFrame) -> DataFrame:
    """Join books to the valid searches they match, adding ``search_id`` and ``criteria``."""
    bands = F.explode(F.sequence(_rating_band("low"), _rating_band("high"))).alias(
        "band"
    )
    searches = with_search_key(filter_valid_requests(validated_searches))
    searches = searches.select(
        "search_id",
        *SEARCH_KEY_COLUMNS,
        "author",
        F.struct(*CRITERIA_COLUMNS).alias("criteria"),
        bands
    )
    estimated_bytes = F.zeroifnull(
        F.sum(2 * F.octet_length("shelf") + _BYTES_PER_SEARCH)
    )
    searches, metrics = materialize_with_metrics(
        searches, "searches", size=estimated_bytes
    )
    keyed_books = key_books_for_search(AuthorIndex(books), searches).withColumn(
        "band", _rating_band("grade")
    )

    if metrics["size"] <= MAX_BROADCAST_BYTES:
        candidates = keyed_books.join(F.broadcast(searches), ["shelf", "band"])
    else:
        candidates = salted_join(
            materialize(keyed_books, "shelved"),
            searches,
            ["shelf", "band"],
            scatter_by=["item_id"],
        )
    return candidates.filter(in_rating_range()).select(
        "search_id", "criteria", *books.columns
    )


def batch_search(catalog: DataFrame, validated_searches: DataFrame) -> DataFrame:
    """Return one row per valid search and matching book."""
    return _matches(catalog, validated_searches).drop("criteria")


def search_facets(catalog: DataFrame, validated_searches: DataFrame) -> DataFrame:
    """Count each valid search's matches by ``decade``, by whole ``stars`` and in total (``all``)."""
    matches = _matches(
        catalog.select("item_id", "avg_rating", "authors", "year"), validated_searches
    )
    stars = F.floor("avg_rating").cast("int")
    counts = matches.groupBy(
        "search_id", decade(F.col("year")).alias("decade"), stars.alias("stars")
    ).count()
    facets = counts.withColumn("all", F.lit(0))
    facets = facets.unpivot(
        ["search_id", "count"], ["decade", "stars", "all"], "facet", "facet_value"
    )
    return facets.groupBy("search_id", "facet", "facet_value").agg(
        F.sum("count").alias("books")
    )


def _matches_criteria(book: Column, criteria: Column) -> Column:
    """Return whether a book satisfies all non-null criteria. A null book never matches."""
    violates_criteria = (
        (book["year"] != criteria["year"])
        | ~book["authors"].contains(criteria["author"])
        | (book["avg_rating"] < criteria["rating_min"])
        | (book["avg_rating"] > criteria["rating_max"])
    )
    return book.isNotNull() & ~F.coalesce(violates_criteria, F.lit(False))


def saved_search_alerts(
    paired_catalogs: DataFrame, validated_searches: DataFrame
) -> DataFrame:
    """Return the books that ``entered`` or ``left`` each valid search's results between two catalog snapshots.

    Only books whose searchable columns changed are evaluated. Each version of a changed book is joined to the
    searches with the other version attached as a struct, which avoids joining the two result sets.
    """

    def searchable_fields(version_col: str) -> Column:
        book = F.col(version_col)
        return F.when(
            book.isNotNull(),
            F.struct(book["avg_rating"], book["authors"], book["year"]),
        )

    old = searchable_fields("old")
    new = searchable_fields("new")
    stacked = F.stack(
        F.lit(2), F.lit("left"), "old", "new", F.lit("entered"), "new", "old"
    )
    versions = paired_catalogs.filter(~old.eqNullSafe(new)).select(
        "item_id", stacked.alias("change_type", "this", "other")
    )
    versions = versions.filter(F.col("this").isNotNull()).select(
        "item_id",
        "change_type",
        "this.avg_rating",
        "this.authors",
        "this.year",
        F.col("other").dropFields("title", "rating_count").alias("other"),
    )
    alerts = _matches(
        materialize(versions, "changed-books"), validated_searches
    ).filter(~_matches_criteria(F.col("other"), F.col("criteria")))
    return alerts.select("search_id", "item_id", "change_type")
