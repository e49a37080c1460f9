"""Build the catalog that every search reads: one row per rated book with valid metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.operators.ratings import (
    filter_complete_ratings,
    rating_summary,
    rating_totals,
    with_avg_rating,
)
from shelfscore.operators.records import (
    DESCRIPTION_COLUMNS,
    current_metadata,
    current_records,
)

CATALOG_COLUMNS = ("item_id", "avg_rating", "rating_count", "title", "authors", "year")


def join_metadata(totals: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left join rating totals to book metadata. ``described`` is null for books without metadata.

    Both sides have one row per book, so the join cannot be skewed. There is no broadcast hint because
    the metadata grows with the catalog.
    """
    return totals.join(metadata.withColumn("described", F.lit(True)), "item_id", "left")


def is_searchable() -> Column:
    """Return a predicate that checks that the fields search requires, ``authors`` and ``year``, are non-null."""
    return F.col("authors").isNotNull() & F.col("year").isNotNull()


def normalize_catalog(books: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert books with totals and metadata to the catalog schema, with a rounded mean and lowercased authors."""
    return (
        with_avg_rating(books)
        .withColumn("authors", F.lower("authors"))
        .select(*CATALOG_COLUMNS, *extra_cols)
    )


def catalog_books(books: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the searchable rows of :func:`join_metadata` in the catalog schema, plus any ``extra_cols``."""
    return normalize_catalog(books.filter(is_searchable()), *extra_cols)


def drop_reasons() -> Column:
    """Return a possibly empty array of the reasons a :func:`join_metadata` row is excluded from the catalog."""
    reasons = F.array(
        F.when(F.col("authors").isNull(), "bad_authors"),
        F.when(F.col("year").isNull(), "bad_year"),
    )
    return F.when(F.col("described"), F.array_compact(reasons)).otherwise(
        F.array(F.lit("orphan"))
    )


def dropped_books(books: DataFrame) -> DataFrame:
    """Return the rows of :func:`join_metadata` that are excluded from the catalog.

    ``reason`` is the first of ``orphan``, ``bad_authors`` and ``bad_year`` that applies.
    """
    return books.filter(~is_searchable()).select(
        "item_id", "rating_count", F.get(drop_reasons(), 0).alias("reason")
    )


def catalog_from_tables(
    ratings: DataFrame, records: DataFrame, with_sum: bool = False
) -> DataFrame:
    """Build the live service's catalog. ``with_sum`` adds ``rating_sum`` for exact aggregation across books."""
    extra_cols = ["rating_sum"] if with_sum else []
    return catalog_books(
        join_metadata(rating_totals(ratings), current_metadata(records)), *extra_cols
    )


def known_book_ids(records: DataFrame) -> DataFrame:
    """Return the distinct IDs of books that have a metadata record, valid or not."""
    return records.select("item_id").distinct()


def orphan_ratings(ratings: DataFrame, records: DataFrame) -> DataFrame:
    """Return the mean rating and rating count for each rated ID that has no metadata record."""
    orphans = rating_summary(ratings).join(
        known_book_ids(records), "item_id", "left_anti"
    )
    return orphans.select("item_id", "avg_rating", "rating_count")


def unrated_books(ratings: DataFrame, records: DataFrame) -> DataFrame:
    """Return the current record of each book that has metadata but no ratings. Searches cannot find these books."""
    rated_ids = filter_complete_ratings(ratings).select("item_id").distinct()
    return (
        current_records(records)
        .join(rated_ids, "item_id", "left_anti")
        .select("item_id", *DESCRIPTION_COLUMNS)
    )
