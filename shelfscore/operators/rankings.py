"""Catalog rankings and rollups. Functions that pool ratings require the catalog's ``rating_sum`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.functions.numbers import decade
from shelfscore.functions.text import squeeze
from shelfscore.operators.catalog import CATALOG_COLUMNS
from shelfscore.operators.ratings import pooled_mean
from shelfscore.plans.ordering import top_per_group, with_global_row_number
from shelfscore.plans.projection import with_columns_no_pushdown
from shelfscore.plans.scratch import materialize, materialize_with_metrics
from shelfscore.plans.skew import salted_join


def top_books_per_year(catalog: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` books per publication year by mean rating, breaking ties by higher rating count."""
    sort_order = [F.desc("avg_rating"), F.desc("rating_count"), "item_id"]
    return top_per_group(catalog, ["year"], sort_order, top_n).select(
        "place", *CATALOG_COLUMNS
    )


def weighted_book_ranking(catalog: DataFrame, damping: int = 25) -> DataFrame:
    """Rank all books by Bayesian average, with a prior of ``damping`` ratings at the catalog mean."""
    totals = catalog.select("item_id", "rating_sum", "rating_count")
    books, metrics = materialize_with_metrics(totals, "book-totals", mean=pooled_mean())
    weighted_rating = (F.col("rating_sum") + damping * F.lit(metrics["mean"])) / (
        F.col("rating_count") + damping
    )
    scored = books.select(
        "item_id", "rating_count", weighted_rating.alias("weighted_rating")
    )
    return with_global_row_number(scored, [F.desc("weighted_rating"), "item_id"])


def publication_year_rollup(catalog: DataFrame) -> DataFrame:
    """Aggregate book, author string and rating statistics at the ``year``, ``decade`` and ``all`` levels."""
    year = F.col("year")
    periods = F.stack(
        F.lit(3),
        F.lit("year"),
        year,
        F.lit("decade"),
        decade(year),
        F.lit("all"),
        F.lit(0),
    )
    books = catalog.select(periods.alias("level", "period_start"), "*")
    return books.groupBy("level", "period_start").agg(
        F.count("*").alias("books"),
        F.count_distinct("authors").alias("author_strings"),
        F.sum("rating_count").alias("rating_count"),
        pooled_mean().alias("mean_rating"),
        F.avg("avg_rating").alias("mean_book_rating"),
    )


def duplicate_books(catalog: DataFrame) -> DataFrame:
    """Find books with the same title and authors, ignoring case and spacing, and pool their ratings per work."""
    work_keys = ["work_title", "work_authors"]
    books = with_columns_no_pushdown(
        catalog, work_title=squeeze("title"), work_authors=squeeze("authors")
    )
    books = books.filter((F.col("work_title") != "") & (F.col("work_authors") != ""))
    books = materialize(
        books.select("item_id", *work_keys, "rating_sum", "rating_count"), "editions"
    )
    works = books.groupBy(*work_keys).agg(
        F.min("item_id").alias("work_id"),
        F.count("*").alias("editions"),
        F.sum("rating_count").alias("work_rating_count"),
        pooled_mean().alias("work_mean_rating"),
    )
    duplicates = salted_join(
        books, works.filter(F.col("editions") > 1), work_keys, scatter_by=["item_id"]
    )
    return duplicates.select(
        "item_id", "work_id", "editions", "work_rating_count", "work_mean_rating"
    )
