"""Per-book rating statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscore.functions.numbers import MAX_RATING, MIN_RATING, rounded_mean


def filter_complete_ratings(ratings: DataFrame, *required_columns: str) -> DataFrame:
    """Drop rows with a null ``item_id``, ``rating`` or required column. Duplicates and out-of-range values are kept."""
    for name in ("item_id", "rating", *required_columns):
        ratings = ratings.filter(F.col(name).isNotNull())
    return ratings


def deduplicate_ratings(ratings: DataFrame, *columns: str) -> DataFrame:
    """Select ``rating_id`` and ``columns``, dropping duplicates caused by redelivery."""
    return ratings.select("rating_id", *columns).distinct()


def is_rating_out_of_range() -> Column:
    """Return whether ``rating`` is below ``MIN_RATING`` or above ``MAX_RATING``."""
    return ~F.col("rating").between(MIN_RATING, MAX_RATING)


def rating_totals(
    ratings: DataFrame, group_by: Sequence[Column | str] = ("item_id",)
) -> DataFrame:
    """Compute ``rating_sum`` and ``rating_count``, per book by default. Partial aggregation handles key skew."""
    totals = F.sum("rating").alias("rating_sum"), F.count("*").alias("rating_count")
    return filter_complete_ratings(ratings).groupBy(*group_by).agg(*totals)


def summed_totals() -> list[Column]:
    """Return aggregate expressions that sum ``rating_sum`` and ``rating_count``."""
    return [F.sum(name).alias(name) for name in ("rating_sum", "rating_count")]


def unrounded_mean() -> Column:
    """Compute a row's mean rating from its ``rating_sum`` and ``rating_count``."""
    return F.col("rating_sum") / F.col("rating_count")


def pooled_mean() -> Column:
    """Return an aggregate expression for the count-weighted mean rating of pre-aggregated rows."""
    return F.sum("rating_sum") / F.sum("rating_count")


def with_avg_rating(totals: DataFrame) -> DataFrame:
    """Add ``avg_rating``, the mean rounded to two decimal places."""
    return totals.withColumn("avg_rating", rounded_mean("rating_sum", "rating_count"))


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Compute each book's rating sum, count and rounded mean."""
    return with_avg_rating(rating_totals(ratings))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute each book's rating histogram, exact median and population standard deviation.

    All statistics are derived from counts per book and rating value, which avoids sorting individual ratings.
    """
    rating, count = F.col("rating"), F.col("count")
    book_window = Window.partitionBy("item_id")
    histogram = filter_complete_ratings(ratings).groupBy("item_id", "rating").count()
    histogram = histogram.withColumns(
        {
            "total": F.sum(count).over(book_window),
            "mean": F.sum(rating * count).over(book_window)
            / F.sum(count).over(book_window),
            "at_most": F.sum(count).over(book_window.orderBy("rating")),
        }
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    lower_median = F.min(F.when(2 * F.col("at_most") >= F.col("total"), rating))
    upper_median = F.min(F.when(2 * F.col("at_most") > F.col("total"), rating))
    return histogram.groupBy("item_id").agg(
        F.sum(count).alias("rating_count"),
        *(
            count_where(rating == stars).alias(f"stars_{stars}")
            for stars in range(MIN_RATING, MAX_RATING + 1)
        ),
        count_where(is_rating_out_of_range()).alias("off_scale"),
        ((lower_median.cast("double") + upper_median) / 2).alias("median_rating"),
        F.sqrt(F.sum(count * (rating - F.col("mean")) ** 2) / F.sum(count)).alias(
            "rating_stddev"
        ),
    )


def latest_rating_means(ratings: DataFrame) -> DataFrame:
    """Compute two means per book: over all ratings, and over each reader's latest rating only.

    Ratings with a null timestamp sort earliest. Each anonymous submission counts as a separate reader.
    """
    anonymous_key = F.when(F.col("user_id").isNull(), F.col("rating_id"))
    by_book_and_reader = filter_complete_ratings(ratings).groupBy(
        "item_id", "user_id", anonymous_key
    )
    reader_book_stats = by_book_and_reader.agg(
        F.sum("rating").alias("rating_sum"),
        F.count("*").alias("rating_count"),
        F.max(F.struct("rated_at", "rating_id", "rating"))["rating"].alias("vote"),
    )
    return reader_book_stats.groupBy("item_id").agg(
        F.sum("rating_count").alias("rating_count"),
        rounded_mean(F.sum("rating_sum"), F.sum("rating_count")).alias("avg_rating"),
        F.count("*").alias("vote_count"),
        rounded_mean(F.sum("vote"), F.count("*")).alias("vote_avg_rating"),
    )
