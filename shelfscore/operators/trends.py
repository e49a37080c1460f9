"""Time-series aggregations of ratings.

Ratings are pre-aggregated to one row per book and period, so window sizes are bounded by the number
of periods regardless of a book's popularity.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscore.functions.dates import (
    to_micros,
    micros_between,
    utc_day,
    utc_month,
    utc_week,
)
from shelfscore.functions.numbers import rounded_mean
from shelfscore.operators.catalog import known_book_ids
from shelfscore.operators.ratings import (
    filter_complete_ratings,
    deduplicate_ratings,
    is_rating_out_of_range,
    rating_totals,
    unrounded_mean,
)
from shelfscore.plans.ordering import top_per_group
from shelfscore.plans.partitioning import partition_by_load
from shelfscore.plans.skew import HotKeys

# Maximum delay between event time (the user's clock) and arrival time before a rating counts as late.
MAX_ARRIVAL_DELAY = timedelta(hours=48)


def monthly_rating_history(ratings: DataFrame) -> DataFrame:
    """Return each book's monthly and cumulative rating count and mean, for the months in which it was rated."""
    month = utc_month("rated_at").alias("month_start")
    monthly_totals = rating_totals(
        filter_complete_ratings(ratings, "rated_at"), ["item_id", month]
    )
    running_window = (
        Window.partitionBy("item_id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = monthly_totals.withColumns(
        {
            "running_sum": F.sum("rating_sum").over(running_window),
            "running_count": F.sum("rating_count").over(running_window),
        }
    )
    return running_totals.select(
        "item_id",
        "month_start",
        F.col("rating_count").alias("month_count"),
        unrounded_mean().alias("month_mean"),
        "running_count",
        rounded_mean("running_sum", "running_count").alias("running_avg_rating"),
    )


def trending_books(ratings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's ``top_n`` books by week-over-week increase in rating count."""
    weekly_groups = filter_complete_ratings(ratings, "rated_at").groupBy(
        "item_id", utc_week("rated_at").alias("week_start")
    )
    previous_week_window = (
        Window.partitionBy("item_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    counts = weekly_groups.agg(F.count("*").alias("week_count"))
    counts = counts.withColumn(
        "previous_count",
        F.coalesce(F.sum("week_count").over(previous_week_window), F.lit(0)),
    )
    increase = F.col("week_count") - F.col("previous_count")
    top_books = top_per_group(
        counts.filter(increase > 0), ["week_start"], [increase.desc(), "item_id"], top_n
    )
    return top_books.select(
        "week_start", "place", "item_id", "week_count", "previous_count"
    )


def rating_bursts(ratings: DataFrame) -> DataFrame:
    """Run :func:`detect_burst_days` on deduplicated ratings, aggregated by the UTC day of ``rated_at``."""
    deduplicated = deduplicate_ratings(
        filter_complete_ratings(ratings, "rated_at"), "item_id", "rating", "rated_at"
    )
    return detect_burst_days(
        rating_totals(deduplicated, ["item_id", utc_day("rated_at").alias("rated_on")])
    )


def detect_burst_days(
    daily_totals: DataFrame,
    min_ratings: int = 20,
    factor: int = 10,
    prior_days: int = 28,
) -> DataFrame:
    """Detect bursts in rating totals per book and ``rated_on``.

    A burst day has at least ``min_ratings`` ratings and at least ``factor`` times the average daily
    count over the preceding ``prior_days`` days.
    """
    prior_window = (
        Window.partitionBy("item_id")
        .orderBy(F.unix_date("rated_on"))
        .rangeBetween(-prior_days, -1)
    )
    with_baseline = daily_totals.select(
        *daily_totals.drop("rating_sum", "rating_count").columns,
        F.col("rating_count").alias("day_count"),
        unrounded_mean().alias("day_mean"),
        F.coalesce(F.sum("rating_count").over(prior_window), F.lit(0)).alias(
            "prior_count"
        ),
        (
            F.sum("rating_sum").over(prior_window)
            / F.sum("rating_count").over(prior_window)
        ).alias("prior_mean"),
    )
    day_count = F.col("day_count")
    return with_baseline.filter(
        (day_count >= min_ratings)
        & (prior_days * day_count >= factor * F.col("prior_count"))
    )


def rating_feed_quality(ratings: DataFrame, book_records: DataFrame) -> DataFrame:
    """Count duplicate, incomplete, out-of-range, late and orphan ratings per arrival day.

    Duplicates share an ``item_id``, so one shuffle on it serves both deduplication and the book lookup.
    """
    quality_checks = {
        "missing_item": F.col("item_id").isNull(),
        "missing_user": F.col("user_id").isNull(),
        "missing_rating": F.col("rating").isNull(),
        "missing_time": F.col("rated_at").isNull(),
        "off_scale": is_rating_out_of_range(),
        "late_rows": micros_between("rated_at", "received_at")
        > to_micros(MAX_ARRIVAL_DELAY),
    }

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("row_count")).otherwise(0))

    flagged = ratings.withColumns(
        {"received_on": utc_day("received_at"), **quality_checks}
    )
    flagged = flagged.select("rating_id", "received_on", "item_id", *quality_checks)
    hot_keys = HotKeys.find(ratings, "item_id")
    total_rows = ratings.count() + book_records.count()
    salted_ratings, known_books = (
        partition_by_load(df, total_rows, *hot_keys.salted_key)
        for df in (
            hot_keys.scatter(flagged, by=["rating_id"]),
            hot_keys.replicate(known_book_ids(book_records)),
        )
    )
    deduplicated = salted_ratings.groupBy(*salted_ratings.columns).agg(
        F.count("*").alias("row_count")
    )
    joined = deduplicated.join(
        known_books.withColumn("known", F.lit(True)), hot_keys.salted_key, "left"
    )
    return joined.groupBy("received_on").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(F.col("row_count") - 1).alias("repeated_rows"),
        *(count_rows_where(F.col(name)).alias(name) for name in quality_checks),
        count_rows_where(F.col("item_id").isNotNull() & F.col("known").isNull()).alias(
            "orphan_rows"
        ),
    )
