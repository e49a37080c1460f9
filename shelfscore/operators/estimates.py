"""Approximate aggregations using mergeable sketches, whose size is independent of the input row count."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.functions.dates import utc_day
from shelfscore.functions.numbers import decade
from shelfscore.operators.authors import explode_authors
from shelfscore.operators.ratings import filter_complete_ratings
from shelfscore.operators.requests import author_search_texts
from shelfscore.plans.scratch import materialize_with_metrics

PERCENTILES = (10, 25, 50, 75, 90, 99)

# HyperLogLog with 2**14 registers has a standard error of about 0.8% and takes at most 16 kB.
_LOG_REGISTERS = 14
# Approximate percentiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
# Frequent-item sketches are merged in this many groups, so no single task merges the sketches of all input splits.
_MERGE_GROUPS = 256


def approx_author_readers(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Estimate the number of distinct ``readers`` per author by merging per-book sketches."""
    by_book = filter_complete_ratings(ratings, "user_id").groupBy("item_id")
    sketches = by_book.agg(F.hll_sketch_agg("user_id", _LOG_REGISTERS).alias("sketch"))
    author_sketches = explode_authors(
        sketches.join(books.select("item_id", "authors"), "item_id")
    )
    return author_sketches.groupBy("author_name").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("readers")
    )


def daily_reader_sketches(ratings: DataFrame) -> DataFrame:
    """Return the exact ``rating_count`` and a HyperLogLog ``sketch`` of readers for each UTC rating date."""
    by_day = ratings.dropna(subset=["user_id", "rating", "rated_at"]).groupBy(
        utc_day("rated_at").alias("rated_on")
    )
    return by_day.agg(
        F.count("*").alias("rating_count"),
        F.hll_sketch_agg("user_id", _LOG_REGISTERS).alias("sketch"),
    )


def readers_between(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge :func:`daily_reader_sketches` over an inclusive date range into one distinct ``readers`` estimate."""
    in_range = daily_sketches.filter(F.col("rated_on").between(start_date, end_date))
    return in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("readers")
    )


def trailing_reader_reach(
    daily_sketches: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate distinct readers for each day and its trailing window from :func:`daily_reader_sketches`."""
    window_end = F.explode(
        F.sequence("rated_on", F.date_add("rated_on", window_days - 1))
    ).alias("rated_on")
    windows = daily_sketches.select(window_end, "sketch").groupBy("rated_on")
    trailing = windows.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
            f"readers_{window_days}d"
        )
    )
    daily = daily_sketches.select(
        "rated_on", "rating_count", F.hll_sketch_estimate("sketch").alias("day_readers")
    )
    return daily.join(trailing, "rated_on")


def approx_rating_quantiles(catalog: DataFrame) -> DataFrame:
    """Estimate percentiles of the books' mean rating and rating count per publication decade."""
    fractions = [pct / 100 for pct in PERCENTILES]
    decades = catalog.groupBy(decade(F.col("year")).alias("decade")).agg(
        F.count("*").alias("books"),
        F.lit(list(PERCENTILES)).alias("pct"),
        F.percentile_approx("avg_rating", fractions, _RANK_ACCURACY).alias(
            "avg_rating_at"
        ),
        F.percentile_approx("rating_count", fractions, _RANK_ACCURACY).alias(
            "rating_count_at"
        ),
    )
    exploded = decades.select(
        "decade",
        "books",
        F.inline(F.arrays_zip("pct", "avg_rating_at", "rating_count_at")),
    )
    return exploded.select("decade", "pct", "books", "avg_rating_at", "rating_count_at")


def approx_frequent_searches(
    requests: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return search texts that make up at least ``min_share`` of author searches, with estimated ``requests``.

    Texts below half that share are never reported. A frequent-items sketch tracking ``t`` texts has a count error
    below ``4.5 / t`` of its input size. The sketch is sized to keep that under a quarter of ``min_share``.
    """
    max_tracked = F.lit(math.ceil(20 / min_share))
    searches = author_search_texts(requests).withColumn(
        "group", F.pmod(F.spark_partition_id(), _MERGE_GROUPS)
    )
    top_k = searches.groupBy("group").agg(
        F.call_function("approx_top_k", "search_text", max_tracked, max_tracked).alias(
            "top"
        ),
        F.count("*").alias("size"),
    )
    top_k, metrics = materialize_with_metrics(
        top_k, "frequent-texts", total=F.zeroifnull(F.sum("size"))
    )
    by_text = top_k.select(F.inline("top")).groupBy(F.col("item").alias("search_text"))
    return by_text.agg(F.sum("count").alias("requests")).filter(
        F.col("requests") >= 0.75 * min_share * metrics["total"]
    )
