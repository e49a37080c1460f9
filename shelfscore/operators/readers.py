"""Reader rating profiles and reader similarity based on co-rated books."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscore.operators.ratings import filter_complete_ratings, pooled_mean
from shelfscore.plans.partitioning import partition_by_load
from shelfscore.plans.scratch import materialize
from shelfscore.plans.skew import HotKeys, salted_join, sharded_join

# Use as many rows per LSH band as the band limit allows: more rows mean fewer false-positive candidates.
_MAX_BANDS = 192
_MAX_BAND_ROWS = 12


def reader_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each reader's activity and mean rating, along with the overall mean rating of the same books."""
    by_reader_and_book = filter_complete_ratings(ratings).groupBy("user_id", "item_id")
    reader_book_stats = by_reader_and_book.agg(
        F.sum("rating").alias("rating_sum"),
        F.count("*").alias("rating_count"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    reader_book_stats = materialize(reader_book_stats, "reader-books")
    book_means = reader_book_stats.groupBy("item_id").agg(
        pooled_mean().alias("book_mean")
    )
    joined = salted_join(
        reader_book_stats.filter(F.col("user_id").isNotNull()),
        book_means,
        ["item_id"],
        scatter_by=["user_id"],
    )
    return joined.groupBy("user_id").agg(
        F.sum("rating_count").alias("rating_count"),
        F.count("*").alias("books"),
        pooled_mean().alias("mean_rating"),
        (
            F.sum(F.col("book_mean") * F.col("rating_count")) / F.sum("rating_count")
        ).alias("crowd_mean_rating"),
        F.min("first_rated_at").alias("first_rated_at"),
        F.max("last_rated_at").alias("last_rated_at"),
    )


def similar_readers(
    ratings: DataFrame,
    min_books: int = 10,
    min_overlap: float = 0.5,
    miss_chance: float = 0.005,
) -> DataFrame:
    """Find reader pairs whose rated books have a Jaccard similarity (``overlap``) of at least ``min_overlap``.

    Candidates come from MinHash LSH, so readers are compared only if they match on a whole band, regardless of
    book popularity. Each pair is verified against the full sets, so reported values are exact. The false-negative
    probability is at most ``miss_chance`` at ``min_overlap``, and much lower for more similar pairs.
    """
    rated_books = materialize(
        filter_complete_ratings(ratings, "user_id")
        .select("user_id", "item_id")
        .distinct(),
        "rated",
    )
    hot_readers = HotKeys.find(rated_books, "user_id")
    set_sizes = (
        rated_books.groupBy("user_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_books)
    )
    members = materialize(
        hot_readers.join(rated_books, set_sizes, scatter_by=["item_id"]), "members"
    )

    candidates = _candidate_pairs(members, hot_readers, min_overlap, miss_chance)
    books = members.select("user_id", "item_id")
    candidate_books = hot_readers.join(books, candidates, scatter_by=["item_id"])
    common_books = candidate_books.join(
        books.withColumnRenamed("user_id", "other_id"),
        ["other_id", "item_id"],
        "left_semi",
    )
    pairs = common_books.groupBy("user_id", "other_id", "sizes").agg(
        F.count("*").alias("common_books")
    )
    return pairs.select(
        F.least("user_id", "other_id").alias("user_a"),
        F.greatest("user_id", "other_id").alias("user_b"),
        "common_books",
        (F.col("common_books") / (F.col("sizes") - F.col("common_books"))).alias(
            "overlap"
        ),
    ).filter(F.col("overlap") >= min_overlap)


def _choose_lsh_params(min_overlap: float, miss_chance: float) -> tuple[int, int]:
    """Return the number of LSH bands and the number of rows per band."""

    def required_bands(band_size: int) -> int:
        return (
            1
            if min_overlap == 1
            else math.ceil(
                math.log(miss_chance) / math.log1p(-(min_overlap**band_size))
            )
        )

    band_size = max(
        (
            band_size
            for band_size in range(2, _MAX_BAND_ROWS + 1)
            if required_bands(band_size) <= _MAX_BANDS
        ),
        default=1,
    )
    return required_bands(band_size), band_size


def _candidate_pairs(
    members: DataFrame, hot_readers: HotKeys, min_overlap: float, miss_chance: float
) -> DataFrame:
    """Return distinct ``(user_id, other_id)`` pairs that share an LSH bucket, with their summed set ``sizes``."""
    num_bands, band_size = _choose_lsh_params(min_overlap, miss_chance)
    min_hashes = [
        F.min(F.xxhash64("book", F.col("band") * band_size + row))
        for row in range(band_size)
    ]
    num_signatures = num_bands * round(
        members.agg(F.zeroifnull(F.sum(1 / F.col("size")))).first()[0]
    )

    def compute_signatures(books: DataFrame, *partition_keys: str) -> DataFrame:
        hashed = partition_by_load(books, num_signatures, *partition_keys).withColumn(
            "book", F.xxhash64("item_id")
        )
        banded = hashed.withColumn(
            "band", F.explode(F.sequence(F.lit(1), F.lit(num_bands)))
        )
        return (
            banded.groupBy("user_id", "size", "band")
            .agg(F.xxhash64(*min_hashes).alias("bucket"))
            .drop("band")
        )

    # Partition by reader to avoid shuffling partial MinHash values. Only hot readers are salted across tasks.
    signatures = compute_signatures(members.filter(hot_readers.shards == 1), "user_id")
    if hot_readers:
        salted = hot_readers.scatter(
            members.filter(hot_readers.shards > 1), by=["item_id"]
        )
        signatures = signatures.union(
            compute_signatures(salted, *hot_readers.salted_key)
        )
    bucket_size = F.count("*").over(Window.partitionBy("bucket")).alias("readers")
    entries = (
        partition_by_load(signatures, num_signatures, "bucket")
        .select("*", bucket_size)
        .filter(F.col("readers") > 1)
    )
    entries = entries.select(
        "bucket", F.struct("size", "user_id").alias("small"), "readers"
    )
    entries = materialize(entries, "shared-buckets")

    small, large = F.col("small"), F.col("large")
    right_entries = entries.withColumnRenamed("small", "large")
    bucket_pairs = sharded_join(
        entries, right_entries, ["bucket"], size="readers", scatter_by=["small"]
    )
    candidates = bucket_pairs.filter(
        (small < large) & (small["size"] / large["size"] >= min_overlap)
    )
    id_columns = small["user_id"].alias("user_id"), large["user_id"].alias("other_id")
    return candidates.select(
        *id_columns, (small["size"] + large["size"]).alias("sizes")
    ).distinct()
