"""Jobs that read the live service's tables. ``ratings`` and ``records`` are paths to Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.operators import estimates, fraud, identities
from shelfscore.operators.catalog import catalog_books, dropped_books, join_metadata
from shelfscore.operators.ratings import rating_totals
from shelfscore.operators.records import current_metadata, current_records
from shelfscore.operators.search import search_result_order
from shelfscore.plans.partitioning import shuffle_partitions
from shelfscore.plans.scratch import materialize
from shelfscore.sources.stored import publish_table
from shelfscore.sources.tables import BOOK_RECORDS, RATINGS


def catalog_from_tables(
    spark: SparkSession, ratings: str, records: str, output: str
) -> DataFrame:
    """Build the catalog from the rating and metadata tables, for repeated searches.

    Publishes ``dropped_books`` and ``catalog``. The catalog is partitioned by publication year.
    """
    totals = rating_totals(RATINGS.read(spark, ratings))
    metadata = current_metadata(BOOK_RECORDS.read(spark, records))
    rated = materialize(join_metadata(totals, metadata), "rated-books")
    publish_table(dropped_books(rated), f"{output}/dropped_books")
    # Range partitioning writes few files per year but splits large years; hashing interleaves large and small years.
    by_year = catalog_books(rated).repartitionByRange(
        shuffle_partitions(spark), F.xxhash64("year"), *search_result_order()
    )
    by_year = by_year.sortWithinPartitions("year", *search_result_order())
    return publish_table(by_year, f"{output}/catalog", partition_by=["year"])


def approx_reader_reach(spark: SparkSession, ratings: str, output: str) -> DataFrame:
    """Estimate daily and trailing 30-day active reader counts.

    Publishes ``daily_readers`` (one sketch per day, mergeable over any date range) and ``reader_reach``.
    """
    sketches = publish_table(
        estimates.daily_reader_sketches(RATINGS.read(spark, ratings)),
        f"{output}/daily_readers",
    )
    return publish_table(
        estimates.trailing_reader_reach(sketches), f"{output}/reader_reach"
    )


def resolve_author_identities(
    spark: SparkSession, records: str, output: str
) -> DataFrame:
    """Resolve spelling variants of author names to one identity per person.

    Publishes ``author_identities``.
    """
    books = current_records(BOOK_RECORDS.read(spark, records))
    return publish_table(
        identities.resolve_author_identities(books), f"{output}/author_identities"
    )


def detect_rating_fraud(spark: SparkSession, ratings: str, output: str) -> DataFrame:
    """Score accounts for coordinated or fake ratings, and recompute book means excluding suspicious accounts.

    Publishes ``account_scores`` and ``clean_book_means``, and returns the latter.
    """
    ratings_with_flags = fraud.mark_campaigns(RATINGS.read(spark, ratings))
    account_scores = publish_table(
        fraud.score_accounts(ratings_with_flags), f"{output}/account_scores"
    )
    return publish_table(
        fraud.means_without_suspects(ratings_with_flags, account_scores),
        f"{output}/clean_book_means",
    )
