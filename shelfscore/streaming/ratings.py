"""Streaming jobs for ratings and metadata. See :func:`shelfscore.streaming.runtime.run_streams` for ``every``."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.functions.dates import to_micros, micros_between, period_index, utc_day
from shelfscore.functions.numbers import to_int
from shelfscore.operators.catalog import is_searchable, normalize_catalog
from shelfscore.operators.parsing import OK, parse_rating_lines
from shelfscore.operators.ratings import (
    filter_complete_ratings,
    rating_summary,
    rating_totals,
    summed_totals,
    unrounded_mean,
)
from shelfscore.operators.records import filter_records_with_item_id, record_struct
from shelfscore.operators.trends import MAX_ARRIVAL_DELAY
from shelfscore.plans.lookup import narrowed_to
from shelfscore.sources.lines import stream_lines
from shelfscore.sources.stored import DELETED, StoredTable
from shelfscore.sources.tables import BOOK_RECORDS, RATINGS
from shelfscore.streaming.ledger import DeduplicationStore
from shelfscore.streaming.runtime import FileSink, TableSink, run_streams


def stream_rating_summary(
    spark: SparkSession, rating_lines: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain each book's rating sum, count and mean as text files of rating lines arrive.

    Upserts into the ``rating_summary`` table and appends malformed lines to the Parquet folder ``bad_lines``.
    """
    parsed = parse_rating_lines(stream_lines(spark, rating_lines))
    bad_lines = parsed.filter(F.col("status") != OK).select(
        "file", "raw_line", F.col("status").alias("reason")
    )
    summary_sink = TableSink.upserting(
        "rating_summary", rating_summary(parsed), "item_id"
    )
    return run_streams(output, every, summary_sink, FileSink("bad_lines", bad_lines))


def stream_catalog(
    spark: SparkSession,
    ratings: str,
    records: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain the catalog from a stream of ratings and a stream of metadata versions.

    Applies inserts, updates and deletes to the ``catalog`` table. Both streams feed one aggregation whose
    state is each book's totals and latest record. These do not depend on arrival order, so there is no
    watermark and late rows are never dropped.
    """
    rating_events = filter_complete_ratings(RATINGS.stream(spark, ratings)).select(
        "item_id", "rating"
    )
    versions = filter_records_with_item_id(BOOK_RECORDS.stream(spark, records)).select(
        "item_id", record_struct().alias("record")
    )
    events_by_item = rating_events.unionByName(
        versions, allowMissingColumns=True
    ).groupBy("item_id")
    state = events_by_item.agg(
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_count"),
        F.max("record").alias("newest"),
    )
    books = state.select(
        "*", "newest.title", "newest.authors", to_int("newest.year_text").alias("year")
    )
    changes = normalize_catalog(
        books, ((F.col("rating_count") == 0) | ~is_searchable()).alias(DELETED)
    )
    return run_streams(
        output, every, TableSink.upserting("catalog", changes, "item_id")
    )


def rejection_reason() -> Column:
    """Return the reason a rating is rejected (``incomplete`` or ``untimely``), or null if it is valid."""
    incomplete = (
        F.col("item_id").isNull()
        | F.col("rating").isNull()
        | F.col("rated_at").isNull()
    )
    untimely = F.abs(micros_between("rated_at", "received_at")) > to_micros(
        MAX_ARRIVAL_DELAY
    )
    return F.when(incomplete, "incomplete").when(untimely, "untimely")


def stream_daily_ratings(
    spark: SparkSession, ratings: str, output: str, every: str | None = None
) -> DataFrame:
    """Count each book's ratings per UTC rating date, from a stream with duplicate and late rows.

    Updates the ``daily_ratings`` table as rows arrive, so it includes days that are still open. Each valid rating
    is counted once, however late its file or a duplicate arrives; ``counted_ratings`` holds the deduplication state.
    Incomplete and untimely rows go to the Parquet folder ``set_aside`` with a rejection reason.
    """
    dedup_store = DeduplicationStore(
        spark, f"{output}/counted_ratings", key=["rating_id"]
    )
    key_columns = ["rated_on", "item_id"]

    def upsert_daily_totals(
        table: StoredTable, batch: DataFrame, batch_id: int
    ) -> None:
        new_ratings, _ = dedup_store.admit(batch, batch_id)
        totals = rating_totals(new_ratings, key_columns)
        if table.exists():
            existing = narrowed_to(table.read(), new_ratings.select("rated_on")).join(
                totals, key_columns, "left_semi"
            )
            totals = (
                totals.unionByName(existing.drop("mean_rating"))
                .groupBy(*key_columns)
                .agg(*summed_totals())
            )
        table.upsert(
            totals.withColumn("mean_rating", unrounded_mean()),
            key_columns,
            progress=batch_id,
        )

    stream = RATINGS.stream(spark, ratings).withColumn("reason", rejection_reason())
    # Duplicates keep their original arrival time, so a batch only needs to check the hours that its own rows fall in.
    arrival_hour = period_index("received_at", timedelta(hours=1)).alias("period")
    valid_ratings = stream.filter(F.isnull("reason"))
    events = valid_ratings.select(
        "rating_id",
        "item_id",
        "rating",
        utc_day("rated_at").alias("rated_on"),
        arrival_hour,
    )
    rejected_sink = FileSink("set_aside", stream.filter(F.isnotnull("reason")))
    daily = run_streams(
        output,
        every,
        TableSink("daily_ratings", events, upsert_daily_totals),
        rejected_sink,
    )
    return daily.select("item_id", "rated_on", "rating_count", "mean_rating")
