"""Book metadata versioning: current records, version history and point-in-time lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.functions.numbers import to_int
from shelfscore.operators.ratings import deduplicate_ratings
from shelfscore.plans.ordering import RunningAggregates
from shelfscore.plans.skew import HotKeys

DESCRIPTION_COLUMNS = ("title", "authors", "year_text")


def record_struct(*extra_columns: Column | str) -> Column:
    """Pack a record into a struct that sorts by ``record_id`` first, so the maximum is the latest record."""
    return F.struct("record_id", *DESCRIPTION_COLUMNS, *extra_columns)


def filter_records_with_item_id(records: DataFrame) -> DataFrame:
    """Drop records with a null ``item_id``."""
    return records.filter(F.col("item_id").isNotNull())


def current_records(records: DataFrame) -> DataFrame:
    """Return each book's record with the highest ``record_id``. Nulls are not filled from older records."""
    return (
        filter_records_with_item_id(records)
        .groupBy("item_id")
        .agg(F.max(record_struct()).alias("newest"))
        .select("item_id", "newest.*")
    )


def current_metadata(records: DataFrame) -> DataFrame:
    """Return each book's current ``title``, ``authors`` and ``year``. Non-integer years become null."""
    return current_records(records).select(
        "item_id", "title", "authors", to_int("year_text").alias("year")
    )


def book_record_history(records: DataFrame) -> DataFrame:
    """Build each book's SCD Type 2 history, with versions numbered from 1 and their validity intervals.

    Records that arrive after a newer one are ignored, and unchanged records do not create a version.
    """
    updates = filter_records_with_item_id(records).select(
        "item_id", "received_at", "record_id", *DESCRIPTION_COLUMNS
    )
    timeline = RunningAggregates(
        updates, HotKeys.find(updates, "item_id"), ["received_at", "record_id"]
    )

    previous_record = F.col("in_force")
    has_changed = F.struct(*DESCRIPTION_COLUMNS) != previous_record.dropFields(
        "record_id"
    )
    is_new_version = previous_record.isNull() | (
        (F.col("record_id") > previous_record["record_id"]) & has_changed
    )
    versions = timeline.max_before(timeline.rows, record_struct(), "in_force").filter(
        is_new_version
    )
    versions = timeline.count_before(versions, "earlier_versions")
    versions = timeline.min_after(versions, F.col("received_at"), "valid_to")
    return versions.select(
        "item_id",
        (F.col("earlier_versions") + 1).cast("int").alias("version"),
        "record_id",
        *DESCRIPTION_COLUMNS,
        F.col("received_at").alias("valid_from"),
        "valid_to",
    )


def ratings_with_record_as_of(ratings: DataFrame, records: DataFrame) -> DataFrame:
    """Join each deduplicated rating to its book's latest record as of ``received_at``, if any.

    Ratings and records are unioned into one timeline per book. Unlike a range join on validity intervals,
    this scales linearly when a book has both many ratings and many records.
    """
    updates = filter_records_with_item_id(records).select(
        "item_id", "received_at", record_struct().alias("record")
    )
    distinct_ratings = deduplicate_ratings(ratings, "item_id", "rating", "received_at")
    hot_keys = HotKeys.find(
        ratings.select("item_id").union(updates.select("item_id")), "item_id"
    )
    # Records have a null rating_id, so they sort before ratings with the same timestamp.
    events = distinct_ratings.unionByName(updates, allowMissingColumns=True)
    timeline = RunningAggregates(events, hot_keys, ["received_at", "rating_id"])
    enriched = timeline.max_before(timeline.rows, F.col("record"), "in_force")
    return enriched.filter(F.col("rating_id").isNotNull()).select(
        "rating_id", "item_id", "rating", "in_force.*"
    )
