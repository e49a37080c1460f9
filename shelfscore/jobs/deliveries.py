"""Incrementally update per-book tables from numbered deliveries, without rereading earlier ones.

The delivery number is committed atomically with its changes, so applying a delivery is idempotent.
After an interruption, a delivery is either fully applied or can safely be retried.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.operators.ratings import rating_totals, summed_totals, with_avg_rating
from shelfscore.operators.records import (
    DESCRIPTION_COLUMNS,
    filter_records_with_item_id,
    record_struct,
)
from shelfscore.plans.scratch import materialize, scratch_scope
from shelfscore.sources.stored import StoredTable
from shelfscore.sources.tables import BOOK_RECORDS, RATINGS


def _merge_delivery(
    table: StoredTable,
    delivery: int,
    df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert the books present in ``df``. ``aggregate`` reduces existing or incoming rows to one row per book."""
    applied_deliveries = table.progress() or []
    if delivery in applied_deliveries:
        return
    with scratch_scope(df.sparkSession):
        changes = aggregate(df)
        if applied_deliveries:
            incoming = materialize(changes, "delivery")
            changes = aggregate(
                table.read()
                .join(incoming, "item_id", "left_semi")
                .unionByName(incoming)
            )
        table.upsert(changes, ["item_id"], progress=[*applied_deliveries, delivery])


def _merge_totals_per_book(totals: DataFrame) -> DataFrame:
    merged = totals.groupBy("item_id").agg(
        *summed_totals(), F.max("last_delivery").alias("last_delivery")
    )
    return with_avg_rating(merged).select(
        "item_id", "rating_sum", "rating_count", "avg_rating", "last_delivery"
    )


def _latest_record_per_book(records: DataFrame) -> DataFrame:
    merged = records.groupBy("item_id").agg(
        F.max(record_struct("current_delivery")).alias("newest"),
        F.min("first_delivery").alias("first_delivery"),
    )
    flattened = merged.select("item_id", "newest.*", "first_delivery")
    return flattened.select(
        "item_id",
        "record_id",
        *DESCRIPTION_COLUMNS,
        "first_delivery",
        "current_delivery",
    )


def apply_rating_delivery(ratings: DataFrame, delivery: int, output: str) -> DataFrame:
    """Merge a ratings delivery passed as a DataFrame. See :func:`merge_rating_totals`."""
    table = StoredTable(ratings.sparkSession, f"{output}/rating_totals")
    _merge_delivery(
        table,
        delivery,
        rating_totals(ratings).withColumn("last_delivery", F.lit(delivery)),
        _merge_totals_per_book,
    )
    return table.read()


def apply_record_delivery(records: DataFrame, delivery: int, output: str) -> DataFrame:
    """Upsert a metadata delivery passed as a DataFrame. See :func:`upsert_book_records`."""
    delivery_col = F.lit(delivery)
    unidentified_table = StoredTable(
        records.sparkSession, f"{output}/unidentified_records"
    )
    applied_deliveries = unidentified_table.progress() or []
    if delivery not in applied_deliveries:
        rejected = records.filter(F.col("item_id").isNull()).withColumn(
            "delivery", delivery_col
        )
        unidentified_table.append(rejected, progress=[*applied_deliveries, delivery])

    table = StoredTable(records.sparkSession, f"{output}/current_records")
    valid_records = filter_records_with_item_id(records).withColumns(
        {"first_delivery": delivery_col, "current_delivery": delivery_col}
    )
    _merge_delivery(table, delivery, valid_records, _latest_record_per_book)
    return table.read()


def merge_rating_totals(
    spark: SparkSession, ratings: str, delivery: int, output: str
) -> DataFrame:
    """Merge one delivery of ratings into the stored per-book totals.

    Updates ``rating_totals``. Means are derived from the exact sums, never from earlier means.
    """
    return apply_rating_delivery(RATINGS.read(spark, ratings), delivery, output)


def upsert_book_records(
    spark: SparkSession, records: str, delivery: int, output: str
) -> DataFrame:
    """Upsert one delivery of metadata into the stored current records.

    Updates ``current_records``, where a late-arriving older version never overwrites a newer one, and appends
    records with a null ``item_id`` to ``unidentified_records``.
    """
    return apply_record_delivery(BOOK_RECORDS.read(spark, records), delivery, output)
