"""Change detection between two catalogs.

Catalogs are first paired into one row per ``item_id`` with the structs ``old`` and ``new``. Each struct
is null if the book is missing from that catalog.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.functions.numbers import rounded_mean, to_int
from shelfscore.operators.catalog import CATALOG_COLUMNS
from shelfscore.operators.ratings import filter_complete_ratings
from shelfscore.operators.records import filter_records_with_item_id, record_struct
from shelfscore.plans.projection import with_columns_no_pushdown


def pair_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pair two existing catalogs with a full outer join on ``item_id``."""
    entry = F.struct(*CATALOG_COLUMNS[1:])
    return old.select("item_id", entry.alias("old")).join(
        new.select("item_id", entry.alias("new")), "item_id", "full"
    )


def pair_catalogs_since(
    ratings: DataFrame, records: DataFrame, since: datetime
) -> DataFrame:
    """Pair the catalog built from rows received before ``since`` with the current one, scanning each table once."""
    side_filters = {"old": F.col("received_at") < F.lit(since), "new": F.lit(True)}
    rating_aggs, latest_record_aggs = [], []
    for side, condition in side_filters.items():
        rating = F.when(condition, F.col("rating"))
        rating_aggs += [
            F.sum(rating).alias(f"{side}_sum"),
            F.count(rating).alias(f"{side}_count"),
        ]
        latest_record_aggs.append(
            F.max(F.when(condition, record_struct())).alias(f"{side}_record")
        )
    totals = filter_complete_ratings(ratings).groupBy("item_id").agg(*rating_aggs)
    books = totals.join(
        filter_records_with_item_id(records)
        .groupBy("item_id")
        .agg(*latest_record_aggs),
        "item_id",
    )
    return with_columns_no_pushdown(
        books, **{side: _catalog_entry(side) for side in side_filters}
    ).select("item_id", *side_filters)


def _catalog_entry(side: str) -> Column:
    count = F.col(f"{side}_count")
    record = F.col(f"{side}_record")
    authors = F.lower(record["authors"])
    year = to_int(record["year_text"])
    entry = F.struct(
        rounded_mean(f"{side}_sum", count).alias("avg_rating"),
        count.alias("rating_count"),
        record["title"].alias("title"),
        authors.alias("authors"),
        year.alias("year"),
    )
    return F.when((count > 0) & authors.isNotNull() & year.isNotNull(), entry)


def catalog_changes(paired: DataFrame) -> DataFrame:
    """Return the books that were ``added``, ``removed`` or ``changed``, for syncing downstream copies."""
    old, new = F.col("old"), F.col("new")
    rating_fields = ("avg_rating", "rating_count")
    return paired.filter(~old.eqNullSafe(new)).select(
        "item_id",
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_type"),
        *(
            F.col(side)[field].alias(f"{side}_{field}")
            for field in rating_fields
            for side in ("old", "new")
        ),
        (old.dropFields(*rating_fields) != new.dropFields(*rating_fields)).alias(
            "metadata_changed"
        ),
    )
