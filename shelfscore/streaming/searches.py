"""Streaming jobs for search requests. See :func:`shelfscore.streaming.runtime.run_streams` for ``every``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.functions.dates import to_micros, micros_between, period_index
from shelfscore.operators.request_log import PreparedCatalog
from shelfscore.operators.requests import ARGUMENT_COLUMNS
from shelfscore.operators.sessions import (
    session_changes,
    build_partial_sessions,
    find_mergeable_sessions,
)
from shelfscore.plans.scratch import materialize_with_metrics
from shelfscore.plans.skew import salted_join
from shelfscore.sources.stored import DELETED, StoredTable, read_table
from shelfscore.sources.tables import RATINGS, SEARCH_REQUESTS
from shelfscore.streaming.ledger import DeduplicationStore
from shelfscore.streaming.ratings import rejection_reason
from shelfscore.streaming.runtime import TableSink, run_streams


def stream_request_answers(
    spark: SparkSession,
    catalog: str,
    requests: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Answer search requests continuously against a snapshot of the stored catalog taken at job start.

    Appends each request's status, match count and top book to the ``answers`` table.
    """
    prepared_catalog = PreparedCatalog(read_table(spark, catalog))

    def append_answers(table: StoredTable, batch: DataFrame, batch_id: int) -> None:
        table.append(prepared_catalog.answer(batch).drop("route"), progress=batch_id)

    stream = SEARCH_REQUESTS.stream(spark, requests).select(
        "request_id", "route", *ARGUMENT_COLUMNS
    )
    return run_streams(output, every, TableSink("answers", stream, append_answers))


def stream_search_sessions(
    spark: SparkSession,
    requests: str,
    output: str,
    gap_minutes: int = 30,
    every: str | None = None,
) -> DataFrame:
    """Group each user's requests into sessions, which end after a gap of more than ``gap_minutes``.

    Updates the ``sessions`` table. Spark's session windows emit a session only after the watermark closes it.
    This job instead merges each batch into the stored sessions within the gap, so open sessions are visible
    immediately and late requests are never dropped. The table lists each session's routes; the result counts them.
    """
    gap = timedelta(minutes=gap_minutes)

    def upsert_sessions(table: StoredTable, batch: DataFrame, batch_id: int) -> None:
        earliest = F.zeroifnull(F.min(F.unix_micros("session_start")))
        partials, metrics = materialize_with_metrics(
            build_partial_sessions(batch, gap), "fragments", earliest=earliest
        )
        cutoff = F.timestamp_micros(F.lit(metrics["earliest"] - to_micros(gap)))
        recent = (
            table.read().filter(F.col("session_end") >= cutoff)
            if table.exists()
            else partials.limit(0)
        )
        changes = session_changes(
            find_mergeable_sessions(recent, partials, gap), partials, gap
        )
        changes = changes.withColumnRenamed("absorbed", DELETED)
        # Including session_end in the key lets the filter above be pushed down to skip old files.
        table.upsert(changes, ["session_end", "user_id"], progress=batch_id)

    stream = SEARCH_REQUESTS.stream(spark, requests).select(
        "request_id", "requested_at", "user_id", "route"
    )
    sessions = run_streams(
        output, every, TableSink("sessions", stream, upsert_sessions)
    )
    return sessions.withColumn("routes", F.size("routes").cast("bigint"))


def stream_search_to_rating(
    spark: SparkSession,
    requests: str,
    ratings: str,
    output: str,
    within_minutes: int = 60,
    every: str | None = None,
) -> DataFrame:
    """Join each search to the ratings that the same user gave up to ``within_minutes`` later.

    Appends to the ``search_to_rating`` table. A pair is written once both rows have arrived, however late;
    ``seen_events`` holds the state of both streams. ``within_minutes`` must not change for a given output.
    """
    max_delay = timedelta(minutes=within_minutes)
    dedup_store = DeduplicationStore(
        spark,
        f"{output}/seen_events",
        key=["is_rating", "event_id"],
        kind=["is_rating"],
    )

    def append_pairs(table: StoredTable, batch: DataFrame, batch_id: int) -> None:
        new_rows, seen_rows = dedup_store.admit(batch, batch_id, reach=1)
        combined = new_rows.withColumn("is_new", F.lit(True)).unionByName(
            seen_rows.withColumn("is_new", F.lit(False))
        )
        table.append(_join_searches_to_ratings(combined, max_delay), progress=batch_id)

    search_events = SEARCH_REQUESTS.stream(spark, requests).selectExpr(
        "false AS is_rating",
        "request_id AS event_id",
        "user_id",
        "requested_at AS happened_at",
    )
    valid_ratings = RATINGS.stream(spark, ratings).filter(rejection_reason().isNull())
    rating_events = valid_ratings.selectExpr(
        "true AS is_rating",
        "rating_id AS event_id",
        "user_id",
        "rated_at AS happened_at",
        "item_id",
        "rating",
    )
    events = search_events.unionByName(rating_events, allowMissingColumns=True).filter(
        F.col("user_id").isNotNull()
    )
    events = events.withColumn("period", period_index("happened_at", max_delay))
    return run_streams(
        output, every, TableSink("search_to_rating", events, append_pairs)
    )


def _join_searches_to_ratings(events: DataFrame, max_delay: timedelta) -> DataFrame:
    """Join search events to rating events, keeping pairs where at least one side has ``is_new`` set.

    The join key is user and period. To handle skew from crawlers, their searches are salted and ratings replicated.
    """
    searches = events.filter(~F.col("is_rating")).select(
        F.col("event_id").alias("request_id"),
        "user_id",
        F.col("happened_at").alias("requested_at"),
        F.col("is_new").alias("is_new_search"),
        F.explode(F.array("period", F.col("period") + 1)).alias("period"),
    )
    ratings = events.filter("is_rating").withColumnRenamed("event_id", "rating_id")
    joined = salted_join(
        searches, ratings, ["user_id", "period"], scatter_by=["request_id"]
    )
    delay = micros_between("requested_at", "happened_at")
    seconds_after = F.floor(delay / to_micros(timedelta(seconds=1))).alias(
        "seconds_after"
    )
    pairs = joined.filter(
        (F.col("is_new_search") | F.col("is_new"))
        & delay.between(0, to_micros(max_delay))
    )
    return pairs.select(
        "request_id", "rating_id", "user_id", "item_id", "rating", seconds_after
    )
