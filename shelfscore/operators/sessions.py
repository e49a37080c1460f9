"""Incremental sessionization of search requests, which may arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscore.functions.dates import to_micros, micros_between, period_index


def build_partial_sessions(requests: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate non-anonymous requests into partial sessions, one per user and time bucket of width ``gap``.

    Requests in the same bucket always belong to the same session. Even a crawler produces only one row
    per bucket, so the cost of merging a user's partial sessions is bounded by the time range.
    """
    user_requests = requests.filter(F.col("user_id").isNotNull())
    buckets = user_requests.groupBy(
        "user_id", period_index("requested_at", gap).alias("slot")
    )
    return buckets.agg(
        F.min("requested_at").alias("session_start"),
        F.max("requested_at").alias("session_end"),
        F.count("*").alias("requests"),
        F.collect_set("route").alias("routes"),
        F.max(F.struct("requested_at", "request_id"))["request_id"].alias(
            "last_request_id"
        ),
    ).drop("slot")


def find_mergeable_sessions(
    sessions: DataFrame, fragments: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions within ``gap`` of the time range spanned by the same user's partial sessions."""
    time_ranges = fragments.groupBy("user_id").agg(
        F.min("session_start").alias("first"), F.max("session_end").alias("last")
    )
    distance_micros = F.greatest(
        micros_between("session_end", "first"), micros_between("last", "session_start")
    )
    return (
        sessions.join(time_ranges, "user_id")
        .filter(distance_micros <= to_micros(gap))
        .select(*sessions.columns)
    )


def session_changes(
    sessions: DataFrame, fragments: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions created or updated by merging in new partial sessions.

    An existing session whose ``session_end`` is superseded by the merge is returned with ``absorbed`` set to true.
    """
    intervals = sessions.withColumn("earlier_end", F.col("session_end")).unionByName(
        fragments, allowMissingColumns=True
    )
    user_window = Window.partitionBy("user_id").orderBy("session_start", "earlier_end")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = intervals.withColumn(
        "after_gap", micros_between(max_previous_end, "session_start") > to_micros(gap)
    )
    intervals = intervals.withColumn(
        "session_no", F.count_if("after_gap").over(user_window)
    )
    merged = intervals.groupBy("user_id", "session_no").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("new_end"),
        F.sum("requests").alias("requests"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("routes")))).alias(
            "routes"
        ),
        F.max(F.struct("session_end", "last_request_id"))["last_request_id"].alias(
            "last_request_id"
        ),
        F.collect_list("earlier_end").alias("earlier_ends"),
        F.bool_or(F.col("earlier_end").isNull()).alias("altered"),
    )
    session_ends = F.explode(F.array_union("earlier_ends", F.array("new_end")))
    changes = merged.filter("altered").withColumn("session_end", session_ends)
    return changes.select(
        *fragments.columns, (F.col("session_end") != F.col("new_end")).alias("absorbed")
    )
