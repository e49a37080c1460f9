"""Helpers for selecting an operator's input columns and joining its decisions back to the documents.

Decisions are computed on narrow tables and joined back on ``row_key``, a composite of the id and a
hash of the text. This key also distinguishes rows with null or duplicate ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.plans.ordering import top_per_group
from shelfscore.plans.scratch import materialize, materialize_with_metrics
from shelfscore.plans.skew import broadcast_if_small


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def _row_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``row_key`` and the sanitized ``text``."""
    return docs.select(_row_key().alias("row_key"), sanitize_text().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``row_key`` and a ``document`` struct containing all input columns."""
    return docs.select(_row_key().alias("row_key"), F.struct("*").alias("document"))


def materialize_with_row_ids(
    df: DataFrame, label: str, id_column: str = "row"
) -> DataFrame:
    """Add a unique row id and materialize the result, which is required to keep the ids stable across task retries."""
    return materialize(df.withColumn(id_column, F.monotonically_increasing_id()), label)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions``, which has one ``row_key`` per document.

    Rows with the same id and text are deduplicated, keeping the one whose JSON representation sorts first.
    """
    by_key = decisions.groupBy("row_key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    flagged, counts = materialize_with_metrics(
        by_key.filter(~F.col("kept") | (F.col("rows") > 1)),
        "dropped",
        all=F.count("*"),
        repeated=F.count_if("kept"),
    )
    rows = select_keyed_rows(docs)
    kept_docs = rows.join(
        broadcast_if_small(flagged, counts["all"]), "row_key", "left_anti"
    )
    if counts["repeated"]:
        duplicates = rows.join(
            broadcast_if_small(flagged.filter("kept"), counts["repeated"]),
            "row_key",
            "left_semi",
        )
        kept_docs = kept_docs.unionByName(
            top_per_group(duplicates, ["row_key"], [F.to_json("document")], 1).drop(
                "place"
            )
        )
    return kept_docs.select("document.*")
