"""Parse raw rating and metadata lines. Malformed lines are flagged with a status and never raise an error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.functions.json_values import (
    parse_json_fields,
    json_integer,
    json_string,
    coerce_json_integer,
    to_join_key,
)
from shelfscore.functions.numbers import to_int
from shelfscore.functions.text import remove, strip
from shelfscore.plans.projection import with_columns_no_pushdown

OK = "ok"

# The standard rating line format, for which positional and key-based parsing agree.
_CANONICAL_RATING_LINE_PATTERN = (
    r'\A\{"item_id": ?[0-9]+, ?"user_id": ?[0-9]+, ?"rating": ?[0-9]\}\z'
)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add ``status``, ``item_id`` and ``rating`` to lines like ``{"book": 7, "reader": 3, "stars": 4}``.

    Lines are split on colons and parsed by position, so key names and JSON validity are ignored. The status is
    ``ok``, ``too_few_fields`` or ``bad_rating``; ``item_id`` and ``rating`` are null unless it is ``ok``.
    """
    parts = F.split("raw_line", ":", limit=5)
    parsed = with_columns_no_pushdown(
        lines,
        _complete=F.size(parts) >= 4,
        _id=strip(F.substring_index(F.get(parts, 1), ",", 1)),
        rating=to_int(remove(F.get(parts, 3), "}")),
    )
    is_valid = F.col("rating").isNotNull()
    return parsed.select(
        *lines.columns,
        F.when(is_valid, OK)
        .when(F.col("_complete"), "bad_rating")
        .otherwise("too_few_fields")
        .alias("status"),
        F.when(is_valid, F.col("_id")).alias("item_id"),
        "rating",
    )


def parse_metadata_lines(lines: DataFrame) -> DataFrame:
    """Add ``status``, ``item_id``, ``title``, ``authors`` and ``year`` to lines of JSON objects.

    The status is ``ok``, ``bad_json`` or ``bad_id``; the other columns are null unless it is ``ok``.
    A title, author string or year that is missing or has the wrong type is null and does not invalidate the line.
    """
    fields = F.col("_fields")
    parsed = with_columns_no_pushdown(
        lines,
        _fields=parse_json_fields("raw_line", "item_id", "title", "authors", "year"),
    )
    keyed = with_columns_no_pushdown(
        parsed, item_id=to_join_key("raw_line", fields, "item_id")
    )
    is_valid = F.col("item_id").isNotNull()
    return keyed.select(
        *lines.columns,
        F.when(is_valid, OK)
        .when(fields.isNull(), "bad_json")
        .otherwise("bad_id")
        .alias("status"),
        "item_id",
        F.when(is_valid, json_string(fields["title"])).alias("title"),
        F.when(is_valid, json_string(fields["authors"])).alias("authors"),
        F.when(is_valid, coerce_json_integer(fields["year"])).alias("year"),
    )


def recover_rating_lines(lines: DataFrame) -> DataFrame:
    """Return rating lines where parsing by JSON key succeeds and disagrees with positional parsing.

    ``item_id`` and ``rating`` are parsed by key. ``problem`` indicates whether the positional parser
    ``rejected`` the line or ``misread`` it.
    """
    fields = F.col("_fields")
    noncanonical_lines = lines.filter(
        ~F.col("raw_line").rlike(_CANONICAL_RATING_LINE_PATTERN)
    )
    parsed = with_columns_no_pushdown(
        parse_rating_lines(noncanonical_lines),
        _fields=parse_json_fields("raw_line", "item_id", "rating"),
    )
    reparsed = with_columns_no_pushdown(
        parsed,
        keyed_id=to_join_key("raw_line", fields, "item_id"),
        keyed_rating=json_integer(fields["rating"]),
    )
    is_parseable = F.col("keyed_id").isNotNull() & F.col("keyed_rating").isNotNull()
    parsers_agree = F.equal_null("keyed_id", "item_id") & F.equal_null(
        "keyed_rating", "rating"
    )
    return reparsed.filter(is_parseable & ~parsers_agree).select(
        "line_no",
        F.col("keyed_id").alias("item_id"),
        F.col("keyed_rating").alias("rating"),
        F.when(F.col("status") == OK, "misread").otherwise("rejected").alias("problem"),
    )
