"""Parse and validate the raw string arguments of search requests."""

from functools import lru_cache
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.functions.numbers import (
    MAX_RATING,
    MIN_RATING,
    rating_bound,
    year_value,
)
from shelfscore.functions.text import search_text
from shelfscore.plans.projection import with_columns_no_pushdown

ARGUMENT_COLUMNS = ("year_text", "author", "rating_min", "rating_max")
CRITERIA_COLUMNS = ("year", "author", "rating_min", "rating_max")

# Arguments used by each single-purpose route. Any other route is treated as a combined search.
ROUTE_ARGUMENTS = {
    "book_by_rating": ("rating_min", "rating_max"),
    "book_by_author": ("author",),
    "book_by_year": ("year_text",),
}

OK = "ok"
NO_MATCH = "no_match"


def _argument_for_route(argument: str) -> Column:
    excluded_routes = [
        route
        for route, arguments in ROUTE_ARGUMENTS.items()
        if argument not in arguments
    ]
    return F.when(F.col("route").isin(excluded_routes), None).otherwise(F.col(argument))


def _validation_status() -> Column:
    low = F.col("clean_rating_min")
    high = F.col("clean_rating_max")
    # Spark sorts NaN above every number, so it fails the range check and must be excluded from the low > high check.
    is_in_range = low.between(MIN_RATING, MAX_RATING) & high.between(
        MIN_RATING, MAX_RATING
    )
    return (
        F.when(F.coalesce(*ARGUMENT_COLUMNS).isNull(), "no_arguments")
        .when(F.col("year_text").isNotNull() & F.col("clean_year").isNull(), "bad_year")
        .when(F.col("rating_max").isNotNull() & high.isNull(), "bad_rating_max")
        .when(F.col("rating_min").isNotNull() & low.isNull(), "bad_rating_min")
        .when((low > high) & ~F.isnan(low), "inverted_range")
        .when(~is_in_range, "out_of_range")
        .otherwise(OK)
    )


class _ValidationRules(NamedTuple):
    as_read: dict[str, Column]
    cleaned: dict[str, Column]
    status: Column


@lru_cache(maxsize=1)
def _get_validation_rules(_context: SparkContext) -> _ValidationRules:
    """Build the validation expressions, cached per SparkContext.

    Building them takes thousands of JVM calls, and every search needs them.
    """
    cleaned = {
        "clean_year": year_value("year_text"),
        "clean_author": search_text("author"),
        "clean_rating_min": rating_bound("rating_min"),
        "clean_rating_max": rating_bound("rating_max"),
    }
    return _ValidationRules(
        {argument: _argument_for_route(argument) for argument in ARGUMENT_COLUMNS},
        cleaned,
        _validation_status(),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Replace the raw arguments with a ``status`` and the four typed criteria, preserving other columns.

    An argument is missing if it is null or unused by the request's ``route``; an empty string counts as present.
    Without a ``route`` column, all requests are combined searches. The criteria are null unless the status is ``ok``.
    """
    rules = _get_validation_rules(requests.sparkSession.sparkContext)
    masked_requests = (
        requests.withColumns(rules.as_read) if "route" in requests.columns else requests
    )
    validated_requests = with_columns_no_pushdown(
        with_columns_no_pushdown(masked_requests, **rules.cleaned), status=rules.status
    )
    is_valid = F.col("status") == OK
    criteria = (
        F.when(is_valid, F.col(f"clean_{name}")).alias(name)
        for name in CRITERIA_COLUMNS
    )
    return validated_requests.select(
        *(name for name in requests.columns if name not in ARGUMENT_COLUMNS),
        "status",
        *criteria,
    )


def filter_valid_requests(validated_requests: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated_requests.filter(F.col("status") == OK)


def author_search_texts(requests: DataFrame) -> DataFrame:
    """Return each request's non-empty author filter as ``search_text``, regardless of route or other arguments."""
    return requests.select(search_text("author").alias("search_text")).filter(
        F.col("search_text") != ""
    )
