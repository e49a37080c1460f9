"""Equi-join keys for matching a batch of searches to books.

Each search has one lookup key (``shelf``), built from an author term and a year that may each be a wildcard,
and a range of scaled ratings (``grade``), which are mean ratings in hundredths of a star. Each book has a few
lookup keys, derived from its year and the terms in its author string. Because bounds lie on the rating scale,
there are only 503 scaled ratings, so any lookup key aggregates to at most that many rows regardless of book count.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.functions.numbers import MAX_RATING, MIN_RATING, clip
from shelfscore.operators.author_index import AuthorIndex, StoredAuthorIndex
from shelfscore.operators.requests import OK
from shelfscore.operators.text_blocks import TextBlocks
from shelfscore.plans.screening import apply_bloom_filter

# Searches with equal values in these columns return the same results.
SEARCH_KEY_COLUMNS = ("shelf", "low", "high")

_RATING_SCALE_FACTOR = 100
# No valid bound distinguishes among means below the scale, or among those above it, so each side is clamped to one value.
_BELOW_MIN_SCALED_RATING = MIN_RATING * _RATING_SCALE_FACTOR - 1
_ABOVE_MAX_SCALED_RATING = MAX_RATING * _RATING_SCALE_FACTOR + 1


def _build_lookup_key(year: Column, author_term: Column) -> Column:
    return F.concat(
        F.coalesce(year.cast("string"), F.lit("")),
        F.lit(":"),
        F.coalesce(author_term, F.lit("")),
    )


def _scale_rating(rating: Column) -> Column:
    return clip(
        F.rint(rating * _RATING_SCALE_FACTOR),
        _BELOW_MIN_SCALED_RATING,
        _ABOVE_MAX_SCALED_RATING,
    ).cast("int")


def _scale_rating_bound(
    bound: Column,
    violates_bound: Callable[[Column, Column], Column],
    step: int,
    default: int,
) -> Column:
    """Return the outermost scaled rating that satisfies a bound, using the same double comparison as a single search."""
    nearest = _scale_rating(bound)
    return (
        F.when(bound.isNull(), default)
        .when(violates_bound(nearest / _RATING_SCALE_FACTOR, bound), nearest + step)
        .otherwise(nearest)
    )


def with_search_key(validated_requests: DataFrame) -> DataFrame:
    """Add ``shelf``, ``low`` and ``high`` to validated requests. Invalid requests get a null ``shelf``."""
    return validated_requests.withColumns(
        {
            "shelf": F.when(
                F.col("status") == OK, _build_lookup_key(F.col("year"), F.col("author"))
            ),
            "low": _scale_rating_bound(
                F.col("rating_min"),
                lambda rating, bound: rating < bound,
                1,
                _BELOW_MIN_SCALED_RATING,
            ),
            "high": _scale_rating_bound(
                F.col("rating_max"),
                lambda rating, bound: rating > bound,
                -1,
                _ABOVE_MAX_SCALED_RATING,
            ),
        }
    )


def in_rating_range() -> Column:
    """Return whether the scaled rating (``grade``) is within a search's inclusive range."""
    return F.col("grade").between(F.col("low"), F.col("high"))


def distinct_author_terms(validated_requests: DataFrame) -> DataFrame:
    """Return the distinct, non-empty author terms of validated requests in a ``text`` column."""
    return (
        validated_requests.filter(F.col("author") != "")
        .select(F.col("author").alias("text"))
        .distinct()
    )


def explode_lookup_keys(books: DataFrame) -> DataFrame:
    """Explode each book into two lookup keys (``shelf``), with and without its year, and add its ``grade``.

    The ``text`` column holds the author term, empty for any author, and is dropped.
    """
    lookup_keys = F.array(
        _build_lookup_key(F.col("year"), F.col("text")),
        _build_lookup_key(F.lit(None), F.col("text")),
    )
    return books.withColumns(
        {"grade": _scale_rating(F.col("avg_rating")), "shelf": F.explode(lookup_keys)}
    ).drop("text")


def key_books_for_any_author(books: DataFrame) -> DataFrame:
    """Return the rows of :func:`key_books_for_search` for searches with no author filter."""
    return explode_lookup_keys(books.withColumn("text", F.lit("")))


def key_books_by_author(
    index: AuthorIndex | StoredAuthorIndex, keyed_requests: DataFrame
) -> DataFrame:
    """Return the rows of :func:`key_books_for_search` for searches with an author term.

    Few terms are requested together with a given book's year, so a Bloom filter prunes unused keys.
    """
    return apply_bloom_filter(
        explode_lookup_keys(
            index.books_containing(distinct_author_terms(keyed_requests))
        ),
        keyed_requests.select("shelf"),
    )


def key_books_by_author_with_blocks(
    index: AuthorIndex, keyed_requests: DataFrame, *columns: str
) -> tuple[DataFrame, TextBlocks]:
    """Return selected columns of :func:`key_books_by_author` and their block partitioning.

    Searches partitioned into the same blocks can be joined without reshuffling the books.
    """
    matched_books, blocks = index.books_by_block(
        distinct_author_terms(keyed_requests), "avg_rating", "year", *columns
    )
    return (
        apply_bloom_filter(
            explode_lookup_keys(matched_books), keyed_requests.select("shelf")
        ),
        blocks,
    )


def key_books_for_search(index: AuthorIndex, keyed_requests: DataFrame) -> DataFrame:
    """Return the indexed books with ``shelf`` and ``grade``, one row per lookup key that the requests might use."""
    return key_books_for_any_author(index.books).unionByName(
        key_books_by_author(index, keyed_requests)
    )
