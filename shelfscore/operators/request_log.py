"""Evaluate a search request log in batch without materializing every request-book pair.

Identical searches are evaluated once, from aggregates per ``shelf`` (join key) and ``grade`` (rating bucket).
A shelf has at most 503 grades and one distinct search per pair of grades, which bounds the work per key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shelfscore.functions.dates import utc_day
from shelfscore.operators.author_index import AuthorIndex, StoredAuthorIndex
from shelfscore.operators.requests import (
    ARGUMENT_COLUMNS,
    NO_MATCH,
    OK,
    filter_valid_requests,
    validate_requests,
)
from shelfscore.operators.search import search_result_order, result_sort_key
from shelfscore.operators.shelves import (
    SEARCH_KEY_COLUMNS,
    in_rating_range,
    key_books_by_author,
    key_books_by_author_with_blocks,
    key_books_for_any_author,
    key_books_for_search,
    with_search_key,
)
from shelfscore.plans.ordering import top_per_group
from shelfscore.plans.partitioning import partition_by
from shelfscore.plans.scratch import materialize
from shelfscore.plans.skew import salted_join


def _keyed_requests(requests: DataFrame, *keep_columns: str) -> DataFrame:
    """Validate requests and add search keys, materializing the result because several steps reuse it."""
    keyed_requests = with_search_key(validate_requests(requests))
    return materialize(
        keyed_requests.select(*keep_columns, "status", "author", *SEARCH_KEY_COLUMNS),
        "requests",
    )


def _has_author_filter() -> Column:
    return F.coalesce("author", F.lit("")) != ""


def _group_by_search(keyed_requests: DataFrame, cells: DataFrame) -> GroupedData:
    """Group ``cells`` (one aggregate row per ``shelf`` and ``grade``) by each distinct search that matches them."""
    searches = (
        filter_valid_requests(keyed_requests).select(*SEARCH_KEY_COLUMNS).distinct()
    )
    return (
        searches.join(cells, "shelf")
        .filter(in_rating_range())
        .groupBy(*SEARCH_KEY_COLUMNS)
    )


def _aggregate_cells(keyed_books: DataFrame) -> DataFrame:
    """Compute the book count (``books``) and top-ranked book (``best``) per ``shelf`` and ``grade``."""
    return keyed_books.groupBy("shelf", "grade").agg(
        F.count("*").alias("books"), F.min(result_sort_key()).alias("best")
    )


def request_outcomes(index: AuthorIndex, requests: DataFrame) -> DataFrame:
    """Replace each request's arguments with its ``status`` and ``match_count``.

    The status is the validation status, or ``no_match`` for a valid search with no results.
    """
    return _answer_requests(
        requests, lambda keyed_requests: _match_counts(index, keyed_requests)
    )


def _match_counts(index: AuthorIndex, keyed_requests: DataFrame) -> DataFrame:
    """Count the matching ``books`` for each distinct search, omitting searches with no matches.

    Searches with an author filter are evaluated in the block that holds their matching books.
    """

    def join_grade_counts(
        keyed_books: DataFrame, searches: DataFrame, *join_keys: str
    ) -> DataFrame:
        cells = keyed_books.groupBy(*join_keys, "grade").count()
        return (
            cells.join(searches, list(join_keys))
            .filter(in_rating_range())
            .select(*SEARCH_KEY_COLUMNS, "count")
        )

    searches = (
        filter_valid_requests(keyed_requests)
        .filter(~_has_author_filter())
        .select(*SEARCH_KEY_COLUMNS)
        .distinct()
    )
    any_author_counts = join_grade_counts(
        key_books_for_any_author(index.books), searches, "shelf"
    )

    keyed_books, blocks = key_books_by_author_with_blocks(index, keyed_requests)
    searches = blocks.deal(
        keyed_requests.filter(_has_author_filter())
        .select(*SEARCH_KEY_COLUMNS, "author")
        .distinct(),
        "author",
    )
    author_counts = join_grade_counts(
        keyed_books, searches.hint("shuffle_hash"), "block", "shelf"
    )
    return (
        any_author_counts.union(author_counts)
        .groupBy(*SEARCH_KEY_COLUMNS)
        .agg(F.sum("count").alias("books"))
    )


class PreparedCatalog:
    """A catalog that is pre-aggregated and indexed once, so small request batches avoid reprocessing it."""

    def __init__(self, catalog: DataFrame):
        books = catalog.select("item_id", "avg_rating", "authors", "year")
        self._of_any_author = materialize(
            _aggregate_cells(key_books_for_any_author(books)), "cells"
        )
        self._index = StoredAuthorIndex(books)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the same output as :func:`request_outcomes`, plus each request's top result as ``best_item_id``."""
        return _answer_requests(requests, self._answers_for, "best_item_id")

    def _answers_for(self, keyed_requests: DataFrame) -> DataFrame:
        cells = self._of_any_author.union(
            _aggregate_cells(key_books_by_author(self._index, keyed_requests))
        )
        best_item_id = F.min("best")["item_id"].alias("best_item_id")
        return _group_by_search(keyed_requests, cells).agg(
            F.sum("books").alias("books"), best_item_id
        )


def _answer_requests(
    requests: DataFrame,
    search_fn: Callable[[DataFrame], DataFrame],
    *extra_columns: str
) -> DataFrame:
    keep_columns = [name for name in requests.columns if name not in ARGUMENT_COLUMNS]
    keyed_requests = _keyed_requests(requests, *keep_columns)
    results = salted_join(
        keyed_requests,
        search_fn(keyed_requests),
        SEARCH_KEY_COLUMNS,
        scatter_by=["request_id"],
        how="left",
    )
    has_no_match = (F.col("status") == OK) & F.col("books").isNull()
    return results.select(
        *keep_columns,
        F.when(has_no_match, NO_MATCH).otherwise(F.col("status")).alias("status"),
        F.zeroifnull("books").alias("match_count"),
        *extra_columns,
    )


def request_first_page(
    index: AuthorIndex, requests: DataFrame, page_size: int = 10
) -> DataFrame:
    """Return the first ``page_size`` matches of every valid request, with their rank as ``place``.

    Only the top ``page_size`` books per ``grade`` can appear on a first page. Once these are ranked
    within their ``shelf``, every page is a contiguous range of positions. Titles are joined last,
    and only for books that appear on a page.
    """
    keyed_requests = _keyed_requests(requests, "request_id")
    pruned_index = AuthorIndex(
        index.books.select("item_id", "avg_rating", "authors", "year")
    )
    keyed_books = key_books_for_search(pruned_index, keyed_requests).select(
        "shelf", "grade", "item_id", "avg_rating"
    )
    top_books = top_per_group(
        keyed_books, ["shelf", "grade"], search_result_order(), page_size
    ).drop("place")
    position = F.row_number().over(
        Window.partitionBy("shelf").orderBy(*search_result_order())
    )
    top_books = materialize(top_books.withColumn("position", position), "leaders")

    cells = partition_by(top_books, "shelf").groupBy("shelf", "grade")
    cells = cells.agg(F.min("position").alias("first"), F.max("position").alias("last"))
    position_ranges = _group_by_search(keyed_requests, cells).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    positions = F.sequence("first", F.least("last", F.col("first") + page_size - 1))
    page_positions = position_ranges.select(
        *SEARCH_KEY_COLUMNS, F.posexplode(positions).alias("offset", "position")
    )
    pages = materialize(
        page_positions.join(top_books, ["shelf", "position"]).drop("position", "grade"),
        "pages",
    )
    pages = salted_join(
        pages,
        index.books.select("item_id", "title"),
        ["item_id"],
        scatter_by=SEARCH_KEY_COLUMNS,
    )
    results = salted_join(
        filter_valid_requests(keyed_requests),
        pages,
        SEARCH_KEY_COLUMNS,
        scatter_by=["request_id"],
    )
    return results.select(
        "request_id",
        (F.col("offset") + 1).alias("place"),
        "item_id",
        "avg_rating",
        "title",
    )


def book_search_exposure(index: AuthorIndex, requests: DataFrame) -> DataFrame:
    """Count the valid requests that match each book, both in total and with an author filter.

    Requests with an author filter are routed to the block that holds their matching books, so each block
    emits one partial total per book, regardless of how many author filters the book matches there.
    """
    keyed_requests = filter_valid_requests(_keyed_requests(requests))
    keyed_books = key_books_for_any_author(index.books).select(
        "item_id", "shelf", "grade"
    )
    intervals = _covered_grade_intervals(keyed_requests.filter(~_has_author_filter()))
    cells = (
        keyed_books.select("shelf", "grade")
        .distinct()
        .join(intervals, "shelf")
        .filter(in_rating_range())
    )
    any_author_matches = salted_join(
        keyed_books, cells, ["shelf", "grade"], scatter_by=["item_id"], how="left"
    )

    keyed_books, blocks = key_books_by_author_with_blocks(
        index, keyed_requests, "item_id"
    )
    intervals = blocks.deal(
        _covered_grade_intervals(keyed_requests.filter(_has_author_filter()), "author"),
        "author",
    )
    author_matches = keyed_books.join(
        intervals.hint("shuffle_hash"), ["block", "shelf"]
    ).filter(in_rating_range())

    request_counts = author_matches.select(
        "item_id", "requests", F.col("requests").alias("by_author")
    )
    request_counts = request_counts.unionByName(
        any_author_matches.select("item_id", "requests"), allowMissingColumns=True
    )
    return request_counts.groupBy("item_id").agg(
        F.zeroifnull(F.sum("requests")).alias("matching_requests"),
        F.zeroifnull(F.sum("by_author")).alias("author_requests"),
    )


def _covered_grade_intervals(
    keyed_requests: DataFrame, *keep_columns: str
) -> DataFrame:
    """Return the requested grade intervals (``low`` to ``high``) per ``shelf``, with their ``requests`` count.

    Uses a sweep line: each request contributes +1 at the start of its range and -1 just past the end.
    A running sum in grade order then gives the number of requests that cover each interval.
    """
    endpoints = F.stack(F.lit(2), "low", F.lit(1), F.col("high") + 1, F.lit(-1)).alias(
        "low", "step"
    )
    deltas = (
        keyed_requests.select("shelf", *keep_columns, endpoints)
        .groupBy("shelf", *keep_columns, "low")
        .agg(F.sum("step").alias("step"))
    )
    window = Window.partitionBy("shelf").orderBy("low")
    intervals = deltas.withColumns(
        {"high": F.lead("low").over(window) - 1, "requests": F.sum("step").over(window)}
    )
    return intervals.filter(F.col("requests") > 0).drop("step")


def request_traffic(outcomes: DataFrame) -> DataFrame:
    """Count requests, readers, outcomes and books returned per UTC day and route, from :func:`request_outcomes`."""
    status = F.col("status")
    return outcomes.groupBy(utc_day("requested_at").alias("requested_on"), "route").agg(
        F.count("*").alias("requests"),
        F.count_distinct("user_id").alias("readers"),
        F.count_if(status == OK).alias("answered"),
        F.count_if(status == NO_MATCH).alias("no_match"),
        F.count_if(~status.isin(OK, NO_MATCH)).alias("rejected"),
        F.sum("match_count").alias("books_returned"),
    )
