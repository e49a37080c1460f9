"""Single catalog searches by any combination of year, author substring and rating bounds, sorted by rating."""

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.operators.requests import ARGUMENT_COLUMNS, OK, validate_requests

Argument = str | int | float | None


class RejectedRequest(ValueError):
    """Raised when search arguments are missing, unparseable or out of range. ``status`` holds the reason."""

    def __init__(self, status: str):
        super().__init__(f"search rejected: {status}")
        self.status = status


@dataclass(frozen=True)
class SearchCriteria:
    """Validated search criteria. A field set to None is not filtered on."""

    year: int | None
    author: str | None
    rating_min: float | None
    rating_max: float | None

    @classmethod
    def parse(
        cls,
        spark: SparkSession,
        year: Argument = None,
        author: Argument = None,
        rating_min: Argument = None,
        rating_max: Argument = None,
    ) -> Self:
        """Normalize and validate raw arguments with the same expressions used for batch requests."""
        values = (
            None if value is None else str(value)
            for value in (year, author, rating_min, rating_max)
        )
        arguments = (
            F.lit(value).cast("string").alias(name)
            for name, value in zip(ARGUMENT_COLUMNS, values, strict=True)
        )
        # The optimizer evaluates expressions on an inline table locally, so this does not trigger a Spark job.
        status, *criteria = validate_requests(
            spark.sql("VALUES (0)").select(*arguments)
        ).first()
        if status != OK:
            raise RejectedRequest(status)
        return cls(*criteria)

    def conditions(self) -> dict[str, Column]:
        """Return a catalog filter condition for each specified criterion, keyed by its short name."""
        conditions = {}
        if self.year is not None:
            conditions["year"] = F.col("year") == self.year
        if self.author is not None:
            conditions["author"] = F.col("authors").contains(self.author)
        if self.rating_min is not None:
            conditions["min"] = F.col("avg_rating") >= self.rating_min
        if self.rating_max is not None:
            conditions["max"] = F.col("avg_rating") <= self.rating_max
        return conditions


def search_result_order() -> list[Column]:
    """Return the sort order for search results: average rating descending, then ``item_id`` as a string."""
    return [F.desc("avg_rating"), F.asc("item_id")]


def result_sort_key() -> Column:
    """Return :func:`search_result_order` as a sortable struct whose minimum holds the top book's ``item_id``."""
    return F.struct((-F.col("avg_rating")).alias("inverse_rating"), "item_id")


def find_matching_books(catalog: DataFrame, criteria: SearchCriteria) -> DataFrame:
    """Return the books that match all criteria, highest rated first."""
    return catalog.filter(
        reduce(operator.and_, criteria.conditions().values())
    ).orderBy(*search_result_order())


def search_books(
    catalog: DataFrame,
    year: Argument = None,
    author: Argument = None,
    rating_min: Argument = None,
    rating_max: Argument = None,
) -> DataFrame:
    """Return the books that match every given criterion, highest rated first. Arguments may be raw strings or numbers.

    Bounds are inclusive and apply to the rounded mean. The author is matched as a literal substring,
    case-insensitive but accent-sensitive. Raises :class:`RejectedRequest` for invalid arguments.
    """
    return find_matching_books(
        catalog,
        SearchCriteria.parse(
            catalog.sparkSession, year, author, rating_min, rating_max
        ),
    )


def search_every_combination(catalog: DataFrame, criteria: SearchCriteria) -> DataFrame:
    """Return the matches for every non-empty subset of the criteria in a single scan.

    The ``criteria`` column identifies the subset, e.g. ``year_author_min``.
    """
    conditions = criteria.conditions()
    subsets = (
        subset
        for size in range(len(conditions))
        for subset in combinations(conditions, size + 1)
    )
    match_labels = (
        F.when(reduce(operator.and_, map(conditions.get, subset)), "_".join(subset))
        for subset in subsets
    )
    labelled = catalog.select(
        F.explode(F.array(*match_labels)).alias("criteria"), *catalog.columns
    )
    return labelled.filter(F.col("criteria").isNotNull()).orderBy(
        "criteria", *search_result_order()
    )


def distinct_authors(catalog: DataFrame) -> DataFrame:
    """Return the catalog's distinct ``authors`` values, without splitting co-authors."""
    return catalog.select("authors").distinct()
