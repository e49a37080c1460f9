"""Transformations on individual author names parsed from comma-separated author strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.functions.text import author_names
from shelfscore.operators.author_index import AuthorIndex
from shelfscore.operators.components import connected_components
from shelfscore.operators.edit_distance import (
    find_closest_names,
    find_single_edit_pairs,
)
from shelfscore.operators.ratings import pooled_mean
from shelfscore.operators.requests import author_search_texts
from shelfscore.operators.search import result_sort_key
from shelfscore.plans.ordering import top_per_group
from shelfscore.plans.scratch import materialize
from shelfscore.plans.skew import salted_join


def explode_authors(books: DataFrame) -> DataFrame:
    """Explode ``authors`` into one row per book and ``author_name``."""
    return books.withColumn("author_name", F.explode(author_names("authors"))).drop(
        "authors"
    )


def count_books_per_author(books: DataFrame) -> DataFrame:
    """Return the number of ``books`` for each author ``name``."""
    return (
        explode_authors(books)
        .groupBy(F.col("author_name").alias("name"))
        .agg(F.count("*").alias("books"))
    )


def author_summary(catalog: DataFrame) -> DataFrame:
    """Aggregate each author's book count, pooled ratings, active years and top book. Requires ``rating_sum``."""
    by_author = explode_authors(catalog).groupBy("author_name")
    return by_author.agg(
        F.count("*").alias("books"),
        F.sum("rating_count").alias("rating_count"),
        pooled_mean().alias("mean_rating"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min(result_sort_key())["item_id"].alias("best_item_id"),
    )


def author_autocomplete(
    catalog: DataFrame, max_prefix_len: int = 6, size: int = 5
) -> DataFrame:
    """Return the most-rated author names for each prefix (``typed_text``) of up to ``max_prefix_len`` characters."""
    names = (
        explode_authors(catalog)
        .groupBy("author_name")
        .agg(F.sum("rating_count").alias("rating_count"))
    )
    prefix_len = F.explode(
        F.sequence(F.lit(1), F.least(F.length("author_name"), F.lit(max_prefix_len)))
    )
    prefixes = names.withColumn("keystrokes", prefix_len).withColumn(
        "typed_text", F.left("author_name", "keystrokes")
    )
    top = top_per_group(
        prefixes, ["typed_text"], [F.desc("rating_count"), "author_name"], size
    )
    return top.select("typed_text", "place", "author_name", "rating_count")


def author_spelling_variants(books: DataFrame) -> DataFrame:
    """Find all pairs of author names at edit distance 1, with the book count for each name."""
    return find_single_edit_pairs(materialize(count_books_per_author(books), "names"))


def suggest_authors(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Suggest the closest name within edit distance 2, if any, for each author search text that matches no book.

    Ties go to the name with more books.
    """
    books = materialize(catalog.select("authors"), "authors")
    queries = author_search_texts(requests).groupBy(F.col("search_text").alias("text"))
    queries = materialize(queries.agg(F.count("*").alias("requests")), "texts")
    matched = AuthorIndex(books).texts_found(queries.select("text"))
    unmatched = materialize(
        queries.join(matched, "text", "left_anti"), "fruitless-texts"
    )

    suggestions = find_closest_names(
        unmatched.select("text"), materialize(count_books_per_author(books), "names")
    )
    return unmatched.join(suggestions, "text", "left").select(
        F.col("text").alias("search_text"),
        "requests",
        F.col("name").alias("suggestion"),
        "edits",
    )


def coauthor_groups(books: DataFrame) -> DataFrame:
    """Label each author with the minimum name and size of their connected component in the co-authorship graph.

    Linking each of a book's authors to its minimum name yields the same components as linking every pair.
    """
    bylines = books.select(author_names("authors").alias("names")).withColumn(
        "neighbour", F.array_min("names")
    )
    edges = materialize(
        bylines.select(F.explode("names").alias("node"), "neighbour").distinct(),
        "bylines",
    )
    nodes = (
        edges.select("node")
        .distinct()
        .join(connected_components(edges), "node", "left")
    )
    members = nodes.select(
        F.col("node").alias("author_name"),
        F.coalesce("component", "node").alias("component"),
    )
    members = materialize(members, "members")
    groups = members.groupBy("component").agg(
        F.min("author_name").alias("group_name"), F.count("*").alias("group_size")
    )
    return salted_join(members, groups, ["component"], scatter_by=["author_name"]).drop(
        "component"
    )
