"""Item-to-item affinity from co-occurring likes. Results are exact, with no sampling of readers or books."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.operators.co_likes import (
    closest_pairs,
    cosine,
    frequent_pairs,
    likes,
    most_similar_first,
)
from shelfscore.operators.reader_graph import ReaderGraph
from shelfscore.plans.ordering import top_per_group
from shelfscore.plans.partitioning import rows_per_task, shuffle_partitions
from shelfscore.plans.scratch import materialize
from shelfscore.plans.skew import HotKeys, salted_join, sharded_join

# Materialize the random walk at this step interval to keep the query plan short.
_STEPS_PER_PLAN = 2


def similar_books(
    ratings: DataFrame, size: int = 10, min_readers: int = 3
) -> DataFrame:
    """Return each book's top ``size`` neighbours by cosine ``similarity`` of the sets of readers who like them."""
    pairs = closest_pairs(materialize(likes(ratings), "likes"), min_readers, size)
    symmetric_pairs = pairs.select(
        F.stack(F.lit(2), "item_a", "item_b", "item_b", "item_a").alias(
            "item_id", "other_item_id"
        ),
        "common_readers",
        cosine().alias("similarity"),
    )
    top = top_per_group(
        symmetric_pairs,
        ["item_id"],
        most_similar_first(F.col("similarity"), "other_item_id"),
        size,
    )
    return top.select(
        "item_id", "place", "other_item_id", "common_readers", "similarity"
    )


def _candidate_triples(pairs: DataFrame) -> DataFrame:
    """Generate triples whose three pairs are all frequent, joining on the rarest book to limit fan-out.

    ``common_readers`` counts the readers shared by the first two books.
    """
    ac_pairs = pairs.drop("common_readers").withColumnsRenamed(
        {"item_b": "item_c", "likers_b": "likers_c"}
    )
    bc_pairs = pairs.select(
        F.col("item_a").alias("item_b"), F.col("item_b").alias("item_c")
    )
    open_triples = sharded_join(
        pairs, ac_pairs, ["item_a"], size="likers_a", scatter_by=["item_b"]
    )
    open_triples = open_triples.filter(F.col("likers_b") <= F.col("likers_c"))
    return salted_join(
        open_triples,
        bc_pairs,
        ["item_b", "item_c"],
        scatter_by=["item_a"],
        how="left_semi",
    )


def _find_hot_prefixes(candidates: DataFrame, *prefix_cols: str) -> HotKeys:
    """Find the prefixes with the most lookups. A candidate costs one per common reader of its first two books."""
    lookups = candidates.groupBy(*prefix_cols).agg(
        F.sum("common_readers").alias("lookups")
    )
    return HotKeys.from_sizes(lookups, F.col("lookups"), *prefix_cols)


def _count_readers(
    triples: DataFrame, pairs: DataFrame, pair_readers: DataFrame
) -> DataFrame:
    """Count each triple's support: the ``readers`` listed in ``pair_readers`` for both pairs with its rarest book.

    All rows for that book, or for one shard of its readers, are assigned to the same ``block``. Each block is one
    partition, so the two joins need no further shuffle.
    """
    workload = triples.select("item_a", "common_readers").union(
        pairs.select("item_a", "common_readers")
    )
    hot_keys = _find_hot_prefixes(workload, "item_a")
    (num_rows,) = workload.agg(F.zeroifnull(F.sum("common_readers"))).first()
    num_blocks = max(
        shuffle_partitions(workload.sparkSession),
        math.ceil(num_rows / rows_per_task(workload.sparkSession)),
    )
    block_id = F.pmod(F.xxhash64(*hot_keys.salted_key), F.lit(num_blocks)).cast("int")
    readers, candidates = (
        df.withColumn("block", block_id).repartitionById(num_blocks, "block")
        for df in (
            hot_keys.scatter(
                pair_readers.select("item_a", "item_b", "user_id"), by=["user_id"]
            ),
            hot_keys.replicate(triples),
        )
    )
    join_keys = ["block", *hot_keys.salted_key]
    ab_readers = readers.join(candidates.hint("merge"), ["item_b", *join_keys])
    ac_readers = readers.withColumnRenamed("item_b", "item_c").hint("merge")
    abc_readers = ab_readers.join(
        ac_readers, ["user_id", "item_c", *join_keys], "left_semi"
    )
    return abc_readers.groupBy(*triples.drop("common_readers").columns).agg(
        F.count("*").alias("readers")
    )


def book_bundles(ratings: DataFrame, min_readers: int = 15) -> DataFrame:
    """Find three-book itemsets liked by at least ``min_readers`` readers, with their ``lift`` over independence.

    Candidates are generated from frequent pairs. Support is counted by intersecting the readers of the first two
    books with those of the first and third, which avoids enumerating each reader's triples.
    """
    user_likes = materialize(likes(ratings), "likes")
    pair_readers = materialize(
        frequent_pairs(user_likes, min_readers, by_reader=True), "pair-readers"
    )
    pairs = materialize(pair_readers.drop("user_id").distinct(), "frequent-pairs")
    triples = materialize(_candidate_triples(pairs), "candidate-triples")
    bundles = _count_readers(triples, pairs, pair_readers)

    num_readers = float(user_likes.select("user_id").distinct().count())
    support_product = (
        F.col("likers_a").cast("double") * F.col("likers_b") * F.col("likers_c")
    )
    sorted_items = F.sort_array(F.array("item_a", "item_b", "item_c"))
    return bundles.filter(F.col("readers") >= min_readers).select(
        *(
            sorted_items[position].alias(f"item_{letter}")
            for position, letter in enumerate("abc")
        ),
        "readers",
        (F.col("readers") * num_readers * num_readers / support_product).alias("lift"),
    )


def related_books_walk(
    ratings: DataFrame, seeds: DataFrame, steps: int = 10, restart_prob: float = 0.15
) -> DataFrame:
    """Compute each liked book's probability (``score``) after a book-to-reader-to-book random walk with restart.

    The walk starts at a liked book in ``seeds``, a DataFrame of distinct ``item_id`` values, and at each step
    restarts from one of them with probability ``restart_prob``. The result is empty if no seed book has any likes.
    """
    user_likes = materialize(likes(ratings), "likes")
    books = user_likes.groupBy("item_id").agg(F.count("*").alias("likers"))
    books = books.join(
        seeds.select("item_id", F.lit(True).alias("is_start")), "item_id", "left"
    )
    books = materialize(books.fillna({"is_start": False}), "liked-books")
    num_seeds = books.filter("is_start").count()
    seed_prob = F.col("is_start").cast("double") / max(num_seeds, 1)
    scores = books.withColumn("score", seed_prob)
    if not num_seeds:
        return scores.filter("is_start").drop("likers")

    with ReaderGraph(user_likes.withColumn("weight", F.lit(1))) as graph:
        for step in range(1, steps + 1):
            readers = graph.sum_per_reader(
                scores.withColumn("value", F.col("score") / F.col("likers"))
            )
            contributions = graph.sum_per_book(
                readers.withColumn("value", F.col("total") / F.col("weight"))
            )
            score = restart_prob * seed_prob + (1 - restart_prob) * F.col("total")
            scores = contributions.join(books, "item_id").select(
                *books.columns, score.alias("score")
            )
            if step % _STEPS_PER_PLAN == 0 or step == steps:
                scores = materialize(scores, "walk")
    return scores.drop("likers")
