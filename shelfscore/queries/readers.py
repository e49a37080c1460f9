"""Reports on reader behavior and on book affinity based on shared readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.functions.text import search_text
from shelfscore.jobs import live
from shelfscore.operators import affinity, readers
from shelfscore.queries.common import (
    AUTHOR,
    COUNTED_SQL,
    CURRENT_SQL,
    load_current_book_records,
    new_output_path,
)
from shelfscore.sources.tables import RATINGS

_LIKES_SQL = f"""(
    SELECT *, count(*) OVER (PARTITION BY item_id) AS likers
    FROM (SELECT DISTINCT user_id, item_id FROM {COUNTED_SQL} WHERE user_id IS NOT NULL AND rating >= 4))"""


def reader_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each reader's activity and compare their ratings with the overall mean for the same books."""
    return readers.reader_profiles(RATINGS.load(spark, data_dir))


READER_PROFILES_SQL = f"""
SELECT user_id, count(*) AS rating_count, count(DISTINCT item_id) AS books, avg(rating) AS mean_rating,
    avg(book_mean) AS crowd_mean_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM (SELECT *, avg(rating) OVER (PARTITION BY item_id) AS book_mean FROM {COUNTED_SQL})
WHERE user_id IS NOT NULL GROUP BY user_id
"""


def similar_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of readers whose sets of rated books have a high Jaccard similarity."""
    return readers.similar_readers(RATINGS.load(spark, data_dir))


SIMILAR_READERS_SQL = f"""
WITH rated AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS books
    FROM (SELECT DISTINCT user_id, item_id FROM {COUNTED_SQL} WHERE user_id IS NOT NULL) QUALIFY books >= 10)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS common_books,
    count(*) / (any_value(a.books + b.books) - count(*)) AS overlap
FROM rated a JOIN rated b ON a.item_id = b.item_id AND a.user_id < b.user_id
GROUP BY ALL HAVING overlap >= 0.5
"""


def approx_reader_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day active reader counts."""
    return live.approx_reader_reach(
        spark, RATINGS.path_in(data_dir), new_output_path(spark)
    )


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's ten most similar books, by cosine similarity of reader likes."""
    return affinity.similar_books(RATINGS.load(spark, data_dir))


SIMILAR_BOOKS_SQL = f"""
WITH likes AS {_LIKES_SQL},
pairs AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS common_readers,
        count(*) / sqrt(any_value(a.likers * b.likers)) AS similarity
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY ALL HAVING count(*) >= 3)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, other_item_id)::INTEGER AS place,
    other_item_id, common_readers, similarity
FROM pairs QUALIFY place <= 10
"""


def book_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of three books liked by the same readers."""
    return affinity.book_bundles(RATINGS.load(spark, data_dir))


BOOK_BUNDLES_SQL = f"""
WITH likes AS {_LIKES_SQL}, popular AS (SELECT * FROM likes WHERE likers >= 15)
SELECT a.item_id AS item_a, b.item_id AS item_b, c.item_id AS item_c, count(*) AS readers,
    count(*) * pow((SELECT count(DISTINCT user_id) FROM likes), 2)
        / any_value(a.likers::DOUBLE * b.likers * c.likers) AS lift
FROM popular a
JOIN popular b ON b.user_id = a.user_id AND b.item_id > a.item_id
JOIN popular c ON c.user_id = b.user_id AND c.item_id > b.item_id
GROUP BY item_a, item_b, item_c HAVING count(*) >= 15
"""


def related_books_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all liked books by a random walk with restart over shared readers, seeded by an author search."""
    seeds_df = load_current_book_records(spark, data_dir).filter(
        F.lower("authors").contains(search_text(F.lit(AUTHOR)))
    )
    return affinity.related_books_walk(RATINGS.load(spark, data_dir), seeds_df)


RELATED_BOOKS_WALK_SQL = f"""
WITH RECURSIVE likes AS MATERIALIZED {_LIKES_SQL},
books AS MATERIALIZED (
    SELECT item_id, coalesce(contains(lower(authors), 'john'), false) AS is_start,
        is_start::INTEGER / nullif(count(*) FILTER (is_start) OVER (), 0) AS start_share
    FROM (SELECT DISTINCT item_id FROM likes) LEFT JOIN {CURRENT_SQL} USING (item_id)),
walk(step, item_id, score) AS (
    SELECT 0, item_id, start_share FROM books WHERE start_share IS NOT NULL
    UNION ALL
    SELECT step + 1, item_id, 0.15 * any_value(start_share) + 0.85 * sum(passed_on)
    FROM (
        SELECT step, item_id, avg(score / likers) OVER (PARTITION BY user_id) AS passed_on
        FROM walk JOIN likes USING (item_id) WHERE step < 10)
    JOIN books USING (item_id) GROUP BY step, item_id)
SELECT item_id, is_start, score FROM walk JOIN books USING (item_id) WHERE step = 10
"""
