"""Reports on ratings: per-book statistics, trends, feed quality and fraud detection."""

from pyspark.sql import DataFrame, SparkSession

from shelfscore.jobs import live
from shelfscore.operators import fraud, ratings, trends
from shelfscore.queries.common import (
    COUNTED_SQL,
    day_sql,
    load_live_tables,
    mean_sql,
    new_output_path,
    summary_sql,
)
from shelfscore.sources.tables import RATINGS


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's rating sum, count and rounded mean."""
    return ratings.rating_summary(RATINGS.load(spark, data_dir))


RATING_SUMMARY_SQL = f"SELECT * FROM {summary_sql('ratings')}"


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's rating histogram, median and standard deviation."""
    return ratings.rating_distribution(RATINGS.load(spark, data_dir))


RATING_DISTRIBUTION_SQL = f"""
SELECT item_id, count(*) AS rating_count,
    {", ".join(f"count(*) FILTER (rating = {stars}) AS stars_{stars}" for stars in range(6))},
    count(*) FILTER (rating NOT BETWEEN 0 AND 5) AS off_scale,
    median(rating::DOUBLE) AS median_rating, stddev_pop(rating) AS rating_stddev
FROM {COUNTED_SQL} GROUP BY item_id
"""


def one_vote_per_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's mean over the latest rating per reader, alongside its mean over all ratings."""
    return ratings.latest_rating_means(RATINGS.load(spark, data_dir))


ONE_VOTE_PER_READER_SQL = f"""
SELECT item_id, count(*) AS rating_count, {mean_sql("sum(rating)", "count(*)")} AS avg_rating,
    count(vote) AS vote_count, {mean_sql("sum(vote)", "count(vote)")} AS vote_avg_rating
FROM (
    SELECT *, CASE WHEN row_number() OVER (
        PARTITION BY item_id, user_id, CASE WHEN user_id IS NULL THEN rating_id END
        ORDER BY rated_at DESC NULLS LAST, rating_id DESC) = 1 THEN rating END AS vote
    FROM {COUNTED_SQL})
GROUP BY item_id
"""


def monthly_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's monthly and cumulative rating count and mean."""
    return trends.monthly_rating_history(RATINGS.load(spark, data_dir))


MONTHLY_RATING_HISTORY_SQL = f"""
SELECT item_id, month_start, month_count, month_sum / month_count AS month_mean,
    (sum(month_count) OVER so_far)::BIGINT AS running_count,
    {mean_sql("sum(month_sum) OVER so_far", "sum(month_count) OVER so_far")} AS running_avg_rating
FROM (
    SELECT item_id, date_trunc('month', {day_sql("rated_at")})::DATE AS month_start,
        count(*) AS month_count, sum(rating) AS month_sum
    FROM {COUNTED_SQL} WHERE rated_at IS NOT NULL GROUP BY ALL)
WINDOW so_far AS (PARTITION BY item_id ORDER BY month_start)
"""


def trending_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten books per week with the largest week-over-week increase in rating count."""
    return trends.trending_books(RATINGS.load(spark, data_dir))


TRENDING_BOOKS_SQL = f"""
WITH weeks AS (
    SELECT item_id, date_trunc('week', {day_sql("rated_at")})::DATE AS week_start, count(*) AS week_count
    FROM {COUNTED_SQL} WHERE rated_at IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT w.*, coalesce(p.week_count, 0) AS previous_count
    FROM weeks w LEFT JOIN weeks p ON p.item_id = w.item_id AND p.week_start = w.week_start - 7)
SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY week_count - previous_count DESC, item_id)::INTEGER AS place,
    item_id, week_count, previous_count
FROM compared WHERE week_count > previous_count QUALIFY place <= 10
"""


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a book's daily rating count relative to its trailing average."""
    return trends.rating_bursts(RATINGS.load(spark, data_dir))


RATING_BURSTS_SQL = f"""
WITH days AS (
    SELECT item_id, {day_sql("rated_at")} AS rated_on, count(*) AS n, sum(rating) AS total
    FROM (SELECT DISTINCT * FROM {COUNTED_SQL}) WHERE rated_at IS NOT NULL GROUP BY ALL)
SELECT d.item_id, d.rated_on, d.n AS day_count, d.total / d.n AS day_mean,
    coalesce(sum(p.n), 0)::BIGINT AS prior_count, sum(p.total) / sum(p.n) AS prior_mean
FROM days d LEFT JOIN days p ON p.item_id = d.item_id AND p.rated_on BETWEEN d.rated_on - 28 AND d.rated_on - 1
WHERE d.n >= 20 GROUP BY d.item_id, d.rated_on, d.n, d.total HAVING 28 * d.n >= 10 * prior_count
"""


def rating_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, out-of-range, late-arriving and orphan ratings per ingestion date."""
    return trends.rating_feed_quality(*load_live_tables(spark, data_dir))


RATING_FEED_QUALITY_SQL = f"""
SELECT {day_sql("received_at")} AS received_on, count(*) AS row_count,
    count(*) - count(DISTINCT rating_id) AS repeated_rows,
    count(*) - count(item_id) AS missing_item, count(*) - count(user_id) AS missing_user,
    count(*) - count(rating) AS missing_rating, count(*) - count(rated_at) AS missing_time,
    count(*) FILTER (rating NOT BETWEEN 0 AND 5) AS off_scale,
    count(*) FILTER (received_at > rated_at + INTERVAL 48 HOUR) AS late_rows,
    count(item_id) FILTER (known IS NULL) AS orphan_rows
FROM ratings LEFT JOIN (SELECT DISTINCT item_id, true AS known FROM book_records) USING (item_id)
GROUP BY ALL
"""


def score_rating_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's signals of coordinated or fake rating, its fraud score and its classification."""
    return fraud.score_accounts(fraud.mark_campaigns(RATINGS.load(spark, data_dir)))


def detect_rating_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's mean rating with and without ratings from suspicious accounts."""
    return live.detect_rating_fraud(
        spark, RATINGS.path_in(data_dir), new_output_path(spark)
    )
