"""Shared report helpers: live catalog construction and reusable SQL fragments."""

from pyspark.sql import DataFrame, SparkSession

from shelfscore.functions.dates import parse_utc_datetime
from shelfscore.functions.text import WHITESPACE
from shelfscore.operators.catalog import catalog_from_tables
from shelfscore.operators.changes import pair_catalogs_since
from shelfscore.operators.records import current_records
from shelfscore.plans.scratch import scratch_path
from shelfscore.sources.stored import StoredTable
from shelfscore.sources.tables import BOOK_RECORDS, RATINGS

# The author search term used by reports, and the cutoff date of the snapshot compared with the current catalog.
AUTHOR = "John"
EARLIER_CATALOG_CUTOFF = "2024-07-01"


def load_live_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the ratings and book records from a data directory."""
    return RATINGS.load(spark, data_dir), BOOK_RECORDS.load(spark, data_dir)


def build_live_catalog(
    spark: SparkSession, data_dir: str, with_sum: bool = False
) -> DataFrame:
    """Build the catalog from a data directory's ratings and book records."""
    return catalog_from_tables(*load_live_tables(spark, data_dir), with_sum)


def store_live_catalog(spark: SparkSession, data_dir: str) -> str:
    """Write the result of :func:`build_live_catalog` to a scratch directory and return its path."""
    path = scratch_path(spark, "catalog")
    StoredTable(spark, path).replace(build_live_catalog(spark, data_dir))
    return path


def join_catalog_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the earlier and current catalog snapshots for comparison."""
    return pair_catalogs_since(
        *load_live_tables(spark, data_dir), parse_utc_datetime(EARLIER_CATALOG_CUTOFF)
    )


def load_current_book_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current record for each book in a data directory, including unrated books."""
    return current_records(BOOK_RECORDS.load(spark, data_dir))


def new_output_path(spark: SparkSession) -> str:
    """Return a new scratch path for a job's output."""
    return scratch_path(spark, "output")


SPACE_SQL = (
    "[" + "".join(f"\\x{{{ord(character):x}}}" for character in WHITESPACE) + "]"
)


def strip_sql(text: str) -> str:
    """Return SQL that trims Unicode whitespace."""
    return f"regexp_replace({text}, '^{SPACE_SQL}+|{SPACE_SQL}+$', '', 'g')"


def int_sql(text: str) -> str:
    """Return SQL that parses a string as an integer, yielding NULL if it is invalid."""
    return f"try_cast(regexp_extract({strip_sql(text)}, '^[+-]?[0-9]+$') AS INTEGER)"


def mean_sql(total: str, count: str) -> str:
    """Return SQL for the mean, rounded to two decimal places."""
    return f"printf('%.2f', ({total})::DOUBLE / ({count}))::DOUBLE"


def day_sql(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def received_before_sql(day: str) -> str:
    """Return a SQL predicate for rows received before a UTC date."""
    return f"epoch_us(received_at) < epoch_us(TIMESTAMP '{day}')"


def summary_sql(ratings_table: str) -> str:
    """Return SQL for each book's rating sum, count and rounded mean."""
    return f"""(
    SELECT item_id, sum(rating)::BIGINT AS rating_sum, count(*) AS rating_count,
        {mean_sql("sum(rating)", "count(*)")} AS avg_rating
    FROM {ratings_table} WHERE item_id IS NOT NULL AND rating IS NOT NULL GROUP BY item_id)"""


def current_records_sql(records_table: str) -> str:
    """Return SQL for each book's latest record."""
    return f"""(
    SELECT * FROM {records_table} WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY record_id DESC) = 1)"""


def catalog_sql(ratings_table: str, records_table: str) -> str:
    """Return SQL for the catalog, including ``rating_sum``."""
    return f"""(
    SELECT item_id, avg_rating, rating_count, title, lower(authors) AS authors,
        {int_sql("year_text")} AS year, rating_sum
    FROM {summary_sql(ratings_table)} JOIN {current_records_sql(records_table)} USING (item_id)
    WHERE authors IS NOT NULL AND year IS NOT NULL)"""


def author_names_sql(books_table: str) -> str:
    """Return SQL that explodes ``authors`` into one row per book and ``author_name``."""
    return f"""(
    SELECT DISTINCT * EXCLUDE (piece), {strip_sql("piece")} AS author_name
    FROM (SELECT *, unnest(string_split(lower(authors), ',')) AS piece FROM {books_table})
    WHERE author_name <> '')"""


BOOK_COLUMNS_SQL = "item_id, avg_rating, rating_count, title, authors, year"
COUNTED_SQL = "(SELECT * FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL)"
CURRENT_SQL = current_records_sql("book_records")
CATALOG_SQL = catalog_sql("ratings", "book_records")
EARLIER_CATALOG_SQL = catalog_sql(
    *(
        f"(SELECT * FROM {table} WHERE {received_before_sql(EARLIER_CATALOG_CUTOFF)})"
        for table in ("ratings", "book_records")
    )
)
