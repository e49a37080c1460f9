"""Input tables and their explicit schemas. Schema inference is never used."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shelfscore.plans.partitioning import shuffle_partitions

BYTES_PER_BATCH_SETTING = "spark.shelfscore.bytesPerBatch"
_BATCH_BYTES_PER_PARTITION = 32 << 20


def file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a stream reader that accepts files of any age and processes a backlog in size-limited micro-batches."""
    max_bytes = spark.conf.get(
        BYTES_PER_BATCH_SETTING,
        str(_BATCH_BYTES_PER_PARTITION * shuffle_partitions(spark)),
    )
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_bytes, maxFileAge="36500d"
    )


@dataclass(frozen=True)
class InputTable:
    """A Parquet input: a single file, a directory of files, or a streaming source directory."""

    name: str
    schema: str

    def path_in(self, data_dir: str) -> str:
        """Return this table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from ``path``."""
        return spark.read.schema(self.schema).parquet(path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its location under ``data_dir``."""
        return self.read(spark, self.path_in(data_dir))

    def stream(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Stream rows from files as they arrive in ``input_dir``."""
        return file_stream_reader(spark, self.schema).parquet(input_dir)


LINE_SCHEMA = "line_no bigint, raw_line string"
_SEARCH_ARGUMENTS_SCHEMA = (
    "year_text string, author string, rating_min string, rating_max string"
)

# File dump tables, with one row per line of the ratings file and the metadata file.
RATING_LINES = InputTable("rating_lines", LINE_SCHEMA)
METADATA_LINES = InputTable("metadata_lines", LINE_SCHEMA)

# Live service tables. Rows sharing a rating_id are redelivered duplicates; the other tables' leading IDs are unique.
RATINGS = InputTable(
    "ratings",
    "rating_id bigint, item_id string, user_id bigint, rating int, rated_at timestamp, received_at timestamp",
)
BOOK_RECORDS = InputTable(
    "book_records",
    "record_id bigint, item_id string, title string, authors string, year_text string, received_at timestamp",
)
SEARCH_REQUESTS = InputTable(
    "search_requests",
    f"request_id bigint, requested_at timestamp, user_id bigint, route string, {_SEARCH_ARGUMENTS_SCHEMA}",
)
SAVED_SEARCHES = InputTable(
    "saved_searches", f"search_id bigint, {_SEARCH_ARGUMENTS_SCHEMA}"
)

ALL_TABLES = (
    RATING_LINES,
    METADATA_LINES,
    RATINGS,
    BOOK_RECORDS,
    SEARCH_REQUESTS,
    SAVED_SEARCHES,
)
