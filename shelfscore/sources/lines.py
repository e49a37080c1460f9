"""Read and write UTF-8 text files as DataFrames with one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.plans.ordering import number_rows
from shelfscore.plans.partitioning import shuffle_partitions, repartition_small_scan
from shelfscore.plans.scratch import materialize
from shelfscore.sources.filesystem import Folder
from shelfscore.sources.tables import LINE_SCHEMA, file_stream_reader

_TEXT_SCHEMA = "raw_line string"
# Spark pads part numbers to five digits, so more files than this would not sort by name.
_MAX_ORDERED_FILES = 100_000


def read_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read lines as ``file``, ``line_no``, ``raw_line`` and a ``position`` that sorts in input order.

    ``path`` is a text file, a directory of text files ordered by name, or a ``.parquet`` archive of numbered
    lines. Numbering text lines requires copying them, so their ``line_no`` is null unless ``numbered`` is set.
    """
    file_col = F.col("_metadata.file_path").alias("file")
    numbered_cols = ["line_no", "raw_line", F.col("line_no").alias("position")]
    if path.rstrip("/").endswith(".parquet"):
        return (
            spark.read.schema(LINE_SCHEMA)
            .parquet(path)
            .select(file_col, *numbered_cols)
        )
    text_df = spark.read.schema(_TEXT_SCHEMA).text(path)
    lines_df = text_df.select(
        file_col, F.col("_metadata.file_block_start").alias("split_start"), "raw_line"
    )
    if numbered:
        return number_rows(lines_df, ["file", "split_start"], "line_no").select(
            "file", *numbered_cols
        )
    position = F.struct(
        "file", "split_start", F.monotonically_increasing_id().alias("row")
    )
    return lines_df.select(
        "file",
        F.lit(None).cast("bigint").alias("line_no"),
        "raw_line",
        position.alias("position"),
    )


def read_lines_repartitioned(spark: SparkSession, path: str) -> DataFrame:
    """Call :func:`read_lines` and repartition small scans across cores, as parsing costs far more than reading."""
    return repartition_small_scan(read_lines(spark, path))


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``(file, raw_line)`` rows from text files as they arrive in a directory."""
    text_df = file_stream_reader(spark, _TEXT_SCHEMA).text(folder)
    return text_df.select(F.col("_metadata.file_path").alias("file"), "raw_line")


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Write a single text column to a new directory. Sort order is preserved when files are read in name order."""
    if shuffle_partitions(lines_df.sparkSession) > _MAX_ORDERED_FILES:
        lines_df = _coalesce_preserving_order(lines_df)
    lines_df.write.option("maxRecordsPerFile", 0).text(folder)


def has_lines(spark: SparkSession, folder: str) -> bool:
    """Return whether :func:`write_lines` wrote any lines to a directory, based on its part file sizes."""
    output_dir = Folder(spark, folder)
    return any(
        output_dir.size(name) for name in output_dir.names() if name.startswith("part-")
    )


def _coalesce_preserving_order(lines_df: DataFrame) -> DataFrame:
    """Cap the partition count, preserving row order. Plain ``coalesce`` may merge non-adjacent partitions."""
    indexed_df = materialize(
        lines_df.withColumn("_row", F.monotonically_increasing_id()), "lines"
    )
    return (
        indexed_df.repartitionByRange(_MAX_ORDERED_FILES, "_row")
        .sortWithinPartitions("_row")
        .drop("_row")
    )


def unpack_lines(archive: DataFrame, folder: str) -> str:
    """Restore an archive of numbered lines as text files and return the output directory."""
    write_lines(archive.orderBy("line_no").select("raw_line"), folder)
    return folder
