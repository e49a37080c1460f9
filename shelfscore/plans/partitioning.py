"""Repartitioning helpers for cases where Spark's default, based on input bytes, would leave cores idle."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.session import is_local

ROWS_PER_TASK_SETTING = "spark.shelfscore.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Minimum ratio of cores to input splits at which shuffling raw input is worth the cost.
_IDLE_FACTOR = 4


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or a default based on the core count if unset."""
    if configured := spark.conf.get("spark.sql.shuffle.partitions", None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per sort or aggregation task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def partition_by(df: DataFrame, *key_cols: Column | str) -> DataFrame:
    """Repartition by a join key across all shuffle partitions."""
    return df.repartition(shuffle_partitions(df.sparkSession), *key_cols)


def partition_by_load(
    df: DataFrame, total_rows: int, *key_cols: Column | str
) -> DataFrame:
    """Repartition by key before a step that sorts or aggregates ``total_rows`` rows.

    The partition count scales with the row count so that each task's data fits in memory.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(total_rows / rows_per_task(spark))
    return df.repartition(max(num_tasks, shuffle_partitions(spark)), *key_cols)


def force_repartition(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that is expensive relative to its input size.

    The columns are hashed because Spark would optimize away a repartition on the preceding aggregation's keys.
    """
    return partition_by(df, F.xxhash64(*columns))


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a file scan whose splits would leave most cores idle, such as a single gzip file."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if _IDLE_FACTOR * scan.rdd.getNumPartitions() > cores:
        return scan
    # A scan's row order is deterministic across retries, so the sort done by round-robin partitioning is unnecessary.
    return scan.repartition(cores, F.monotonically_increasing_id())
