"""Ranks, row numbers and running aggregates that avoid processing a large group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscore.plans.partitioning import shuffle_partitions
from shelfscore.plans.scratch import materialize, materialize_with_count
from shelfscore.plans.skew import HotKeys, broadcast_if_small

_SLICE = "_slice"
_UNSLICED = -1


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, numbered from 1 in a new ``place`` column.

    Spark also applies a ``row_number`` limit before the shuffle (for limits up to 1000 by
    default), so each input partition shuffles at most ``top_n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= top_n)


def number_rows(df: DataFrame, block_cols: Sequence[str], output_col: str) -> DataFrame:
    """Number rows from 1, ordering blocks by ``block_cols`` and preserving row order within each block.

    A block is a contiguous run of rows within one partition, such as a file split. The rows are not shuffled:
    numbering needs only a table with one offset per block, no larger than Spark's own list of splits.
    """
    materialized = materialize(
        df.withColumn("_row", F.monotonically_increasing_id()), "numbered"
    )
    block_sizes = materialized.groupBy(*block_cols).agg(
        F.count("*").alias("size"), F.max("_row").alias("last_row")
    )
    return number_by_blocks(
        materialized, block_sizes, block_cols, "_row", output_col
    ).select(*df.columns, output_col)


def number_by_blocks(
    df: DataFrame,
    block_sizes: DataFrame,
    block_cols: Sequence[str],
    row_id_col: str,
    output_col: str,
) -> DataFrame:
    """Assign global row numbers to any subset of rows, given every block's ``size`` and ``last_row``.

    ``row_id_col`` must increase in steps of one within each block.
    """
    cumulative_size = F.sum("size").over(
        Window.partitionBy(F.lit(0)).orderBy(*block_cols)
    )
    block_key = F.xxhash64(*block_cols).alias("_block")
    offset = (cumulative_size - F.col("last_row")).alias("_offset")
    offsets, num_blocks = materialize_with_count(
        block_sizes.select(block_key, offset), "offsets"
    )
    with_offsets = df.select("*", block_key).join(
        broadcast_if_small(offsets, num_blocks), "_block"
    )
    return with_offsets.withColumn(
        output_col, F.col(row_id_col) + F.col("_offset")
    ).drop("_block", "_offset")


def with_global_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global row number as ``place``, using a distributed sort."""
    sorted_df = df.orderBy(*order).withColumn("_partition", F.spark_partition_id())
    return number_rows(sorted_df, ["_partition"], "place").drop("_partition")


def _xor(one: Column, other: Column) -> Column:
    return F.zeroifnull(one).bitwiseXOR(F.zeroifnull(other))


class RunningAggregates:
    """Skew-tolerant running aggregates over the preceding or following rows of each group.

    Groups with hot keys are range-partitioned into consecutive slices. Each slice is windowed separately,
    then joined to the partial aggregate of the group's other slices. That table has at most one row
    per hot key plus one per range partition, so it is safe to broadcast.

    ``order`` must be unique within a group. ``hot_keys`` defines the grouping key and its skewed values.
    """

    def __init__(self, df: DataFrame, hot_keys: HotKeys, order: Sequence[str]):
        self._hot = hot_keys
        self._order = list(order)
        self.rows = self._sliced(df) if hot_keys else df

    def _sliced(self, df: DataFrame) -> DataFrame:
        is_hot = self._hot.shards > 1
        num_slices = shuffle_partitions(df.sparkSession)
        range_partitioned = df.filter(is_hot).repartitionByRange(
            num_slices, *self._hot.key, *self._order
        )
        # Range boundaries are resampled on each evaluation, so materialize to keep slice assignments stable.
        hot_rows = materialize(
            range_partitioned.withColumn(_SLICE, F.spark_partition_id()), "slices"
        )
        return (
            df.filter(~is_hot)
            .withColumn(_SLICE, F.lit(_UNSLICED))
            .unionByName(hot_rows)
        )

    def max_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the maximum value over the group's preceding rows. ``df`` must derive from ``self.rows``."""
        return self._running(df, value, output_col, F.max, F.greatest, F.asc)

    def min_after(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the minimum value over the group's following rows."""
        return self._running(df, value, output_col, F.min, F.least, F.desc)

    def count_before(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the count of the group's preceding rows."""
        with_count = self._running(
            df,
            F.lit(1),
            output_col,
            F.sum,
            lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
            F.asc,
        )
        return with_count.withColumn(output_col, F.zeroifnull(output_col))

    def xor_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the bitwise XOR of ``value`` over the group's preceding rows, or 0 for its first row."""
        with_xor = self._running(df, value, output_col, F.bit_xor, _xor, F.asc)
        return with_xor.withColumn(output_col, F.zeroifnull(output_col))

    def _running(
        self,
        df: DataFrame,
        value: Column,
        output_col: str,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        def aggregate_preceding(
            column: Column, group_cols: Sequence[str], order: Sequence[str]
        ) -> Column:
            window = Window.partitionBy(*group_cols).orderBy(*map(direction, order))
            return aggregate(column).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        group_key = list(self._hot.key)
        if not self._hot:
            return df.withColumn(
                output_col, aggregate_preceding(value, group_key, self._order)
            )
        slice_key = [*group_key, _SLICE]
        slice_totals = (
            df.filter(F.col(_SLICE) != _UNSLICED)
            .groupBy(*slice_key)
            .agg(aggregate(value).alias("_total"))
        )
        preceding_totals = slice_totals.select(
            *slice_key,
            aggregate_preceding(F.col("_total"), group_key, [_SLICE]).alias("_carried")
        )
        return (
            df.withColumn(
                output_col, aggregate_preceding(value, slice_key, self._order)
            )
            .join(F.broadcast(preceding_totals), slice_key, "left")
            .withColumn(output_col, combine(F.col(output_col), F.col("_carried")))
            .drop("_carried")
        )
