"""Salted joins for data with skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
is not the case when one side was just aggregated by the join key. These joins salt hot keys explicitly:
the skewed side is spread over several shards, and the other side is replicated to each shard.
Salting only affects partitioning. It never changes the result.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.plans.partitioning import partition_by, shuffle_partitions

ROWS_PER_SHARD_SETTING = "spark.shelfscore.rowsPerShard"
DEFAULT_ROWS_PER_SHARD = 20_000
# Any key outside the 1,000 most frequent holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
BROADCAST_ROWS_SETTING = "spark.shelfscore.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

_SALT = "_salt"
_SKEW_FACTOR = 2
_MIN_SKEWED_ROWS = 256
# Expected number of sampled rows for a key at the skew threshold when estimating key sizes.
_PROBES_PER_SHARD = 200
# Shards hash to arbitrary partitions, so the largest keys get several per partition to balance the load.
_SHARDS_PER_PARTITION = 4
# A many-to-many join has a high fan-out per row, so its shards are much smaller.
_ROWS_PER_PAIRING_SHARD = 256


def _rows_per_shard(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_SHARD_SETTING, str(DEFAULT_ROWS_PER_SHARD)))


def _add_salt(df: DataFrame, num_shards: Column, by: Sequence[str]) -> DataFrame:
    # The salt must be deterministic so that a retried task assigns each row to the same shard.
    return df.withColumn(_SALT, F.pmod(F.xxhash64(*by), num_shards).cast("int"))


def _replicate_per_salt(df: DataFrame, num_shards: Column) -> DataFrame:
    return df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_shards.cast("int") - 1))
    )


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a join key, at most ``MAX_HOT_KEYS``, grouped by shard count.

    Values are stored as hashes. A collision only causes a key to be salted unnecessarily.
    """

    key: tuple[str, ...]
    hashes_by_shards: dict[int, list[int]]

    @classmethod
    def find(cls, df: DataFrame, *key_cols: str, at_most: float = math.inf) -> Self:
        """Detect hot keys by sampling the key columns in one scan. Sampling never affects query results.

        ``at_most`` is an optional upper bound on the row count. When given, the scan is skipped for small inputs,
        and a key also counts as hot if it has several times the rows of an average partition.
        """
        spark = df.sparkSession
        skew_threshold = max(
            _MIN_SKEWED_ROWS, _SKEW_FACTOR * at_most / shuffle_partitions(spark)
        )
        limit = min(_rows_per_shard(spark), skew_threshold)
        if at_most <= limit:
            return cls(key_cols, {})
        fraction = min(1.0, _PROBES_PER_SHARD / limit)
        sample_counts_df = (
            df.select(*key_cols).sample(fraction, seed=0).groupBy(*key_cols).count()
        )
        return cls.from_sizes(
            sample_counts_df, F.col("count") / fraction, *key_cols, limit=limit
        )

    @classmethod
    def from_sizes(
        cls,
        key_sizes_df: DataFrame,
        size: Column,
        *key_cols: str,
        limit: float | None = None,
    ) -> Self:
        """Select the keys whose row count ``size`` exceeds ``limit``, given a DataFrame with one row per key."""
        limit = limit or _rows_per_shard(key_sizes_df.sparkSession)
        num_partitions = shuffle_partitions(key_sizes_df.sparkSession)
        hot_keys_df = key_sizes_df.select(
            F.xxhash64(*key_cols), size.alias("size")
        ).filter(F.col("size") > limit)
        hashes_by_shards = defaultdict(list)
        for key_hash, key_size in hot_keys_df.orderBy(F.desc("size")).take(
            MAX_HOT_KEYS
        ):
            num_shards = min(
                _SHARDS_PER_PARTITION * num_partitions,
                2 ** math.ceil(math.log2(key_size / limit)),
            )
            hashes_by_shards[num_shards].append(key_hash)
        return cls(key_cols, dict(hashes_by_shards))

    def __bool__(self) -> bool:
        return bool(self.hashes_by_shards)

    @cached_property
    def shards(self) -> Column:
        """The shard count for each row's key, which is 1 unless the key is hot."""
        key_hash = F.xxhash64(*self.key)
        hot_key_cases = (
            F.when(key_hash.isin(hashes), num_shards)
            for num_shards, hashes in self.hashes_by_shards.items()
        )
        return F.coalesce(*hot_key_cases, F.lit(1))

    @property
    def salted_key(self) -> list[str]:
        """The join key columns, plus the salt column if there are hot keys."""
        return [*self.key, _SALT] if self else list(self.key)

    def scatter(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Salt each row by hashing the ``by`` columns, which should vary within a key."""
        return _add_salt(df, self.shards, by) if self else df

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return _replicate_per_salt(df, self.shards) if self else df

    def join(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        scatter_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Equi-join on the salted key. ``how`` must be ``inner`` or one of the left join types."""
        return (
            self.scatter(left_df, scatter_by)
            .join(self.replicate(right_df), self.salted_key, how)
            .drop(_SALT)
        )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if the measured row count is within the limit. Assumes a few fixed-width columns."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    return F.broadcast(df) if row_count <= limit else df


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key_cols: Sequence[str],
    scatter_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join with the hot keys of ``left_df`` salted. Detection adds a scan, so ``left_df`` should be cheap to read."""
    return HotKeys.find(left_df, *key_cols).join(left_df, right_df, scatter_by, how)


def sharded_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key_cols: Sequence[str],
    size: str,
    scatter_by: Sequence[str],
) -> DataFrame:
    """Perform a many-to-many inner join, splitting each large key across several tasks.

    Both sides must have the column named by ``size``, an upper bound on the key's row count in ``left_df``.
    """
    max_shards = _SHARDS_PER_PARTITION * shuffle_partitions(left_df.sparkSession)
    num_shards = F.least(
        F.ceil(F.col(size) / _ROWS_PER_PAIRING_SHARD), F.lit(max_shards)
    )
    salted_key = [*key_cols, size, _SALT]
    salted_df = partition_by(_add_salt(left_df, num_shards, scatter_by), *salted_key)
    replicated_df = partition_by(_replicate_per_salt(right_df, num_shards), *salted_key)
    return salted_df.join(replicated_df.hint("merge"), salted_key).drop(_SALT)
