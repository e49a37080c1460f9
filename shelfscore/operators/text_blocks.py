"""An exact substring join that finds matches, and lets them be aggregated, without shuffling them.

The more search terms there are, the more of them a string contains, so matches grow faster than either input. Terms are
partitioned into *blocks* by prefix hash (``head``), a hash of their first three bytes. Each string is replicated to the
blocks of the prefixes it contains: at most once per block and per byte, regardless of the number of terms. Each block is
one partition, so joins and aggregations whose key includes ``block`` need no further shuffle.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.plans.lookup import MAX_LOOKUP_KEYS

ROWS_PER_BLOCK = 100_000
# More blocks increase parallelism, but also the replication of each string.
_MIN_BLOCKS = 24
_HEAD_BYTES = 3
# Sentinel hash for terms shorter than the prefix. They are replicated to every block; each string joins to them in one.
_SHORT = 0


@dataclass(frozen=True)
class TextBlocks:
    """Partitioning scheme for the substring join.

    ``count`` is the number of blocks, ``shards`` maps salted prefix hashes to their shard counts, and
    ``heads`` lists the terms' prefix hashes, or is None if there are too many.
    """

    count: int
    shards: dict[int, int]
    heads: list[int] | None

    @classmethod
    def plan(cls, df: DataFrame, string_col: str, texts: DataFrame, load: int) -> Self:
        """Plan blocks for a total of ``load`` rows. The plan affects only partitioning, never the result."""
        num_blocks = max(_MIN_BLOCKS, math.ceil(load / ROWS_PER_BLOCK))
        prefix_hashes = [
            head
            for (head,) in texts.select(_prefix_hash("text"))
            .distinct()
            .take(MAX_LOOKUP_KEYS + 1)
        ]
        ((total_bytes,),) = df.agg(
            F.zeroifnull(F.sum(F.octet_length(string_col)))
        ).collect()
        skew_threshold = max(ROWS_PER_BLOCK, total_bytes / num_blocks)
        shards = {}
        if total_bytes > skew_threshold:
            positions = df.select(_bytes(string_col).alias("_bytes")).withColumn(
                "_start", F.explode(_start_positions(1))
            )
            hot_prefixes = (
                positions.groupBy(_prefix_hash_at(F.col("_start")))
                .count()
                .filter(F.col("count") > skew_threshold)
            )
            shards = {
                head: min(num_blocks, math.ceil(occurrences / skew_threshold))
                for head, occurrences in hot_prefixes.collect()
            }
        return cls(
            num_blocks,
            shards | {_SHORT: num_blocks},
            prefix_hashes if len(prefix_hashes) <= MAX_LOOKUP_KEYS else None,
        )

    def deal(self, df: DataFrame, text: str) -> DataFrame:
        """Replicate each row to every ``block`` of its term's prefix hash and repartition. Terms must be non-empty."""
        head = _prefix_hash(text)
        salted = df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._shards(head) - 1))
        )
        return (
            salted.withColumn("block", self._block(head))
            .drop("_salt")
            .repartitionById(self.count, "block")
        )

    def join(self, df: DataFrame, string_col: str, texts: DataFrame) -> DataFrame:
        """Return each row once per ``text`` contained in ``string_col``, with the ``block`` where it matched.

        The terms must be distinct and non-empty. In UTF-8, matching by bytes is equivalent to matching by characters.
        """
        texts = self.deal(texts.select("text"), "text")
        term_lengths = texts.groupBy("block", _prefix_hash("text").alias("_head"))
        term_lengths = term_lengths.agg(
            F.collect_set(F.octet_length("text")).alias("_lengths")
        )

        start = F.col("_start")
        end = F.col("_start") + F.col("_length") - 1
        positions = self._copies(df, string_col).withColumn(
            "_start", F.explode(_start_positions(1))
        )
        positions = positions.withColumn(
            "_head", F.when(F.col("_short"), _SHORT).otherwise(_prefix_hash_at(start))
        )
        positions = positions.filter(F.col("block") == self._block(F.col("_head")))
        substrings = positions.join(
            term_lengths.hint("shuffle_hash"), ["block", "_head"]
        )
        substrings = substrings.withColumn("_length", F.explode("_lengths")).filter(
            end <= F.octet_length("_bytes")
        )
        substrings = substrings.withColumn(
            "_cut", F.substring("_bytes", "_start", "_length")
        )
        matches = substrings.join(
            texts.withColumn("_cut", _bytes("text")).hint("shuffle_hash"),
            ["block", "_cut"],
        )
        has_earlier_match = F.contains(
            F.substring("_bytes", F.lit(1), end - 1), _bytes("text")
        )
        return matches.filter(~has_earlier_match).select(*df.columns, "text", "block")

    def _copies(self, df: DataFrame, string_col: str) -> DataFrame:
        """Replicate each row to the blocks of its prefix hashes, plus one copy flagged ``_short`` to match short terms."""
        # Recomputing these columns after the shuffle is cheaper than shuffling them.
        derived_columns = {
            "_bytes": _bytes(string_col),
            "_salt": F.xxhash64(string_col),
        }
        prefix_hashes = F.concat(
            F.array(F.lit(_SHORT)),
            F.transform(
                F.coalesce(_start_positions(_HEAD_BYTES), F.array()), _prefix_hash_at
            ),
        )
        if self.heads is not None:
            prefix_hashes = F.filter(prefix_hashes, lambda head: head.isin(self.heads))
        target_blocks = F.transform(
            prefix_hashes,
            lambda head: F.struct(
                self._block(head).alias("block"), (head == _SHORT).alias("_short")
            ),
        )
        replicated = df.withColumns(derived_columns).select(
            *df.columns, F.inline(F.array_distinct(target_blocks))
        )
        return replicated.repartitionById(self.count, "block").withColumns(
            derived_columns
        )

    def _shards(self, head: Column) -> Column:
        return F.coalesce(
            *(
                F.when(head == hot_hash, num_shards)
                for hot_hash, num_shards in self.shards.items()
            ),
            F.lit(1),
        )

    def _block(self, head: Column) -> Column:
        base_block = F.pmod(head, F.lit(self.count))
        return ((base_block + F.pmod("_salt", self._shards(head))) % self.count).cast(
            "int"
        )


def _bytes(text: str) -> Column:
    return F.col(text).cast("binary")


def _prefix_hash(text: str) -> Column:
    head = F.xxhash64(F.substring(_bytes(text), 1, _HEAD_BYTES))
    return F.when(F.octet_length(text) < _HEAD_BYTES, _SHORT).otherwise(head)


def _prefix_hash_at(start: Column) -> Column:
    return F.xxhash64(F.substring("_bytes", start, F.lit(_HEAD_BYTES)))


def _start_positions(length: int) -> Column:
    """Return the 1-based positions with at least ``length`` bytes remaining, or null if there are none."""
    last_start = F.octet_length("_bytes") - length + 1
    return F.when(last_start >= 1, F.sequence(F.lit(1), last_start))
