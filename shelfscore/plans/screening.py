"""Bloom filtering to drop unmatched rows before they are shuffled for a join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the broadcast filter table, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 2**19
_BITS_PER_KEY = 4


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the rows matching ``keys``, a single column of the same name and type.

    Uses a blocked Bloom filter. The false positive rate is about 3% at four million keys and rises with more keys.
    """
    (key_col,) = keys.columns
    key_hash = F.col("_hash")
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % _BLOOM_FILTER_WORDS
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    key_mask = reduce(
        lambda mask, position: mask.bitwiseOR(_bit_mask(position)),
        bit_positions,
        F.lit(0),
    )
    bloom_filter = (
        keys.select(F.xxhash64(key_col).alias("_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(key_mask).alias("_set"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_set").bitwiseAND(key_mask) == key_mask
    )
    # Word indexes are unique, so this acts as a semi join. In an actual one, Spark would inline the hash at every reference.
    return (
        df.withColumn("_hash", F.xxhash64(key_col))
        .join(F.broadcast(bloom_filter), might_contain)
        .select(*df.columns)
    )
