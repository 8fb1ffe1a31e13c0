"""A fixed-size Bloom filter that prunes most non-matching rows before a shuffle."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter is a table of at most 2 ** 20 rows of two longs, regardless of key count. The false positive rate is
# about 3% at 8 million keys and grows beyond that, so it prunes less, but there are never false negatives.
_WORD_BITS = 20
_BITS_PER_KEY = 4


def filter_possible_matches(
    df: DataFrame, keys_df: DataFrame, key_col: str
) -> DataFrame:
    """Return all rows whose ``key_col`` occurs in ``keys_df``, plus some false positives. Null keys never match."""
    return _probe_bloom_filter(df, keys_df, key_col, "left_semi")


def filter_definite_non_matches(
    df: DataFrame, keys_df: DataFrame, key_col: str
) -> DataFrame:
    """Return exactly the rows that ``filter_possible_matches`` excludes."""
    return _probe_bloom_filter(df, keys_df, key_col, "left_anti")


def _probe_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_col: str, how: str
) -> DataFrame:
    key_hash = F.xxhash64(key_col)
    word_index = F.shiftrightunsigned(key_hash, 64 - _WORD_BITS)
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    join_condition = (
        F.isnotnull(key_col)
        & (word_index == F.col("_word"))
        & (F.col("_bits").bitwiseAND(mask) == mask)
    )
    return df.join(F.broadcast(bloom_df), join_condition, how)
