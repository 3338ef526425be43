"""A split-block Bloom filter stored as a DataFrame, so it can exceed a single machine's memory.

Each row is a block of eight 64-bit words. A key hashes to one block and sets one bit in each word.
The filter is built with a bitwise OR aggregation and probed with a join on the block index.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postalmill.operators.joins import salted_join

WORDS = tuple(f"w{i}" for i in range(8))
# A block and its index take 72 bytes: 1.6 bytes per key, for a false positive rate of about 0.7%.
KEYS_PER_BLOCK = 45


def build_bloom_filter(df: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Build a Bloom filter of the non-null `key` values, sized for up to `n_keys` distinct keys."""
    n_blocks = n_keys // KEYS_PER_BLOCK + 1
    grouped = df.where(F.col(key).isNotNull()).groupBy(
        _block_index(key, n_blocks).alias("block")
    )
    blocks = grouped.agg(
        *(F.bit_or(_bit_mask(key, word)).alias(word) for word in WORDS)
    )
    return blocks.withColumn("n_blocks", F.lit(n_blocks).cast("bigint"))


def flag_possible_members(
    df: DataFrame, key: str, bloom_df: DataFrame, flag: str
) -> DataFrame:
    """Add a boolean `flag` column: true for all keys in the filter and for rare false positives."""
    first_block = bloom_df.select("n_blocks").first()
    if first_block is None:
        return df.withColumn(flag, F.lit(False))
    probe_df = df.withColumn("block", _block_index(key, first_block.n_blocks))
    bits_set = (F.col(word).bitwiseAND(_bit_mask(key, word)) != 0 for word in WORDS)
    might_contain = F.col(key).isNotNull() & F.coalesce(
        reduce(and_, bits_set), F.lit(False)
    )
    return salted_join(probe_df, bloom_df, ["block"]).select(
        *df.columns, might_contain.alias(flag)
    )


def _block_index(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _bit_mask(key: str, word: str) -> Column:
    bit_index = F.pmod(F.xxhash64(F.xxhash64(key), F.lit(word)), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
