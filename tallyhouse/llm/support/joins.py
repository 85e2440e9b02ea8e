"""Selective joins, where only a few rows of a large table have a match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.support.columns import bit_mask
from tallyhouse.llm.support.execution import stage_coalesced

_BITMAP_WORDS = 2**19


def prefiltered_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on `key` (inner or semi), dropping most unmatched rows before the shuffle.

    The keys of `lookup_df` are hashed into a bitmap of at most 2^19 words, and only the bitmap is broadcast. With tens
    of millions of keys it saturates and stops filtering, but the exact join that follows keeps the result correct.
    """
    bit_index = F.pmod(F.xxhash64(key), F.lit(64 * _BITMAP_WORDS))
    word_index = F.shiftright(bit_index, 6)
    mask = bit_mask(bit_index % 64)
    bitmap = lookup_df.groupBy(word_index.alias("bitmap_word")).agg(
        F.bit_or(mask).alias("bitmap_bits")
    )
    is_set = (word_index == F.col("bitmap_word")) & (
        F.col("bitmap_bits").bitwiseAND(mask) != 0
    )
    return df.join(F.broadcast(bitmap), is_set, "left_semi").join(lookup_df, key, how)


def filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs more than once, with the row count for that key as `sharers`."""
    key_counts = df.groupBy(key).agg(F.count("*").alias("sharers"))
    return prefiltered_join(
        df, stage_coalesced(key_counts.filter(F.col("sharers") > 1)), key
    )
