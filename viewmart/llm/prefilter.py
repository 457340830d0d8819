"""A fixed-size, single-hash Bloom filter that drops most unmatched rows before a join's shuffle.

It has no false negatives. Beyond some tens of millions of keys the bitmap saturates and passes
every row, which hurts performance but not correctness.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

# Bitmap size in 64-bit words, which bounds the amount of data broadcast or collected.
BITMAP_WORDS = 1 << 20


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose join key appears in ``keys_df``, plus some false positives."""
    hash_col = xxhash64(key)
    bitmap_df = broadcast(_aggregate_bitmap_words(keys_df, hash_col))
    is_set = col("bitmap_bits").bitwiseAND(_bit_mask(hash_col)) != 0
    return df.join(
        bitmap_df, (col("bitmap_word") == _word_index(hash_col)) & is_set, "left_semi"
    )


def build_hash_bitmap(df: DataFrame, column: str) -> np.ndarray:
    """Collect a column of hashes into a bitmap for use with ``might_contain`` inside a UDF."""
    words = _aggregate_bitmap_words(df, col(column)).toArrow()
    bitmap = np.zeros(BITMAP_WORDS, np.int64)
    bitmap[words["bitmap_word"].to_numpy()] = words["bitmap_bits"].to_numpy()
    return bitmap


def might_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (bitmap[(hashes >> 6) & (BITMAP_WORDS - 1)] >> (hashes & 63)) & 1 == 1


def _aggregate_bitmap_words(df: DataFrame, hash_col: Column) -> DataFrame:
    bits = bit_or(_bit_mask(hash_col)).alias("bitmap_bits")
    return df.groupBy(_word_index(hash_col).alias("bitmap_word")).agg(bits)


def _word_index(hash_col: Column) -> Column:
    return shiftright(hash_col, 6).bitwiseAND(BITMAP_WORDS - 1)


def _bit_mask(hash_col: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), hash_col.bitwiseAND(63).cast("int")
    )
