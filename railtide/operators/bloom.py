"""Split rows into possible matches and definite non-matches against a much smaller table, without shuffling them.

The smaller table's join keys are broadcast as a Bloom filter with 16 bits per key, capped at 64 MB. Above 30 million
keys, the false positive rate grows. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

MAX_BLOCKS = 1 << 19
KEYS_PER_BLOCK = 64

_BLOCK_WORDS = 16
_BITS_PER_KEY = 4


def build_bloom_filter(
    df: DataFrame, key_cols: Sequence[Column], n_blocks: int
) -> DataFrame:
    """Build a Bloom filter over ``key_cols`` as a DataFrame of at most ``n_blocks`` rows."""
    block_index, word_index, bitmask = _locate_key_bits(key_cols, n_blocks)
    words = array(
        *(
            bit_or(when(word_index == i, bitmask).otherwise(0))
            for i in range(_BLOCK_WORDS)
        )
    )
    return df.groupBy(block_index.alias("_block")).agg(words.alias("_words"))


def probe_bloom_filter(
    df: DataFrame, key_cols: Sequence[Column], bloom_df: DataFrame, n_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Return the possible matches and definite non-matches for a filter from ``build_bloom_filter``."""
    block_index, word_index, bitmask = _locate_key_bits(key_cols, n_blocks)
    probed_df = df.join(broadcast(bloom_df), block_index == col("_block"), "left")
    might_contain = col("_words")[word_index].bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.filter(might_contain).select(*df.columns), probed_df.filter(
        ~might_contain
    ).select(*df.columns)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that may match ``lookup_df`` on ``keys``, and the rest. ``lookup_df`` should be cheap to read."""
    key_cols = [col(name).cast(df.schema[name].dataType) for name in keys]
    n_blocks = min(lookup_df.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    return probe_bloom_filter(
        df, key_cols, build_bloom_filter(lookup_df, key_cols, n_blocks), n_blocks
    )


def _locate_key_bits(
    key_cols: Sequence[Column], n_blocks: int
) -> tuple[Column, Column, Column]:
    """Hash a key to a block index, a word index within that block, and a bitmask within that word."""
    digest = xxhash64(*key_cols)

    def slice_hash(position: int, modulus: int) -> Column:
        return (shiftrightunsigned(digest, 6 * position) % modulus).cast("int")

    bits = (
        call_function("shiftleft", lit(1).cast("long"), slice_hash(position, 64))
        for position in range(_BITS_PER_KEY)
    )
    return (
        slice_hash(_BITS_PER_KEY + 1, n_blocks),
        slice_hash(_BITS_PER_KEY, _BLOCK_WORDS),
        reduce(Column.bitwiseOR, bits),
    )
