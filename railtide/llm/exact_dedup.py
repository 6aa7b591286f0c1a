"""Exact deduplication with a two-pass Bloom filter, using only built-in DataFrame functions.

In the first pass, each task records which Bloom filter bits its text hashes set once and which at least twice. Only
these sparse bitmaps are shuffled, keyed by filter segment, and merged to find the bits set at least twice overall. The
second pass probes each row against those bits. A row that misses any bit is guaranteed unique and skips the shuffle.
The remaining rows are duplicate candidates, which are shuffled and compared by their full SHA-256.

This is a blocked Bloom filter: all bits for a hash fall in one 64-bit word, so a probe is a single lookup. It stores
about one word per duplicated text and is broadcast one shard at a time, with at most ``max_words`` words per shard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    conv,
    count,
    explode,
    flatten,
    get,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
)

from railtide.functions.numbers import integer_divide
from railtide.llm.frames import (
    salted_join,
    lower_ascii,
    source_partition_id,
    select_document_columns,
    materialize_with_row_key,
    text_or_empty,
)
from railtide.llm.sieve import identity, drop_duplicate_candidates
from railtide.scratch import materialize, new_scratch_dir

MAX_FILTER_WORDS = 1 << 22

# Each hash sets one bit in each of the three lanes of its word.
_NUM_LANES = 3
_LANE_BITS = 21
_SEGMENT_WORDS = 1 << 15
# The ``spot`` column holds the hash's first 15 hex digits. Each filter word covers a contiguous range of these prefixes.
_HASH_SPACE_SIZE = 1 << 60


def find_exact_duplicates(
    docs: DataFrame, max_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts of any length are duplicates if they are identical after lowercasing A-Z. Null text is treated as empty. Each
    duplicate group keeps its largest ``doc_id``, with null ids ranked lowest. Identical rows each count towards
    ``group_size`` and get the same result. Other columns are ignored, and empty input produces empty output.
    """
    unique_docs, candidates = _split_unique_and_candidates(docs, max_words)
    groups = candidates.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons = unique_docs.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return singletons.unionByName(
        salted_join(candidates, groups, "text_sha256")
    ).select("doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, max_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their columns. Identical rows are reduced to one.

    Texts are re-read rather than materialized, so ``docs`` should be cheap to scan.
    """
    row_identity = identity(col("text"))
    _, candidates = _split_unique_and_candidates(
        docs, max_words, row_identity.alias("identity")
    )
    rows_to_keep = candidates.groupBy("text_sha256").agg(
        F.max(struct("doc_id", "row_key")).alias("last")
    )
    return drop_duplicate_candidates(
        docs, row_identity, candidates, rows_to_keep.select("last.row_key")
    )


def _split_unique_and_candidates(
    docs: DataFrame, max_words: int, *extra_columns: Column
) -> tuple[DataFrame, DataFrame]:
    """Hash the documents and split them into guaranteed-unique rows and duplicate candidates."""
    hashed = select_document_columns(
        docs,
        sha2(lower_ascii(text_or_empty()), 256).alias("text_sha256"),
        *extra_columns,
    )
    # Sort by hash prefix so that each shard's scan can skip the data pages of the other shards.
    hashed = materialize_with_row_key(
        hashed.withColumn("spot", _hash_slice(0, 15)).sortWithinPartitions("spot"),
        "text-hashes",
    )
    prefixes_per_word = _HASH_SPACE_SIZE // max(hashed.count(), 1) + 1
    bloom_filter = materialize(
        _build_duplicate_filter(hashed, integer_divide(col("spot"), prefixes_per_word)),
        "repeat-filter",
    )
    probed = _probe_duplicate_filter(hashed, bloom_filter, prefixes_per_word, max_words)
    return probed.filter("NOT hit").drop("hit"), probed.filter("hit").drop("hit")


def _build_duplicate_filter(hashed: DataFrame, word_index: Column) -> DataFrame:
    """Return the ``bits`` set at least twice in each ``word``, dropping words with too few to match a duplicate hash."""
    bit_offsets = array(
        *(
            (word_index % _SEGMENT_WORDS * 64 + position).cast("int")
            for position in _bit_positions()
        )
    )
    sorted_bits = sort_array(flatten(collect_list("set"))).alias("set")
    partial_bitmaps = (
        hashed.select(
            source_partition_id().alias("origin"),
            integer_divide(word_index, _SEGMENT_WORDS).alias("segment"),
            bit_offsets.alias("set"),
        )
        .groupBy("origin", "segment")
        .agg(sorted_bits)
        .select(
            "segment",
            F.filter("set", lambda bit, i: ~bit.eqNullSafe(get("set", i - 2))).alias(
                "set"
            ),
        )
    )
    duplicate_bits = array_distinct(
        F.filter("set", lambda bit, i: bit.eqNullSafe(get("set", i - 1)))
    )
    return (
        partial_bitmaps.groupBy("segment")
        .agg(sorted_bits)
        .select("segment", explode(duplicate_bits).alias("bit"))
        .groupBy(
            (col("segment") * _SEGMENT_WORDS + integer_divide(col("bit"), 64)).alias(
                "word"
            )
        )
        .agg(bit_or(_bit_mask(col("bit") % 64)).alias("bits"))
        .filter(bit_count("bits") >= _NUM_LANES)
    )


def _probe_duplicate_filter(
    hashed: DataFrame, bloom_filter: DataFrame, prefixes_per_word: int, max_words: int
) -> DataFrame:
    """Materialize the hashed rows with a ``hit`` flag that is true if all their bits are set in ``bloom_filter``."""
    num_shards = bloom_filter.count() // max_words + 1
    words_per_shard = _HASH_SPACE_SIZE // prefixes_per_word // num_shards + 1
    mask = reduce(Column.bitwiseOR, map(_bit_mask, _bit_positions()))
    is_hit = col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("hit")
    output_dir = new_scratch_dir(hashed.sparkSession, "probed-hashes")
    for shard in range(num_shards):
        start_word = shard * words_per_shard
        end_word = (shard + 1) * words_per_shard
        shard_words = bloom_filter.filter(col("word").between(start_word, end_word - 1))
        shard_filter = shard_words.groupBy((col("word") % max_words).alias("word")).agg(
            bit_or("bits").alias("bits")
        )
        shard_rows = hashed.filter(
            col("spot").between(
                start_word * prefixes_per_word, end_word * prefixes_per_word - 1
            )
        )
        probed = shard_rows.join(
            broadcast(shard_filter),
            integer_divide(col("spot"), prefixes_per_word) % max_words
            == shard_filter.word,
            "left",
        )
        probed.select(*hashed.drop("spot").columns, is_hit).write.parquet(
            f"{output_dir}/shard={shard}"
        )
    return hashed.sparkSession.read.parquet(output_dir).drop("shard")


def _hash_slice(start: int, length: int) -> Column:
    return conv(substring("text_sha256", start + 1, length), 16, 10).cast("long")


def _bit_positions() -> list[Column]:
    return [
        _hash_slice(16 + 4 * lane, 4) % _LANE_BITS + lane * _LANE_BITS
        for lane in range(_NUM_LANES)
    ]


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), place.cast("int"))
