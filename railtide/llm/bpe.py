"""Distributed BPE encoding by tree concatenation, and BPE decoding.

A text's symbol stream is split recursively at its midpoint, regardless of token boundaries, until the leaves are short
enough. The leaves are distributed across the cluster and encoded in parallel. Adjacent encodings are then merged
bottom-up: a window of tokens around the boundary is re-encoded and expanded until its first and last tokens are
unchanged.

The result is exact. A token sequence is the encoding of its text if and only if every adjacent token pair is the
encoding of its own text (Berglund and van der Merwe, 2023), and after a merge every adjacent pair was already adjacent
in the left half, the window or the right half.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
)
from tokenizers import Tokenizer

from railtide.llm.arrays import chunk_texts, to_utf8_buffers
from railtide.llm.frames import select_document_columns, text_or_empty
from railtide.llm.tokenizer import (
    MAX_BATCH_BYTES,
    ID_BYTES,
    Codec,
    codec_udf,
    broadcast_tokenizer,
)

LEAF_SYMBOLS = 16_384


def encode(
    docs: DataFrame, tokenizer_path: str, leaf_symbols: int = LEAF_SYMBOLS
) -> DataFrame:
    """Tokenize documents and return ``doc_id`` and ``ids`` for each input row.

    Token ids match the ``tokenizers`` library's output with no special tokens added. Texts of up to ``leaf_symbols``
    bytes form a single leaf and are encoded without a shuffle. Longer texts are encoded in full, whether or not they
    contain whitespace. Null and empty texts produce no tokens. Rows with a null ``doc_id`` and duplicate rows are
    encoded normally. Other columns are ignored, and empty input produces empty output.
    """
    if leaf_symbols < 1:
        raise ValueError("a leaf holds at least one symbol")
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    @codec_udf(spark, tokenizer, "array<int>")
    def encode_texts(codec: Codec, texts: pa.Array) -> Iterator[pa.Array]:
        for chunk in chunk_texts(texts, MAX_BATCH_BYTES):
            yield _unpack_token_ids(codec.encode_all(chunk))

    @codec_udf(spark, tokenizer, "array<string>")
    def split_texts(codec: Codec, texts: pa.Array) -> Iterator[pa.Array]:
        for chunk in chunk_texts(texts, MAX_BATCH_BYTES):
            yield pa.array(
                [
                    _split_into_leaves(stream.as_py().decode(), leaf_symbols)
                    for stream in codec.spell_all(chunk)
                ]
            )

    @codec_udf(spark, tokenizer, "binary")
    def encode_leaves(codec: Codec, streams: pa.Array) -> Iterator[pa.Array]:
        for chunk in chunk_texts(streams, MAX_BATCH_BYTES):
            yield codec.merge_all(chunk).cast(pa.binary())

    @codec_udf(spark, tokenizer, "array<int>")
    def merge_leaves(codec: Codec, trees: pa.Array) -> Iterator[pa.Array]:
        encodings = [
            concatenate_encodings(
                codec, [np.frombuffer(leaf, "<i4") for leaf in tree.as_py()]
            )
            for tree in trees
        ]
        yield pa.array(
            [ids[ids != codec.word_end] for ids in encodings], pa.list_(pa.int32())
        )

    texts = select_document_columns(docs, text_or_empty().alias("text"))
    is_single_leaf = octet_length("text") <= leaf_symbols
    short_docs = texts.filter(is_single_leaf).select(
        "doc_id", encode_texts("text").alias("ids")
    )
    # Key each tree by its content hash so the key is stable across task retries. Duplicate rows are collapsed into a
    # count for the shuffle and expanded again after encoding.
    long_docs = (
        texts.filter(~is_single_leaf)
        .withColumn("tree", sha2("text", 256))
        .select(
            "doc_id",
            "tree",
            posexplode_outer(split_texts("text")).alias("leaf", "stream"),
        )
        .groupBy("doc_id", "tree", "leaf", "stream")
        .agg(count("*").alias("copies"))
        .withColumn("ids", encode_leaves("stream"))
        .groupBy("doc_id", "tree", "copies")
        .agg(sort_array(collect_list(struct("leaf", "ids"))).alias("leaves"))
        .select("doc_id", "copies", merge_leaves("leaves.ids").alias("ids"))
        .select("doc_id", "ids", explode(sequence(lit(1), "copies")))
    )
    return short_docs.union(long_docs.select("doc_id", "ids"))


def decode(spark: SparkSession, ids: Column, tokenizer_path: str) -> Column:
    """Decode a column of token ids to text, matching the ``tokenizers`` library with special tokens kept.

    Null is treated as an empty array, and out-of-vocabulary ids are skipped.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    ids = coalesce(ids, array().cast("array<int>"))
    if tokenizer.decoder is None:
        # Without a decoder the library just joins tokens with spaces, which can run in the JVM without a Python UDF.
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        vocabulary = split(lit("\0".join(tokens)), "\0")
        return concat_ws(
            " ", transform(ids, lambda token_id: get(vocabulary, token_id))
        )

    broadcast_json = spark.sparkContext.broadcast(tokenizer_json)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker_tokenizer = Tokenizer.from_str(broadcast_json.value)
        for batch in batches:
            yield pa.array(
                [
                    worker_tokenizer.decode(row.as_py(), skip_special_tokens=False)
                    for row in batch
                ],
                pa.string(),
            )

    return decode_batches(array_compact(ids))


def concatenate_encodings(codec: Codec, leaves: Sequence[np.ndarray]) -> np.ndarray:
    """Merge the encodings of consecutive leaves into the encoding of the full stream."""
    if len(leaves) == 1:
        return leaves[0]
    mid = len(leaves) // 2
    left = concatenate_encodings(codec, leaves[:mid])
    right = concatenate_encodings(codec, leaves[mid:])
    lookbehind = lookahead = 1
    while True:
        window = np.array(
            codec.merge(
                codec.unmerge(left[-lookbehind:].tolist() + right[:lookahead].tolist())
            ),
            np.int32,
        )
        left_stable = lookbehind >= len(left) or window[0] == left[-lookbehind]
        right_stable = lookahead >= len(right) or window[-1] == right[lookahead - 1]
        if left_stable and right_stable:
            return np.concatenate([left[:-lookbehind], window, right[lookahead:]])
        lookbehind = lookbehind if left_stable else 2 * lookbehind
        lookahead = lookahead if right_stable else 2 * lookahead


def _split_into_leaves(stream: str, leaf_symbols: int) -> list[str]:
    if len(stream) <= leaf_symbols:
        return [stream]
    mid = len(stream) // 2
    return _split_into_leaves(stream[:mid], leaf_symbols) + _split_into_leaves(
        stream[mid:], leaf_symbols
    )


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = to_utf8_buffers(packed)
    return pa.ListArray.from_arrays(offsets // ID_BYTES, data.view("<i4"))
